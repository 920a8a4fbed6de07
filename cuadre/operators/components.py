"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration relabels every node as its neighbour with the lowest hash, itself included, and
merges nodes with the same label. The graph shrinks by a constant factor per iteration regardless
of its shape, so a chain of n nodes needs about log n iterations rather than n.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.lookup import Lookup
from cuadre.sources.scratch import materialize_with_metric


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID that nodes share if and only if they are connected.

    ``nodes`` has a bigint column ``node``; ``edges`` has two, ``node`` and ``other``.
    """
    labelled = nodes.withColumn("_original", F.col("node"))
    for seed in count():
        edges, edge_count = materialize_with_metric(
            _normalize_edges(edges), F.count("*")
        )
        if not edge_count:
            break
        labels = Lookup(_min_neighbours(edges, seed), ["node"])
        source_relabelled = _relabel_nodes(labels.join_for_reuse(edges))
        edges = _relabel_nodes(labels.join(_reverse_edges(source_relabelled)))
        labelled = _relabel_nodes(labels.join_for_reuse(labelled))
    return labelled.withColumnRenamed("node", "component").withColumnRenamed(
        "_original", "node"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("other").alias("node"), F.col("node").alias("other"))


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.unionByName(_reverse_edges(edges)).select(
        "node", F.explode(F.array("node", "other")).alias("candidate")
    )
    min_neighbour = F.min_by("candidate", F.xxhash64("candidate", F.lit(seed)))
    return candidates.groupBy("node").agg(min_neighbour.alias("_name"))


def _relabel_nodes(df: DataFrame) -> DataFrame:
    return df.withColumn("node", F.coalesce("_name", "node")).drop("_name")

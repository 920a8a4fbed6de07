"""Detection of spelling variants that split a region's or product's revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.money import revenue
from cuadre.functions.rows import most_frequent
from cuadre.functions.text import plain_form
from cuadre.operators.components import with_connected_components
from cuadre.operators.lookup import Lookup
from cuadre.schema import NUMBER_COLUMNS
from cuadre.sources.scratch import materialize


def _aggregate_spellings(sales: DataFrame, columns: list[str]) -> DataFrame:
    """Return the row count, revenue and normalized form of each spelling in the given columns."""
    return materialize(
        sales.unpivot(NUMBER_COLUMNS, columns, "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("transacciones"), revenue())
        .withColumn("plain", plain_form(F.col("spelling")))
    )


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find region and product names that differ from another only in case, whitespace or accents.

    ``preferred`` is the variant with the most rows.
    """
    spellings = _aggregate_spellings(sales, ["region", "producto"])
    variant_groups = (
        spellings.groupBy("column_name", "plain")
        .agg(
            F.count("*").alias("variants"),
            most_frequent("spelling", "transacciones").alias("preferred"),
        )
        .where(F.col("variants") > 1)
    )
    variants = Lookup(variant_groups, ["column_name", "plain"], "variants").join(
        spellings
    )
    return variants.select(
        "column_name", "spelling", "preferred", "transacciones", "total_ventas"
    )


def cluster_product_names(sales: DataFrame) -> DataFrame:
    """Return each product name with the ``canonical`` spelling, size and revenue of its cluster.

    Clusters are the connected components of a graph that links names whose normalized forms are
    within edit distance 1.
    """
    spellings = _aggregate_spellings(sales, ["producto"])
    nodes = materialize(
        spellings.select("plain")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = with_connected_components(nodes, build_typo_edges(nodes)).select(
        "plain", "component"
    )
    members = Lookup(components, ["plain"]).join_for_reuse(spellings)
    clusters = members.groupBy("component").agg(
        most_frequent("spelling", "transacciones").alias("canonical"),
        F.count("*").alias("spellings"),
        F.sum("total_ventas").alias("cluster_total"),
    )
    return (
        Lookup(clusters, ["component"], "spellings")
        .join(members)
        .select(
            F.col("spelling").alias("producto"),
            "canonical",
            "spellings",
            "cluster_total",
        )
    )


def build_typo_edges(nodes: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) that connect all ``plain`` strings at edit distance 1.

    Two distinct strings are one substitution, insertion or deletion apart if and only if they
    match the same pattern with a single wildcard for zero or one character. All matches of a
    pattern are therefore neighbours, so linking each to the lowest node ID is enough and avoids
    generating all pairs. A pattern matches at most one string per alphabet character, plus one.

    Generating every pattern is quadratic in string length. Instead, whole blocks are masked first,
    and single characters only in blocks whose prefix and suffix are shared with another string.
    """
    blocks = _split_into_blocks(nodes)
    shared_contexts = (
        blocks.groupBy("surroundings")
        .agg(F.count("*").alias("texts"), F.max("fills").alias("fills"))
        .where((F.col("texts") > 1) & (F.col("fills") == 1))
        .select("surroundings", "texts")
    )
    block = F.col("block")
    wildcard_pos = F.col("blank")
    wildcard_len = F.col("fills")
    by_pattern = Window.partitionBy("surroundings", "blank", "rest")
    return (
        Lookup(shared_contexts, ["surroundings"], "texts")
        .join(blocks, "left_semi")
        .withColumn(
            "blank", F.explode(F.sequence(F.lit(0), F.length(block) - wildcard_len))
        )
        .withColumn("rest", _remove_substring(block, wildcard_pos, wildcard_len))
        .select("node", F.min("node").over(by_pattern).alias("other"))
    )


def _split_into_blocks(nodes: DataFrame) -> DataFrame:
    """Split each string into about sqrt(length) blocks, once per wildcard length (1 and 0)."""
    text = F.col("plain")
    start = F.col("start")
    wildcard_len = F.col("fills")
    pattern_length = F.length(text) + 1 - wildcard_len
    step = F.ceil(F.sqrt(pattern_length)).cast("int")
    width = step - 1 + wildcard_len
    context = F.concat_ws(
        " ", pattern_length, start, _remove_substring(text, start, width)
    )
    return (
        nodes.withColumn("fills", F.explode(F.lit([1, 0])))
        .where(pattern_length > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), pattern_length - 1, step)))
        .select(
            "node",
            "fills",
            F.unhex(F.sha2(context, 256)).alias("surroundings"),
            text.substr(start + 1, width).alias("block"),
        )
    )


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    """Remove ``length`` characters from ``text`` at the zero-based position ``start``."""
    return F.concat(F.left(text, start), F.substr(text, start + length + 1))

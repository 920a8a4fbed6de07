"""Exact Jaccard similarity self-join of documents on their word shingles.

Two similar sets share at least two shingles in their *prefixes* (their rarest shingles). Candidate
pairs with that overlap are found with the size-aware join from Deng, Tao and Li, "Overlap set
similarity joins with theoretical guarantees" (2018):

* A *light* set has a short prefix and is indexed by every two-shingle subset of it. Light sets
  that share a subset key have the required overlap.
* A *heavy* set probes the inverted lists of its prefix shingles, which contain both light and
  heavy sets, and counts its matches with each set.

The light/heavy boundary is chosen to minimize the estimated cost. Every candidate pair is then
verified against the full sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.census import MAX_COUNT
from cuadre.llm.corpus import stored
from cuadre.llm.shingles import PREFIX_OVERLAP, shingle_sets
from cuadre.operators.components import with_connected_components
from cuadre.operators.ranking import top_per_group

# Number of sets that probe each inverted list in the first connected-components pass.
_LEADERS = 3
# Cost of scanning one list entry (join, shuffle and count), relative to indexing one subset.
_SCAN_COST = 2
# Prefixes of at least this length are never cheaper to process as light.
_LONGEST_BOUNDARY = 2 * _SCAN_COST * _LEADERS + 2


class JaccardJoin:
    """Match documents where ``100 * intersection >= percent * union``, for ``percent`` above 50.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains its
    distinct ``width``-word n-grams, or its whole word sequence if that is shorter. A document with
    no words has an empty set and matches nothing. Documents with identical sets, including
    duplicate rows, are deduplicated before the join; their smallest id is the *representative*.

    ``boundary`` is the minimum prefix length of a heavy set. It only affects performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        boundary: int | None = None,
    ):
        if width < 1 or not 50 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )
        self._percent = percent
        self._documents = stored(shingle_sets(docs, width, percent))
        self._classes = stored(_deduplicate_sets(self._documents))
        self._sets = self._classes.where(F.col("prefix") >= PREFIX_OVERLAP)
        self.boundary = (
            _choose_size_boundary(self._sets) if boundary is None else boundary
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for each input row."""
        return self._per_document(self._classes, "node", "representative")

    def links(self) -> DataFrame:
        """Return similar representative pairs: ``node`` < ``other``, ``intersection``, ``union``.

        n near-duplicates produce n^2 / 2 pairs; :meth:`components` avoids enumerating them.
        """
        entries = self._entries()
        return self._verified(
            _select_candidate_pairs(
                _probe_inverted_lists(entries.where("scans"), entries)
            )
        )

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and the smallest id in its component.

        The first pass probes each inverted list with only its top few sets. This fully covers
        short lists and connects large near-duplicate clusters with a few comparisons per set. The
        second pass scans the remaining lists in full so that no connection is missed, but only
        compares sets in different components.
        """
        entries = self._entries()
        top_entries = top_per_group(
            entries.where("scans"), ["key"], ["own", "node"], _LEADERS + 1
        )
        top_entries = stored(top_entries)
        probes = top_entries.where(F.col("position") <= _LEADERS)
        initial_edges = self._verified(
            _select_candidate_pairs(_probe_inverted_lists(probes, entries))
        )
        initial_components = stored(
            with_connected_components(
                self._sets.select("node").distinct(), initial_edges
            )
        )

        pending_keys = top_entries.where(F.col("position") > _LEADERS).select("key")
        pending_entries = entries.join(pending_keys, "key", "left_semi").join(
            initial_components, "node"
        )
        cross_edges = self._verified(
            _cross_component_pairs(stored(pending_entries))
        ).select(
            F.col("component").alias("node"), F.col("other_component").alias("other")
        )
        merged = with_connected_components(
            initial_components.select(
                F.col("node").alias("member"), F.col("component").alias("node")
            ),
            cross_edges,
        )
        min_ids = merged.groupBy("component").agg(F.min("member").alias("smallest"))
        component_ids = merged.join(stored(min_ids), "component").select(
            F.col("member").alias("node"), "smallest"
        )
        distinct_sets = self._classes.join(component_ids, "node", "left")
        return self._per_document(
            distinct_sets, F.coalesce("smallest", "node"), "component_id"
        )

    def _per_document(
        self, distinct_sets: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        documents = self._documents.select(
            "doc_id", F.col("size").alias("n_shingles"), "digest"
        )
        singletons = documents.where(F.isnull("digest")).withColumn(
            output_col, F.col("doc_id")
        )
        matched = documents.join(
            distinct_sets.select("digest", value).toDF("digest", output_col), "digest"
        )
        return singletons.unionByName(matched).drop("digest")

    def _entries(self) -> DataFrame:
        """Build the inverted index entries. ``scans`` marks entries that probe their list.

        ``reach`` is the maximum size of a matching set, assuming the entry holds one of the first
        two shared shingles. ``hits`` is the number of shared shingles that a key match implies.
        """
        sets = self._sets.withColumn("shingles", F.slice("shared", 1, F.col("prefix")))
        is_heavy = F.col("prefix") >= self.boundary
        prefix_shingles = sets.select(
            "node",
            "size",
            "own",
            "prefix",
            "shingles",
            F.posexplode("shingles").alias("at", "key"),
        )
        later_shingles = F.slice("shingles", F.col("at") + 2, F.col("prefix"))
        shingle_pairs = prefix_shingles.where(~is_heavy).select(
            "*", F.posexplode(later_shingles).alias("gap", "second")
        )

        def build_entries(
            df: DataFrame, key: Column, position: Column, is_probe: Column, hits: int
        ):
            max_overlap = (
                F.col("size") - F.col("own") - F.greatest(position - 1, F.lit(0))
            )
            max_total_size = F.floor(
                max_overlap * (100 + self._percent) / self._percent
            )
            columns = {
                "key": key,
                "reach": max_total_size - F.col("size"),
                "scans": is_probe,
            }
            aliased = (value.alias(name) for name, value in columns.items())
            return df.select("node", "size", "own", *aliased, F.lit(hits).alias("hits"))

        subset_key = F.xxhash64("key", "second")
        second_position = F.col("at") + F.col("gap") + 1
        subset_entries = build_entries(
            shingle_pairs, subset_key, second_position, F.lit(True), hits=2
        )
        return build_entries(
            prefix_shingles, F.col("key"), F.col("at"), is_heavy, hits=1
        ).union(subset_entries)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs that meet the similarity threshold. Relies on AQE to split skewed keys."""
        sets = self._sets.select("node", "size", "shared")
        other_sets = sets.toDF("other", "other_size", "other_shared")
        intersection = F.size(F.array_intersect("shared", "other_shared")).cast(
            "bigint"
        )
        return (
            pairs.join(sets, "node")
            .join(other_sets, "other")
            .withColumn("intersection", intersection)
            .withColumn(
                "union", F.col("size") + F.col("other_size") - F.col("intersection")
            )
            .where(100 * F.col("intersection") >= self._percent * F.col("union"))
            .select(*pairs.columns, "intersection", "union")
        )


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, dropping shingles unique to it (counted in ``own``)."""
    sets = (
        documents.where(F.isnotnull("digest"))
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("node"),
            F.least(F.count("*"), F.lit(MAX_COUNT - 1)).alias("copies"),
            F.first("shared").alias("shared"),
            F.first("frequencies").alias("frequencies"),
        )
        .withColumn(
            "lists", F.filter("frequencies", lambda count: count > F.col("copies"))
        )
    )
    n_skipped = F.size("frequencies") - F.size("lists")
    scan_steps = F.transform(
        "lists", lambda count: F.least(count - F.col("copies"), F.lit(_LEADERS))
    )
    can_match = F.size("lists") >= PREFIX_OVERLAP
    return sets.select(
        "digest",
        "node",
        "size",
        (F.col("size") - F.size("shared") + n_skipped).alias("own"),
        F.when(can_match, F.slice("shared", n_skipped + 1, F.size("shared"))).alias(
            "shared"
        ),
        F.size("lists").alias("prefix"),
        F.aggregate(scan_steps, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "scan_steps"
        ),
    )


def _choose_size_boundary(sets: DataFrame) -> int:
    prefix_length = F.least("prefix", F.lit(_LONGEST_BOUNDARY))
    histogram = (
        sets.groupBy(prefix_length).agg(F.count("*"), F.sum("scan_steps")).collect()
    )

    def estimate_cost(boundary: int) -> int:
        return sum(
            (
                count * length * (length - 1) // 2
                if length < boundary
                else _SCAN_COST * scan_steps
            )
            for length, count, scan_steps in histogram
        )

    return min(range(PREFIX_OVERLAP, _LONGEST_BOUNDARY + 1), key=estimate_cost)


def _probe_inverted_lists(
    probes: DataFrame, entries: DataFrame, apart_by: str = "node"
) -> DataFrame:
    """Join probes to index entries on ``key``, keeping pairs that pass the size filter."""
    other_entries = entries.withColumnsRenamed(
        {name: f"other_{name}" for name in entries.columns}
    )
    conditions = [
        F.col("key") == F.col("other_key"),
        F.col(apart_by) != F.col(f"other_{apart_by}"),
        F.col("scans") | F.col("other_scans"),
        F.col("size") <= F.col("other_reach"),
        F.col("other_size") <= F.col("reach"),
    ]
    return probes.join(other_entries, conditions).withColumnRenamed(
        "other_node", "other"
    )


def _select_candidate_pairs(matches: DataFrame) -> DataFrame:
    """Return pairs that match on a subset key or in two different inverted lists."""
    pair_cols = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    has_overlap = (F.max("hits") >= PREFIX_OVERLAP) | (F.min("key") != F.max("key"))
    return (
        matches.groupBy(*pair_cols)
        .agg(has_overlap.alias("overlap"))
        .where("overlap")
        .drop("overlap")
    )


def _cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return pairs that share an inverted list but differ in ``component``.

    Each list is probed only by sets outside its largest component whose ``reach`` covers its
    smallest set. A list of a million already connected duplicates therefore needs no comparisons.
    """
    component_stats = entries.groupBy("key", "component").agg(
        F.count("*").alias("sets"), F.min("size").alias("size")
    )
    list_stats = component_stats.groupBy("key").agg(
        F.max(F.struct("sets", "component"))["component"].alias("largest"),
        F.min("size").alias("smallest_size"),
        F.count("*").alias("components"),
    )
    probes = entries.join(
        stored(list_stats.where(F.col("components") > 1)), "key"
    ).where(
        (F.col("component") != F.col("largest"))
        & (F.col("reach") >= F.col("smallest_size"))
    )
    matches = _probe_inverted_lists(stored(probes), entries, apart_by="component")
    return matches.select("node", "other", "component", "other_component").distinct()

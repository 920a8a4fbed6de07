"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are normalised to templates (:mod:`cuadre.llm.templates`), and their token
windows are joined on hash. A hash filter built from the item windows is applied during the scan, so
only likely matches are emitted. Aligned matching windows form an occurrence, whose slots are then
checked for consistency: a value repeated in the item must map to a single value in the document,
and distinct names must remain distinct.

Many items may share a *stock phrase*, such as "which of the following is true of the". If the
phrase is too short to meet the match threshold alone, it is compared only for documents that match
the item elsewhere. This avoids joining every document that uses the phrase to all of those items.

A *vague* window consists mostly of slots. The initial search matches it verbatim. It is compared as
a template only for documents that match its item elsewhere, so an unrelated table of numbers does
not produce candidate pairs either.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm import arrays
from cuadre.llm.corpus import select_utf8_texts, select_texts
from cuadre.llm.hash_filter import HashFilter
from cuadre.llm.hashing import hash_windows
from cuadre.llm.templates import (
    TokenKind,
    Lexicon,
    Tokens,
    is_vague,
    search_keys,
    template_keys,
)
from cuadre.operators.lookup import Lookup
from cuadre.sources.scratch import materialize, materialize_with_metric

_OCCURRENCE_KEYS = ["doc_id", "item_id", "n_tokens", "occurrence"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` tokens or ``min_share``
    of the item, and at least ``min_consistency`` of the covered slots must be filled consistently.
    Items shorter than a window must match in full. Items with fewer than ``shortest_item`` tokens
    must also match verbatim, and are ignored as too common if they have fewer than
    ``shortest_chars`` letters and digits.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.85
    shortest_item: int = 4
    shortest_chars: int = 16

    def is_enough(self, covered: Column) -> Column:
        """Return whether ``covered`` tokens meet the threshold for an item of ``n_tokens``."""
        return covered >= F.least(
            F.lit(self.min_tokens), self.min_share * F.col("n_tokens")
        )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the highest-coverage occurrence for each matching ``doc_id`` and ``item_id`` pair.

    ``coverage`` is the matched fraction of the item, and ``changed_slots`` is 0 for a verbatim
    copy. Empty texts and items with a null id never match. Duplicate rows in either input count
    once.
    """
    sc = docs.sparkSession.sparkContext
    items = select_utf8_texts(benchmark, "item_id").distinct()
    lexicon = sc.broadcast(_build_lexicon(items))
    min_width = min(matching.shortest_item, matching.window)

    def is_item_width(keys: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        return np.minimum(lengths, matching.window) == width

    def compute_keys(hashes: np.ndarray, kinds: np.ndarray, width: int) -> np.ndarray:
        return (
            hash_windows(hashes, width)
            if width < min_width
            else search_keys(hashes, kinds, width)
        )

    def extract_item_windows(items: DataFrame, widths: range) -> DataFrame:
        return _extract_windows(
            items, lambda: lexicon.value, widths, is_item_width, compute_keys
        )

    n_chars = F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]"))
    short_windows = extract_item_windows(
        items.where(n_chars >= matching.shortest_chars), range(1, min_width)
    )
    regular_windows = extract_item_windows(items, range(min_width, matching.window + 1))
    item_windows, (count, widths, has_vague) = materialize_with_metric(
        regular_windows.unionByName(short_windows.withColumn("is_vague", F.lit(False))),
        F.struct(F.count("*"), F.collect_set(F.size("values")), F.bool_or("is_vague")),
    )
    item_windows = item_windows.withColumnRenamed("id", "item_id")
    texts = select_utf8_texts(docs)

    def scan_documents(
        texts: DataFrame, key_filter: HashFilter, key_fn: Callable
    ) -> DataFrame:
        broadcast_filter = sc.broadcast(key_filter)

        def may_match(keys: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
            return broadcast_filter.value.admits(keys)

        return _extract_windows(
            texts, lambda: lexicon.value, widths, may_match, key_fn
        ).select(
            "key",
            F.col("id").alias("doc_id"),
            F.col("position").alias("found_at"),
            F.col("values").alias("fillers"),
        )

    doc_windows = scan_documents(
        texts, HashFilter.of(item_windows, "key", count), compute_keys
    )
    matches = _matches(doc_windows, item_windows, matching)
    matches = materialize(matches) if has_vague else matches
    occurrences = _consistent_occurrences(matches, matching)
    if has_vague:
        vague_windows = item_windows.where("is_vague").withColumn(
            "key", F.col("template")
        )
        candidates = Lookup(matches.select("doc_id").distinct(), ["doc_id"]).join(
            texts, "left_semi"
        )
        doc_windows = scan_documents(
            candidates, HashFilter.of(vague_windows, "key", count), template_keys
        )
        # A list of a different length misaligns vague windows, so keep the original occurrences too.
        extended = _with_ambiguous_matches(
            matches, doc_windows, vague_windows, matching
        )
        occurrences = occurrences.unionByName(
            _consistent_occurrences(extended, matching)
        )
    best = F.max(F.struct("coverage", -F.col("changed_slots"), "changed_slots")).alias(
        "best"
    )
    pairs = occurrences.groupBy("doc_id", "item_id").agg(best)
    return pairs.select("doc_id", "item_id", "best.coverage", "best.changed_slots")


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item counts for each input row.

    ``n_reparameterised`` counts the items that appear only with different numbers, names or units.
    """
    counts = {
        "n_items": F.count("*"),
        "n_reparameterised": F.count_if(F.col("changed_slots") > 0),
    }
    per_doc = find_benchmark_items(docs, benchmark, matching).groupBy("doc_id")
    per_doc = per_doc.agg(*(count.alias(name) for name, count in counts.items()))
    marked = (
        select_texts(docs)
        .select("doc_id")
        .join(per_doc, "doc_id", "left")
        .fillna(0, list(counts))
    )
    return marked.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), *counts
    )


def _build_lexicon(items: DataFrame) -> Lexicon:
    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, "text", arrays.SLICE_BYTES):
            tokens = Tokens(batch["text"])
            columns = [tokens.hashes.view(np.int64), tokens.is_capitalised]
            yield pa.record_batch(columns, ["word", "capitalised"])

    words = items.mapInArrow(
        extract_words, "word bigint, capitalised boolean"
    ).distinct()
    words, count = materialize_with_metric(words, F.count("*"))
    uncapitalised = words.where(~F.col("capitalised"))
    return Lexicon(
        HashFilter.of(uncapitalised, "word", count), HashFilter.of(words, "word", count)
    )


def _extract_windows(
    texts: DataFrame,
    get_lexicon: Callable[[], Lexicon],
    widths: Sequence[int],
    predicate: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    key_fn: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Extract the token windows that satisfy ``predicate(keys, text_lengths, width)``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, "text", arrays.SLICE_BYTES):
            tokens = Tokens(batch["text"])
            kinds = get_lexicon().kinds_of(tokens)
            rows = arrays.parent_row_indices(tokens.bounds)
            text_lengths = np.diff(tokens.bounds)[rows]
            for width in widths:
                keys = key_fn(tokens.hashes, kinds, width)
                starts = np.flatnonzero(predicate(keys, text_lengths, width))
                starts = starts[starts + width <= tokens.bounds[rows[starts] + 1]]
                indices = (starts[:, None] + np.arange(width)).ravel()
                offsets = np.arange(len(starts) + 1) * width
                templates = template_keys(tokens.hashes[indices], kinds[indices], width)
                yield pa.record_batch(
                    {
                        "id": batch[0].take(rows[starts]),
                        "n_tokens": text_lengths[starts],
                        "position": starts - tokens.bounds[rows[starts]],
                        "key": keys[starts].view(np.int64),
                        "template": templates[offsets[:-1]].view(np.int64),
                        "is_vague": is_vague(kinds[indices], width)[offsets[:-1]],
                        "kinds": arrays.to_list_array(kinds[indices], offsets),
                        "values": arrays.to_list_array(
                            tokens.hashes[indices].view(np.int64), offsets
                        ),
                    }
                )

    return texts.mapInArrow(
        generate_windows,
        "id bigint, n_tokens bigint, position bigint, key bigint, template bigint, "
        "is_vague boolean, kinds array<tinyint>, values array<bigint>",
    )


def _matches(
    doc_windows: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return all matching windows for document-item pairs that share more than a stock phrase."""
    key_counts = (
        item_windows.groupBy("key")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
    )
    by_frequency = Window.partitionBy("item_id", "n_tokens").orderBy(
        F.desc("uses"), "position"
    )
    first = F.min("position").over(by_frequency)
    last = F.max("position").over(by_frequency)
    # A phrase that meets the threshold together with the item's vague windows must yield candidates.
    by_item = Window.partitionBy("item_id", "n_tokens")
    preceding = by_item.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("position") - F.max(F.when(F.col("is_vague"), F.col("position"))).over(
        preceding
    )
    new_vague_tokens = F.when(
        F.col("is_vague"), F.least(F.size("values"), gap)
    ).otherwise(0)
    max_covered = last + F.size("values") - first + F.sum("newly_vague").over(by_item)
    is_stock = F.isnotnull("uses") & ~matching.is_enough(max_covered)
    # Materialize each table before joining so that Spark can split skewed join keys.
    counted = item_windows.join(materialize(key_counts), "key", "left")
    counted = counted.withColumn("newly_vague", new_vague_tokens)
    windows = materialize(counted.withColumn("is_stock", is_stock))
    doc_windows = materialize(doc_windows)

    distinctive_matches = doc_windows.join(windows.where(~F.col("is_stock")), "key")
    candidates = distinctive_matches.select("doc_id", "item_id").distinct()
    stock_matches = candidates.join(windows.where("is_stock"), "item_id").join(
        doc_windows, ["doc_id", "key"]
    )
    return distinctive_matches.unionByName(stock_matches)


def _with_ambiguous_matches(
    matches: DataFrame,
    doc_windows: DataFrame,
    vague_windows: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Add the ``vague_windows`` whose templates occur in ``doc_windows`` aligned with ``matches``.

    A list of numbers matches its own template at many offsets, so each run of vague windows is
    assigned one offset per occurrence: the one with the most matching windows. Ties go to the
    offset closest to that of the nearest existing match.
    """
    position = F.col("position")
    offset = F.col("found_at") - F.col("position")
    anchors = _with_occurrence_ids(matches, matching).groupBy(
        *_OCCURRENCE_KEYS, offset.alias("anchor")
    )
    anchors = anchors.agg(F.min(position).alias("first"), F.max(position).alias("last"))
    by_position = Window.partitionBy("item_id", "n_tokens").orderBy(position)
    runs = vague_windows.withColumn("run", position - F.dense_rank().over(by_position))
    drifts = F.sequence(F.lit(-matching.window), F.lit(matching.window))
    alignment = Window.partitionBy(*_OCCURRENCE_KEYS, "run", "anchor", "drift")
    gap = F.greatest(F.col("first") - position, position - F.col("last"))
    best_first = Window.partitionBy(*_OCCURRENCE_KEYS, "run").orderBy(
        F.desc("fitting"), "gap", F.abs("drift"), "anchor", "drift"
    )
    ranked = (
        materialize(anchors)
        .join(materialize(runs), ["item_id", "n_tokens"])
        .withColumn("drift", F.explode(drifts))
        .withColumn("found_at", position + F.col("anchor") + F.col("drift"))
        .join(materialize(doc_windows), ["doc_id", "key", "found_at"])
        .withColumns(
            {"fitting": F.count("*").over(alignment), "gap": F.min(gap).over(alignment)}
        )
        .withColumn("rank", F.rank().over(best_first))
    )
    return matches.unionByName(
        ranked.where(F.col("rank") == 1), allowMissingColumns=True
    )


def _with_occurrence_ids(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    # Start a new occurrence when the document-to-item offset jumps by more than one window width.
    # This tolerates a few inserted or deleted words.
    offset = F.col("found_at") - F.col("position")
    by_offset = Window.partitionBy("doc_id", "item_id").orderBy(offset)
    jumps = matches.withColumn(
        "is_jump", offset - F.lag(offset).over(by_offset) > matching.window
    )
    return jumps.withColumn("occurrence", F.count_if("is_jump").over(by_offset))


def _consistent_occurrences(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    tokens = (
        _with_occurrence_ids(matches, matching)
        .withColumn("is_verbatim", F.col("values") == F.col("fillers"))
        .select("*", F.posexplode("kinds").alias("step", "kind"))
    )

    def count_distinct(value: Column, condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, value)))

    token_position = F.col("position") + F.col("step")
    value = F.get("values", "step")
    filler = F.get("fillers", "step")
    is_slot = F.col("kind") >= TokenKind.NUMBER.value
    is_name = F.col("kind") == TokenKind.NAME.value
    split_values = count_distinct(F.xxhash64(value, filler), is_slot) - count_distinct(
        value, is_slot
    )
    merged_names = count_distinct(F.xxhash64(value, filler), is_name) - count_distinct(
        filler, is_name
    )
    occurrences = tokens.groupBy(_OCCURRENCE_KEYS).agg(
        count_distinct(token_position, F.lit(True)).alias("covered"),
        count_distinct(token_position, F.col("is_verbatim")).alias("verbatim"),
        count_distinct(token_position, is_slot).alias("slots"),
        count_distinct(token_position, is_slot & (value != filler)).alias(
            "changed_slots"
        ),
        (split_values + merged_names).alias("conflicts"),
    )
    is_consistent = F.col("slots") - F.col(
        "conflicts"
    ) >= matching.min_consistency * F.col("slots")
    is_variant = matching.is_enough(F.col("covered")) & is_consistent
    accepted = occurrences.where(matching.is_enough(F.col("verbatim")) | is_variant)
    return accepted.withColumn("coverage", F.col("covered") / F.col("n_tokens"))

"""Exact substring deduplication: keep only the first occurrence of each long byte string.

Implements the method of Lee et al., "Deduplicating training data makes language models better"
(2022), with suffixes sorted only up to the length threshold (:mod:`cuadre.llm.suffix_sort`).
The first pass of the sort is a shuffle by anchor:

1. Count anchors across the corpus. Suffixes with a unique anchor are never shuffled.
2. Sort the rest within each block, and shuffle only runs with a window that is new to that block.
3. Finish the sort on the runs' bytes. Hashes only route data; removal requires an exact byte match.

A hot (*busy*) anchor would skew the shuffle. Its runs are instead partitioned by content hash and
deduplicated, and the remaining runs are then split into single windows and shuffled again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm import arrays
from cuadre.llm.census import MAX_COUNT, map_with_counts
from cuadre.llm.corpus import stored, select_texts
from cuadre.llm.hashing import hash_spans
from cuadre.llm.suffix_sort import (
    DIGIT_BYTES,
    MAX_DEPTH,
    Runs,
    find_runs,
    mark_duplicate_windows,
)

# ``variant`` is a hash of the text, used to break ties between different texts with the same id.
_TEXT_KEYS = ["doc_id", "variant"]
_SORT_KEYS = [*_TEXT_KEYS, "start"]
# A run is ``windows`` consecutive windows from ``start``. Empty ``text`` marks known duplicates.
_RUN_SCHEMA = (
    "doc_id bigint, variant int, start int, windows int, key bigint, lead int, is_busy boolean, "
    "text binary"
)
_SORT_BYTES = 2**21
# Copies of a hot run (at most one per block) are salted across this many keys.
_SALT_BUCKETS = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    piece_bytes: int = 2**20,
    busy_anchor: int = MAX_COUNT,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings are compared on the input's
    UTF-8 bytes, may overlap, and never cross documents. For each input row, returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept``
    bytes, which may begin or end mid-character. Texts shorter than the window are unchanged.
    Duplicate rows are treated as the same document and get the same result.

    Long texts are searched in overlapping chunks of ``piece_bytes``. An anchor is treated as a hot
    key if it occurs at least ``busy_anchor`` times. Neither setting affects the result.
    """
    if not DIGIT_BYTES <= window <= MAX_DEPTH:
        raise ValueError(f"window must be from {DIGIT_BYTES} to {MAX_DEPTH} bytes")
    texts = select_texts(docs).select(
        "doc_id", F.hash("text").alias("variant"), F.col("text").cast("binary")
    )
    chunk_starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(piece_bytes))
    chunks = (
        texts.where(F.length("text") >= window)
        .withColumn("start", F.explode(chunk_starts))
        .withColumn(
            "text", F.substring("text", F.col("start") + 1, piece_bytes + window - 1)
        )
    )
    runs = map_with_counts(
        chunks,
        identity=F.xxhash64(*_SORT_KEYS),
        bytes_per_key=window // 3,
        analyse=lambda rows: _Block(rows, window),
        finish=lambda block, counts: block.runs_to_send(
            counts, min(busy_anchor, MAX_COUNT)
        ),
        schema=_RUN_SCHEMA,
    )
    for _ in ("by anchor", "by window"):
        sorted_runs = runs.repartition("key").sortWithinPartitions("key", *_SORT_KEYS)
        runs = sorted_runs.mapInArrow(
            lambda batches: _find_duplicate_spans(batches, window), _RUN_SCHEMA
        )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + window - 1).alias("end")
    )
    spans_by_text = runs.groupBy(_TEXT_KEYS).agg(F.collect_list(span).alias("spans"))
    return texts.join(stored(spans_by_text), _TEXT_KEYS, "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


class _Excerpts:
    """Document excerpts in one contiguous buffer. Each row holds ``text`` from offset ``start``."""

    def __init__(self, rows: pa.RecordBatch, window: int):
        self.data, self.bounds = arrays.flat(rows["text"])
        self.window = window
        self._rows = rows

    def as_rows(
        self, runs: Runs, is_busy: bool = False, is_repeat: bool = False
    ) -> pa.RecordBatch:
        """Convert runs within ``data`` to a record batch with ``_RUN_SCHEMA``."""
        row_indices = np.searchsorted(self.bounds, runs.firsts, "right") - 1
        sort_columns = {
            name: self._rows[name].to_numpy()[row_indices] for name in _SORT_KEYS
        }
        sort_columns["start"] += (runs.firsts - self.bounds[row_indices]).astype(
            np.int32
        )
        lengths = (
            np.zeros_like(runs.sizes) if is_repeat else runs.sizes + self.window - 1
        )
        return pa.record_batch(
            {
                **sort_columns,
                "windows": runs.sizes.astype(np.int32),
                "key": runs.keys.astype(np.int64),
                "lead": (runs.anchors - runs.firsts).astype(np.int32),
                "is_busy": np.full(len(row_indices), is_busy),
                "text": arrays.gather_spans(self.data, runs.firsts, lengths),
            }
        )

    def repeats(self, is_duplicate: np.ndarray) -> pa.RecordBatch:
        """Convert a mask of duplicate windows to run rows with empty ``text``.

        Known duplicates need no further comparison, so any well-distributed partition key works.
        """
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        run_starts = edges[::2]
        sizes = edges[1::2] - edges[::2]
        return self.as_rows(
            Runs(run_starts, sizes, run_starts, keys=run_starts), is_repeat=True
        )

    def keyed_by_bytes(self, runs: Runs, salt: int = 0) -> Runs:
        ends = runs.firsts + runs.sizes + self.window - 1
        return runs._replace(keys=hash_spans(self.data, runs.firsts, ends) + salt)


class _Block(_Excerpts):
    """The deduplicated chunks of one block, sorted in corpus order and split into runs."""

    def __init__(self, rows: pa.Table, window: int):
        rows = rows.sort_by([(name, "ascending") for name in _SORT_KEYS])
        distinct = rows.filter(
            arrays.run_start_mask(*(rows[name].to_numpy() for name in _SORT_KEYS))
        )
        super().__init__(pa.concat_batches(distinct.to_batches()), window)
        self._salt = rows["block"][0].as_py() % _SALT_BUCKETS
        self._runs = find_runs(self.data, self.bounds, window)
        self.keys = self._runs.keys

    def runs_to_send(self, counts: np.ndarray, busy_anchor: int) -> pa.Table:
        candidates = self._runs.where(counts > 1)
        is_busy = counts[counts > 1] >= busy_anchor
        is_duplicate = mark_duplicate_windows(self.data, candidates, self.window)
        is_unresolved = _has_first_occurrence(candidates, is_duplicate)
        hot_runs = self.keyed_by_bytes(
            candidates.where(is_unresolved & is_busy), self._salt
        )
        return pa.Table.from_batches(
            [
                self.repeats(is_duplicate),
                self.as_rows(candidates.where(is_unresolved & ~is_busy)),
                self.as_rows(hot_runs, is_busy=True),
            ]
        )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort runs, yielding duplicate spans and the unresolved windows of hot runs.

    Input must be sorted by key, then in corpus order. When a key continues into the next batch,
    only its runs that contain a first occurrence are carried over.
    """
    carryover = []
    for batch in arrays.rebatch_by_bytes(batches, "text", _SORT_BYTES):
        has_bytes = pc.greater(pc.binary_length(batch["text"]), 0)
        yield batch.filter(pc.invert(has_bytes))
        if not len(new_rows := batch.filter(has_bytes)):
            continue
        rows = pa.concat_batches([*carryover, new_rows])
        excerpts = _Excerpts(rows, window)
        run_starts = excerpts.bounds[:-1]
        keys = rows["key"].to_numpy()
        runs = Runs(
            run_starts,
            rows["windows"].to_numpy(),
            run_starts + rows["lead"].to_numpy(),
            keys,
        )
        is_duplicate = mark_duplicate_windows(excerpts.data, runs, window)
        yield excerpts.repeats(is_duplicate)

        hot_runs = runs.where(
            len(rows) - len(new_rows) + np.flatnonzero(new_rows["is_busy"])
        )
        starts = arrays.concat_ranges(hot_runs.firsts, hot_runs.sizes)
        hot_windows = Runs(starts, np.ones_like(starts), starts, starts).where(
            ~is_duplicate[starts]
        )
        for offset in range(
            0, len(hot_windows.keys), batch_size := _SORT_BYTES // window
        ):
            window_batch = hot_windows.where(slice(offset, offset + batch_size))
            yield excerpts.as_rows(excerpts.keyed_by_bytes(window_batch))
        carryover = [
            rows.filter((keys == keys[-1]) & _has_first_occurrence(runs, is_duplicate))
        ]


def _has_first_occurrence(runs: Runs, is_duplicate: np.ndarray) -> np.ndarray:
    lo, hi = np.flatnonzero(is_duplicate).searchsorted(
        [runs.firsts, runs.firsts + runs.sizes]
    )
    return hi - lo < runs.sizes


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans in each text and remove the bytes they cover."""
    for batch in arrays.rebatch_by_bytes(batches, "text", _SORT_BYTES):
        data, offsets = arrays.flat(batch["text"])
        spans = batch["spans"].flatten()
        rows = batch["spans"].value_parent_indices().to_numpy()
        starts = np.sort(spans.field("start").to_numpy() + offsets[rows])
        ends = np.sort(spans.field("end").to_numpy() + offsets[rows])
        is_span_start = arrays.run_start_mask(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        kept_sizes = np.diff(offsets) - np.bincount(
            rows, ends - starts, len(batch)
        ).astype(np.int64)
        removed = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(
                    removed, rows.searchsorted(range(len(offsets)))
                ),
                "kept": arrays.to_binary_array(
                    data[keep_mask], arrays.lengths_to_offsets(kept_sizes)
                ),
            }
        )

"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of ``n`` tokens costs ``n`` in the linear
layers and ``n^2`` times a constant in attention. Pieces are assigned greedily, longest first, to
the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import to_binary_array, lengths_to_offsets, flat
from cuadre.llm.corpus import (
    repartition_by_index,
    estimate_partition_count,
    total_text_bytes,
    select_texts,
)
from cuadre.llm.tokens import Vocabulary, tokenize

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece, in units of one token's non-attention compute.

    A transformer layer of width ``d`` spends about ``24 d^2 n`` operations on its projections and
    ``4 d n^2`` on attention, so ``quadratic`` is ``1 / 6d``. The default is for ``d = 2048``.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length):
        return length * (self.linear + self.quadratic * length)


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    group_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece.

    Every token belongs to exactly one piece. A piece covers ``length`` of the ``doc_tokens`` tokens
    in ``doc_id``, beginning at ``start``, and is placed at ``offset`` in ``sequence_id``. Each row
    also has ``ids`` (32-bit integers), ``ids_crc32`` and ``cost``. Documents are split every
    ``capacity`` tokens, and a piece is split further only if it fits in no sequence. An empty text
    is packed as just its end token, and duplicate rows are each packed once.

    Pieces are hash-partitioned into groups of about ``group_bytes`` of text, so even one huge
    document is spread across many tasks. Each group uses the minimum number of sequences. The
    result is independent of input order and partitioning; ties break on ``doc_id`` and ``start``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    n_groups = estimate_partition_count(
        total_text_bytes(select_texts(docs)), group_bytes
    )
    dtype = np.dtype(vocabulary.dtype)
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))
    piece_tokens = F.substring(
        "ids", F.col("start") * dtype.itemsize + 1, capacity * dtype.itemsize
    )
    group_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_groups)).cast("int")
    pieces = (
        tokenize(docs, vocabulary)
        .withColumn("start", F.explode(starts))
        .withColumns({"ids": piece_tokens, "group": group_id})
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        )
        ids, piece_offsets = flat(group["ids"], dtype)
        placements = sorted(
            assign_to_sequences(np.diff(piece_offsets).tolist(), capacity, cost_model)
        )
        seq_idx, offset, piece_idx, n_consumed, length = np.array(placements).T
        packed_ids = [
            ids[start : start + size]
            for start, size in zip(piece_offsets[piece_idx] + n_consumed, length)
        ]
        return pa.table(
            {
                "doc_id": group["doc_id"].take(piece_idx),
                "start": group["start"].to_numpy()[piece_idx] + n_consumed,
                "length": length,
                "doc_tokens": group["n_tokens"].take(piece_idx),
                "sequence_id": seq_idx * n_groups + group["group"][0].as_py(),
                "offset": offset,
                "cost": cost_model(length.astype(float)),
                "ids": to_binary_array(
                    np.concatenate(packed_ids, dtype="<u4"), lengths_to_offsets(length)
                ),
            }
        )

    by_group = repartition_by_index(pieces, "group", n_groups).groupBy("group")
    packed = by_group.applyInArrow(pack_group, _PIECE_SCHEMA)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, ``cost`` and piece ``lengths`` (for the attention mask)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        F.sum("cost").alias("cost"),
        sorted_pieces["length"].alias("lengths"),
    )


def assign_to_sequences(
    lengths: list[int], capacity: int, cost_model: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield placements: (sequence index, offset in sequence, piece index, offset in piece, length).

    A piece that fits in no sequence fills the one with the most free space, and its remainder is
    requeued.
    """
    pending = [(-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence that is too full can be deferred until a piece fits.
    cost_heap = [
        (0.0, seq_idx, capacity)
        for seq_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    deferred = []
    while pending:
        negative_length, piece_idx, n_consumed = heapq.heappop(pending)
        length = -negative_length
        while deferred and -deferred[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(deferred)[1])
        while cost_heap and cost_heap[0][2] < length:
            entry = heapq.heappop(cost_heap)
            heapq.heappush(deferred, (-entry[2], entry))
        seq_cost, seq_idx, n_free = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(deferred)[1]
        )
        n_placed = min(length, n_free)
        yield seq_idx, capacity - n_free, piece_idx, n_consumed, n_placed
        if n_placed < n_free:
            heapq.heappush(
                cost_heap, (seq_cost + cost_model(n_placed), seq_idx, n_free - n_placed)
            )
        if n_placed < length:
            heapq.heappush(
                pending, (n_placed - length, piece_idx, n_consumed + n_placed)
            )

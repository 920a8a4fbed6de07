"""Compute corpus-wide key counts and join them back to each block of texts.

There is about one key per word, too many to shuffle as individual rows. Instead, each block sends
its distinct keys as one packed array per bucket, at six bytes per key, and receives only the
global counts, in the same order. Even a hot key found in a third of all texts is shuffled only
once per block.
"""

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import to_binary_array, flat, run_start_mask, run_offsets
from cuadre.llm.corpus import (
    repartition_by_index,
    estimate_partition_count,
    total_text_bytes,
)
from cuadre.llm.memory import release_unused_memory

# Counts saturate at this value and are otherwise never underestimated. By default about one in
# 4,000 is overestimated due to collisions, because only 32 bits identify a key within a bucket.
MAX_COUNT = 2**16 - 1

# Overrides :func:`choose_block_size`. A task needs about 25 times the block size in memory.
BLOCK_SIZE_SETTING = "spark.cuadre.textBlockBytes"

_MIN_BLOCK_BYTES = 2**22
_MAX_BLOCK_BYTES = 2**27
_KEY_BYTES = 4


class KeyedBlock(Protocol):
    keys: np.ndarray


Block = TypeVar("Block", bound=KeyedBlock)


def choose_block_size(corpus_bytes: int) -> int:
    """Choose a block size: 4 MB for corpora up to 64 GB, 16 MB at 1 TB, and 128 MB from 64 TB.

    Every block writes to every bucket, so a fixed block size would make the number of arrays
    quadratic in corpus size. Scaling with its square root keeps about 64 keys per array.
    """
    return min(max(16 * math.isqrt(corpus_bytes), _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)


def map_with_counts(
    texts: DataFrame,
    identity: Column,
    bytes_per_key: int,
    analyse: Callable[[pa.Table], Block],
    finish: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition rows into blocks by the ``identity`` hash and map each block to output rows.

    The input must have a ``text`` column. ``analyse`` extracts a block's 64-bit ``keys``, about one
    per ``bytes_per_key`` bytes of text. It runs twice and must return the same keys, in any order.
    ``finish`` receives its result and the corpus-wide count of each key. Both passes reuse the
    same shuffle of the texts.
    """
    spark = texts.sparkSession
    corpus_bytes = total_text_bytes(texts)
    block_bytes = int(
        spark.conf.get(BLOCK_SIZE_SETTING, str(choose_block_size(corpus_bytes)))
    )
    num_blocks = max(
        estimate_partition_count(corpus_bytes, block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    # Size buckets so that the key bytes per bucket match the text bytes per block.
    num_buckets = max(
        num_blocks * _KEY_BYTES // bytes_per_key, spark.sparkContext.defaultParallelism
    )

    def pack_keys(keys: np.ndarray) -> np.ndarray:
        """Replace the high 32 bits of each key with its bucket id."""
        packed = keys >> 32
        packed *= num_buckets
        packed.view(np.uint32)[::2] = keys.view(np.uint32)[::2]
        return packed

    def count_keys(block: pa.Table) -> pa.Table:
        release_unused_memory()
        packed = pack_keys(analyse(block).keys)
        packed.sort()
        key_offsets = run_offsets(packed)
        distinct_keys = packed[key_offsets[:-1]]
        bucket_offsets = run_offsets(distinct_keys >> 32)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
                "bucket": (distinct_keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
                "keys": to_binary_array(distinct_keys.astype("<u4"), bucket_offsets),
                "counts": to_binary_array(
                    _clip_counts(np.diff(key_offsets)), bucket_offsets
                ),
            }
        )

    def lookup_counts(keys: np.ndarray, bucket_counts: pa.Table) -> np.ndarray:
        order = np.argsort(packed := pack_keys(keys))
        packed.sort()
        totals, _ = flat(bucket_counts.sort_by("bucket")["counts"], "<u2")
        counts = np.empty(len(packed), np.uint16)
        counts[order] = totals[_run_ids(packed)]
        return counts

    def finalize_block(block: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        release_unused_memory()
        keyed_block = analyse(block)
        return finish(keyed_block, lookup_counts(keyed_block.keys, bucket_counts))

    with_block_id = texts.withColumn(
        "block", F.pmod(identity, F.lit(num_blocks)).cast("int")
    )
    by_block = repartition_by_index(with_block_id, "block", num_blocks).groupBy("block")
    partial_counts = by_block.applyInArrow(
        count_keys, "block int, bucket int, keys binary, counts binary"
    )
    by_bucket = repartition_by_index(partial_counts, "bucket", num_buckets).groupBy(
        "bucket"
    )
    global_counts = by_bucket.applyInArrow(
        _aggregate_key_counts, "block int, bucket int, counts binary"
    )
    cogrouped = by_block.cogroup(
        repartition_by_index(global_counts, "block", num_blocks).groupBy("block")
    )
    return cogrouped.applyInArrow(finalize_block, schema)


def _aggregate_key_counts(questions: pa.Table) -> pa.Table:
    keys, offsets = flat(questions["keys"], "<u4")
    counts, _ = flat(questions["counts"], "<u2")
    # Sorting keys packed with their indices is several times faster than an argsort.
    index_key_pairs = np.column_stack([np.arange(len(keys), dtype="<u4"), keys])
    index_key_pairs.view("<u8").sort(axis=0)
    order = index_key_pairs[:, 0]
    run_ids = _run_ids(index_key_pairs[:, 1])
    totals = np.empty_like(counts)
    totals[order] = _clip_counts(np.bincount(run_ids, counts[order]))[run_ids]
    result = questions.select(["block", "bucket"])
    return result.append_column("counts", to_binary_array(totals, offsets))


def _run_ids(sorted_keys: np.ndarray) -> np.ndarray:
    ids = run_start_mask(sorted_keys).cumsum()
    ids -= 1
    return ids


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype("<u2")

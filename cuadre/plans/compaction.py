"""Small-file compaction for the sales table."""

import dataclasses
import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.sorting import repartition_and_sort
from cuadre.plans.tables import SALES_BY_MONTH, sale_month
from cuadre.session import configured
from cuadre.sources.literals import literal_frame
from cuadre.sources.store import KEY_HASH, Draft, Store, publishing

SORT_SIZE_SETTING = "spark.cuadre.maxSortBytes"

# On-disk bytes sorted per task. The data is about eight times larger in memory.
_DEFAULT_SORT_SIZE = 2**23
# Without concurrent output writers, Spark re-sorts each task's rows by the partition column.
_PRESERVE_ORDER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class _PartitionStats(NamedTuple):
    files: int
    size: int


def compact_sales(
    spark: SparkSession, location: str, target_bytes: int = 2**27
) -> DataFrame:
    """Compact month partitions that have too many files, aiming for ``target_bytes`` per file.

    A partition is skipped if it has a single file or its files average about half the target size
    or more. Row data is unchanged, and the new files are published atomically. Returns
    ``files_before``, ``files_after`` and ``bytes_after`` for each ``month``.
    """
    with publishing(spark, location) as draft:
        # Raises if the table doesn't exist.
        draft.paths(SALES_BY_MONTH)
        draft.create(SALES_BY_MONTH)
        before = after = _get_partition_stats(draft)
        # Small files compress poorly, so a partition can shrink enough to need another pass.
        while file_counts := {
            month: math.ceil(stats.size / target_bytes)
            for month, stats in after.items()
            if stats.files > math.ceil(2 * stats.size / target_bytes)
        }:
            _rewrite_partitions(draft, file_counts, after)
            after = _get_partition_stats(draft)
    summary = [
        (month, before[month].files, *stats) for month, stats in sorted(after.items())
    ]
    schema = "month string, files_before bigint, files_after bigint, bytes_after bigint"
    return literal_frame(spark, summary, schema)


def _get_partition_stats(store: Store) -> dict[str, _PartitionStats]:
    """Return the count and total size of each month's active files, without opening them."""
    if not (paths := store.paths(SALES_BY_MONTH)):
        return {}
    files = store.spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    month = F.regexp_extract("path", "=([^/=]+)/[^/]+$", 1)
    totals = files.groupBy(month).agg(F.count("*"), F.sum("length"))
    return {
        partition: _PartitionStats(*stats) for partition, *stats in totals.collect()
    }


def _rewrite_partitions(
    draft: Draft, file_counts: dict[str, int], stats: dict[str, _PartitionStats]
) -> None:
    """Rewrite each month as ``file_counts[month]`` sorted files, with one task per file."""
    df = draft.read_stored(SALES_BY_MONTH, file_counts)
    key = SALES_BY_MONTH.keys[0]
    num_files = sum(file_counts.values())
    file_index = _target_file_index(file_counts)
    max_sort_bytes = int(
        draft.spark.conf.get(SORT_SIZE_SETTING, str(_DEFAULT_SORT_SIZE))
    )
    if all(
        stats[month].size <= max_sort_bytes * file_counts[month]
        for month in file_counts
    ):
        df = df.repartitionById(num_files, file_index).sortWithinPartitions(key)
    else:
        num_runs = math.ceil(
            sum(stats[month].size for month in file_counts) / max_sort_bytes
        )
        df = repartition_and_sort(df, num_files, file_index, key, num_runs)
    presorted_table = dataclasses.replace(SALES_BY_MONTH, cluster=None, presorted=True)
    with configured(draft.spark, _PRESERVE_ORDER_SETTINGS):
        draft.replace(presorted_table, df, file_counts)


def _target_file_index(file_counts: dict[str, int]) -> Column:
    """Return each row's output file index, hashing a month's rows evenly across its files."""
    months = F.lit(list(file_counts))
    offsets = F.lit([0, *accumulate(file_counts.values())][:-1])
    offset, num_files = (
        F.map_from_arrays(months, values)[sale_month()]
        for values in (offsets, F.lit(list(file_counts.values())))
    )
    return (offset + F.pmod(KEY_HASH, num_files)).cast("int")

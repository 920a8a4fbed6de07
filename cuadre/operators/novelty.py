"""Deduplication of incoming rows against a large stored table, without a full scan.

``incoming`` must have one row per key. It is read more than once, so callers should materialize it.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cuadre.operators.lookup import FIELD_BYTES, Lookup, fits_broadcast
from cuadre.sources.store import KEY_HASH, Draft, Table

# Maximum date ranges per scan. Above this limit, ranges are merged across the shortest gaps.
_MAX_RANGES = 64


def find_candidate_matches(
    draft: Draft, table: Table, incoming: DataFrame
) -> DataFrame:
    """Return stored rows whose key hash matches an incoming row, with all stored columns.

    The scan is pruned to the incoming partitions. Files are sorted by the first key, so Parquet
    statistics skip days with no incoming rows. For the remaining days, only that key and a stored
    four-byte hash are read. Full rows are fetched only for days with a hash match.
    """
    draft.create(table)
    if not draft.partitions(table):
        return draft.read_stored(table)
    first_key = table.keys[0]
    day_cols = table.partition().alias("label"), table.cluster().alias("day")
    bounds = (
        F.array(F.min(first_key), F.max(first_key)).cast("array<string>").alias("ends")
    )
    days = incoming.groupBy(*day_cols).agg(F.count("*").alias("rows"), bounds).collect()
    matched = set(
        _read_hash_matches(draft, table, incoming, days)
        .select(*day_cols)
        .distinct()
        .collect()
    )
    return _read_hash_matches(
        draft, table, incoming, [day for day in days if day[:2] in matched]
    )


def find_new_rows(draft: Draft, table: Table, incoming: DataFrame) -> DataFrame:
    """Return incoming rows not yet in the table, using exact, null-safe key comparison."""
    draft.create(table)
    if not draft.partitions(table):
        return incoming
    matches = find_candidate_matches(draft, table, incoming).select(*table.keys)
    return Lookup(matches, table.keys).join(incoming, "left_anti")


def _read_hash_matches(
    draft: Draft, table: Table, incoming: DataFrame, days: Sequence[Row]
) -> DataFrame:
    """Read stored rows for the given days that match an incoming row on first key and key hash.

    Most days have only a few late-arriving rows. Their hashes are broadcast, up to the size limit,
    to avoid shuffling the stored rows. The largest days use a sort-merge join. Undated rows are
    scanned separately, because their string key range would span every day.
    """
    days = sorted(days, key=lambda day: day.rows)
    scans = {}
    for day, total in zip(days, accumulate(day.rows for day in days)):
        strategy = (
            "broadcast"
            if fits_broadcast(draft.spark, total * 2 * FIELD_BYTES)
            else "merge"
        )
        scans.setdefault((strategy, day.day is None), []).append(day)

    join_keys = [table.keys[0], KEY_HASH]
    matches = [draft.read_stored(table, [])]
    for (strategy, _), scan_days in scans.items():
        partitions = sorted({day.label for day in scan_days})
        in_range = _date_range_filter(incoming, table.keys[0], scan_days)
        filtered = incoming.where(table.partition().isin(partitions) & in_range)
        hashes = filtered.select(table.keys[0], table.key_hash()).hint(strategy)
        stored = draft.read_stored(table, partitions).where(in_range)
        matches.append(stored.join(hashes, join_keys, "left_semi"))
    return reduce(DataFrame.unionByName, matches)


def _date_range_filter(df: DataFrame, key: str, days: Sequence[Row]) -> Column:
    days = sorted(days, key=lambda day: day.ends)
    gaps = {i: (days[i].day - days[i - 1].day).days - 1 for i in range(1, len(days))}
    splits = [
        0,
        *sorted(nlargest(_MAX_RANGES - 1, filter(gaps.get, gaps), gaps.get)),
        len(days),
    ]
    ranges = (
        (days[start].ends[0], days[stop - 1].ends[1])
        for start, stop in pairwise(splits)
    )
    typed = (
        (F.lit(bound).cast(df.schema[key].dataType) for bound in bounds)
        for bounds in ranges
    )
    return reduce(or_, (F.col(key).between(*bounds) for bounds in typed))

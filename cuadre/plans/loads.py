"""Incremental loads that append uploads to the sales table."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.rows import has_null
from cuadre.operators.cleaning import drop_nulls
from cuadre.operators.lookup import Lookup
from cuadre.operators.novelty import find_candidate_matches
from cuadre.plans.tables import SALES_BY_MONTH, by_month, stored_layout
from cuadre.schema import SALES_COLUMNS, SALES_SCHEMA
from cuadre.sources import listing
from cuadre.sources.scratch import materialize, releasing_scratch
from cuadre.sources.store import Draft, Table, publishing

logger = logging.getLogger(__name__)

REFUSED_BATCHES = Table("refused_batches", "batch_id bigint, null_rows bigint")
LOAD_LOG = Table(
    "load_log",
    "received_on date, loaded bigint, null_rows bigint, inserted bigint, already_known bigint, "
    "table_rows bigint",
)
# Processed row counts per feed file and arrival date.
_FEED_FILES = Table(
    "feed_files", "file_id string, received_on date, loaded bigint, null_rows bigint"
)
# Arrival date corrections for stored sales that were received earlier than the table records.
_EARLIER_ARRIVALS = by_month("earlier_arrivals", f"{SALES_SCHEMA}, received_on date")


@dataclass(frozen=True)
class Load:
    """Counts of inserted rows and rejected batches for one load."""

    inserted: int
    refused_batches: int


@releasing_scratch()
def append_batches(uploads: DataFrame, location: str) -> Load:
    """Append batches without nulls unchanged, and record the rest in ``REFUSED_BATCHES``."""
    null_counts = (
        uploads.where(has_null())
        .groupBy("batch_id")
        .agg(F.count("*").alias("null_rows"))
    )
    with publishing(uploads.sparkSession, location) as draft:
        rejected = draft.append(REFUSED_BATCHES, null_counts)
        accepted = Lookup(rejected, ["batch_id"]).join(uploads, "left_anti")
        result = Load(
            draft.append(stored_layout(draft), accepted).count(), rejected.count()
        )
    logger.info(
        "inserted %d rows and refused %d batches",
        result.inserted,
        result.refused_batches,
    )
    return result


@releasing_scratch()
def load_new_sales(feed: DataFrame, location: str, through: date) -> int:
    """Insert new sales received on or before ``through`` and return the inserted row count.

    Each run processes dates after the high-water mark, plus all earlier dates in new or modified
    files, so late-arriving rows are still loaded and the log entry for their arrival date is
    corrected. A feed that isn't read directly from files is compared in full. All changes are
    published atomically, so reruns and restarts are idempotent.
    """
    with publishing(feed.sparkSession, location) as draft:
        draft.create(SALES_BY_MONTH, LOAD_LOG, _FEED_FILES)
        if high_water_mark := draft.notes.get("loaded_through"):
            high_water_mark = date.fromisoformat(high_water_mark)
            through = max(through, high_water_mark)
        incoming = (
            _filter_unprocessed(draft, feed, high_water_mark)
            .where(F.col("received_at") < _end_of_day(through))
            .withColumn("received_on", F.col("received_at").cast("date"))
        )
        inserted_count, deltas = _insert_new_sales(draft, incoming)
        draft.replace(
            LOAD_LOG, _build_load_log(_update_file_counts(draft, incoming), deltas)
        )
        draft.notes["loaded_through"] = through.isoformat()
    logger.info("inserted %d sales that came through %s", inserted_count, through)
    return inserted_count


def _end_of_day(day: date) -> Column:
    return F.lit(day + timedelta(days=1)).cast("timestamp_ntz")


def _filter_unprocessed(
    draft: Draft, feed: DataFrame, high_water_mark: date | None
) -> DataFrame:
    """Return feed rows not counted by an earlier run, with their source ``file_id``."""
    columns = ("received_at", *SALES_COLUMNS)
    if (files := listing.scan_source_files(feed)) is None:
        # Treat a feed without source files as one unnamed file that is rewritten before every run.
        return feed.select(F.lit(f"|{draft.version}|0").alias("file_id"), *columns)
    all_rows = feed.select(listing.file_id(), *columns)
    if high_water_mark is None:
        return all_rows
    is_new_day = F.col("received_at") >= _end_of_day(high_water_mark)
    new_files = listing.NewFiles(files, known=draft.read(_FEED_FILES))
    return all_rows.where(is_new_day).union(
        new_files.read(feed.where(~is_new_day), *columns)
    )


def _update_file_counts(draft: Draft, incoming: DataFrame) -> DataFrame:
    """Add incoming row counts to ``_FEED_FILES``, dropping stale counts for rewritten files."""
    counts = materialize(
        incoming.groupBy("file_id", "received_on").agg(
            F.count("*").alias("loaded"), F.count_if(has_null()).alias("null_rows")
        )
    )
    existing = draft.read(_FEED_FILES)
    current = counts.select(F.col("file_id").alias("current"))
    same_path = listing.extract_file_path("file_id") == listing.extract_file_path(
        "current"
    )
    is_rewritten = same_path & (F.col("file_id") != F.col("current"))
    return draft.replace(
        _FEED_FILES, existing.join(current, is_rewritten, "anti").union(counts)
    )


def _insert_new_sales(draft: Draft, incoming: DataFrame) -> tuple[int, DataFrame]:
    """Insert new sales. Return their count and the deltas that sum to each day's ``inserted``."""
    min_received_on = F.min("received_on").alias("received_on")
    sales = materialize(
        drop_nulls(incoming).groupBy(*SALES_COLUMNS).agg(min_received_on)
    )
    deltas = [draft.read(LOAD_LOG).select("received_on", "inserted")]
    if draft.partitions(SALES_BY_MONTH):
        stored, corrections = (
            find_candidate_matches(draft, table, sales).select(*sales.columns)
            for table in (SALES_BY_MONTH, _EARLIER_ARRIVALS)
        )
        matches = stored.union(corrections).groupBy(*SALES_COLUMNS)
        existing = matches.agg(F.struct(min_received_on).alias("known"))
        joined = Lookup(existing, SALES_COLUMNS).join_for_reuse(sales)
        sales = joined.where(F.isnull("known"))
        backdated = joined.where(F.col("received_on") < F.col("known.received_on"))
        if not backdated.isEmpty():
            deltas.append(
                draft.append(_EARLIER_ARRIVALS, backdated).select(
                    "received_on", F.lit(1)
                )
            )
            deltas.append(backdated.select("known.received_on", F.lit(-1)))
    new_sales = draft.append(SALES_BY_MONTH, sales)
    deltas.append(new_sales.select("received_on", F.lit(1)))
    return new_sales.count(), reduce(DataFrame.union, deltas)


def _build_load_log(file_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Build the daily load log. The unpartitioned window holds only one row per day."""
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("loaded", "null_rows", "inserted")
    )
    return (
        file_counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy("received_on")
        .agg(*sums)
        .withColumns(
            {
                "already_known": F.col("loaded")
                - F.col("null_rows")
                - F.col("inserted"),
                "table_rows": F.sum("inserted").over(Window.orderBy("received_on")),
            }
        )
    )

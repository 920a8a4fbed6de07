"""Merge full daily snapshots into stored tables, preserving unchanged data.

Each job takes a raw sales snapshot and its date, ``morning``. The date is published atomically with
the tables, so reruns and restarts are idempotent. A new input for the latest snapshot date is
treated as a correction; an input for an earlier date is skipped with a warning.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import with_calendar
from cuadre.operators.cleaning import clean, drop_nulls
from cuadre.operators.ingest import select_columns
from cuadre.plans.exports import REPORT_SCHEMA
from cuadre.plans.tables import (
    SALES_BY_MONTH,
    get_latest_snapshot_date,
    set_snapshot_date,
    sale_month,
)
from cuadre.reports.summaries import REGION_MONTH, round_to_cents, monthly_revenue
from cuadre.schema import SALES_COLUMNS, SALES_SCHEMA
from cuadre.sources.literals import literal_frame
from cuadre.sources.store import Draft, Store, Table, publishing

logger = logging.getLogger(__name__)

_OPEN_PARTITION = "open"


def _valid_to_partition() -> Column:
    return F.coalesce(F.col("valid_to").cast("string"), F.lit(_OPEN_PARTITION))


SUMMARY = Table(
    "monthly_summary", f"{REPORT_SCHEMA}, inserted_on date, updated_on date"
)
MONTH_ACTIONS = Table(
    "month_actions",
    "snapshot_date date, anio int, mes int, action string, month_rows bigint",
)
HISTORY = Table(
    "sales_history",
    f"{SALES_SCHEMA}, valid_from date, valid_to date",
    partition=_valid_to_partition,
)


def upsert_summary(raw: DataFrame, morning: date, location: str) -> None:
    """Upsert monthly totals into the summary and delete groups absent from the snapshot."""
    with publishing(raw.sparkSession, location) as draft:
        if not _advance_snapshot_date(draft, morning, SUMMARY):
            return
        incoming = round_to_cents(monthly_revenue(clean(raw))).alias("fresh")
        stored = draft.read(SUMMARY).alias("stored")
        join_condition = [incoming[key].eqNullSafe(stored[key]) for key in REGION_MONTH]
        is_unchanged = F.col("fresh.total_ventas") == F.col("stored.total_ventas")
        merged = incoming.join(stored, join_condition, "left").select(
            "fresh.*",
            F.coalesce("inserted_on", F.lit(morning)).alias("inserted_on"),
            F.when(is_unchanged, F.col("updated_on"))
            .otherwise(morning)
            .alias("updated_on"),
        )
        draft.replace(SUMMARY, merged)


def reload_changed_months(raw: DataFrame, morning: date, location: str) -> None:
    """Sync the sales table with the cleaned input, overwriting only changed month partitions.

    Months are compared row by row on the executors. Only one action per month is collected and
    appended to ``MONTH_ACTIONS``. A correction logs only the months it changes.
    """
    with publishing(raw.sparkSession, location) as draft:
        is_correction = get_latest_snapshot_date(draft, SALES_BY_MONTH) == morning
        if not _advance_snapshot_date(draft, morning, SALES_BY_MONTH):
            return
        stored = draft.read(SALES_BY_MONTH).withColumn("was_there", F.lit(True))
        stored_count = F.count("was_there")
        incoming_count = F.count("is_there")
        action = (
            F.when(stored_count == 0, "added")
            .when(incoming_count == 0, "removed")
            .when(F.least(stored_count, incoming_count) == F.count("*"), "kept")
            .otherwise("rewritten")
        )
        months = (
            with_calendar(_align_stored_and_incoming(stored, "was_there", raw))
            .groupBy(sale_month().alias("label"), "anio", "mes")
            .agg(action.alias("action"), incoming_count.alias("month_rows"))
            .collect()
        )
        if changed := [month.label for month in months if month.action != "kept"]:
            draft.replace(
                SALES_BY_MONTH, clean(raw).where(sale_month().isin(changed)), changed
            )
        months_to_log = [
            month for month in months if month.label in changed or not is_correction
        ]
        actions = [(morning, *month[1:]) for month in months_to_log]
        action_log = literal_frame(draft.spark, actions, MONTH_ACTIONS.schema)
        draft.append(MONTH_ACTIONS, action_log.coalesce(1))


def merge_history(raw: DataFrame, morning: date, location: str) -> None:
    """Merge a snapshot into the SCD Type 2 history, closing removed sales and opening new ones.

    Closed versions are partitioned by ``valid_to`` and never rewritten after that date, so a run's
    cost scales with the input size rather than the length of the history. A correction is
    reapplied to the versions that were open before the snapshot date.
    """
    with publishing(raw.sparkSession, location) as draft:
        if not _advance_snapshot_date(draft, morning, HISTORY):
            return
        mutable_partitions = [_OPEN_PARTITION, morning.isoformat()]
        previous = draft.read(HISTORY, mutable_partitions).where(
            F.col("valid_from") < morning
        )
        versions = _align_stored_and_incoming(previous, "valid_from", raw).withColumns(
            {
                "valid_from": F.coalesce("valid_from", F.lit(morning)),
                "valid_to": F.when(F.isnull("is_there"), morning),
            }
        )
        draft.replace(HISTORY, versions, mutable_partitions)


def sales_as_of(spark: SparkSession, location: str, day: date) -> DataFrame:
    """Return the clean sales from the latest snapshot on or before ``day``."""
    store = Store(spark, location)
    partitions = [
        label
        for label in store.partitions(HISTORY)
        if label == _OPEN_PARTITION or label > str(day)
    ]
    return (
        store.read(HISTORY, partitions)
        .where(F.col("valid_from") <= day)
        .select(*SALES_COLUMNS)
    )


def _advance_snapshot_date(draft: Draft, morning: date, table: Table) -> bool:
    """Advance a table's snapshot date, creating the table if absent. Return False if stale."""
    latest_date = get_latest_snapshot_date(draft, table)
    if latest_date and morning < latest_date:
        logger.warning(
            "passing over %s, because %s has been merged", morning, latest_date
        )
        return False
    set_snapshot_date(draft, table, morning)
    draft.create(table)
    return True


def _align_stored_and_incoming(
    stored: DataFrame, marker_col: str, raw: DataFrame
) -> DataFrame:
    """Return one row per distinct sale, with the stored ``marker_col`` and incoming ``is_there``.

    Each marker is null if the sale is absent from that side. A single aggregation both
    deduplicates the input and performs the full outer join with the table.
    """
    incoming = drop_nulls(select_columns(raw)).withColumn("is_there", F.lit(True))
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*SALES_COLUMNS)
        .agg(F.max(marker_col).alias(marker_col), F.max("is_there").alias("is_there"))
    )

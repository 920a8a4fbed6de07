"""Preconfigured runs of the batch jobs over the inputs in a data directory.

Each function runs its job in a new scratch location and returns the stored output. To persist the
results, call the jobs directly with your own locations.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.errors import NullValueError
from cuadre.functions.money import amount, sum_amounts
from cuadre.plans import deliveries, exports, loads, merges, quarantine, refresh, tables
from cuadre.plans.purge import Refresher
from cuadre.quality.snapshots import split_by_snapshot_date
from cuadre.reports.summaries import numbered_report
from cuadre.schema import AMOUNT_TYPE, MONEY_TYPE
from cuadre.sources.formats import FORMATS, read_files
from cuadre.sources.inputs import (
    CSV_RECORDS,
    DELIVERED_FILES,
    FEED,
    PRODUCT_LIMITS,
    RAW_SALES,
    SNAPSHOTS,
    read_clean_sales,
)
from cuadre.sources.literals import literal_frame
from cuadre.sources.scratch import scratch_location
from cuadre.sources.store import Store, Table, publishing

logger = logging.getLogger(__name__)

REGION_PRODUCT_TOTALS = """
SELECT region, producto, count(*) AS transacciones, sum(cantidad) AS unidades_vendidas,
       sum(cantidad * precio_unitario) AS total_ventas
FROM ventas
GROUP BY region, producto
"""
# The four standard reports, in the SQLite dialect that analysts use.
STANDARD_REPORTS = {
    "monthly": """
        SELECT region, CAST(strftime('%Y', fecha) AS INTEGER) AS año,
               CAST(strftime('%m', fecha) AS INTEGER) AS mes,
               sum(cantidad * precio_unitario) AS total_ventas
        FROM ventas_raw GROUP BY region, año, mes;""",
    "product": """
        SELECT producto, count(*) AS transacciones, sum(cantidad) AS unidades_vendidas,
               sum(cantidad * precio_unitario) AS total_ventas
        FROM ventas_raw GROUP BY producto;""",
    "region": """
        SELECT region, avg(cantidad * precio_unitario) AS promedio_venta
        FROM ventas_raw GROUP BY region;""",
    "top": """
        -- Equal amounts each take a place.
        SELECT cantidad * precio_unitario AS venta_total
        FROM ventas_raw ORDER BY venta_total DESC LIMIT 10;""",
}


def folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from delivered CSV files, skipping rejected ones, and return the monthly report."""
    location = scratch_location(spark, "folder")
    refresh.refresh_from_files(
        DELIVERED_FILES.read(spark, data_dir), location, location
    )
    return exports.read_report(spark, location)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report published by each daily snapshot's refresh."""
    table_path = scratch_location(spark, "table")
    report_path = scratch_location(spark, "report")
    reports = [literal_frame(spark, [], f"snapshot_date date, {exports.REPORT_SCHEMA}")]
    for snapshot_date, raw in split_by_snapshot_date(SNAPSHOTS.read(spark, data_dir)):
        refresh.refresh(raw, table_path, report_path, morning=snapshot_date)
        report = exports.read_report(spark, report_path)
        reports.append(report.select(F.lit(snapshot_date).alias("snapshot_date"), "*"))
    return _union_all(reports)


def strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's not-null validation result and the live table's totals afterwards."""
    location = scratch_location(spark, "strict")
    tables.create_sales_table(spark, location)
    outcomes = []
    for snapshot_date, raw in split_by_snapshot_date(SNAPSHOTS.read(spark, data_dir)):
        try:
            refresh.refresh(
                raw, location, location, on_null="fail", morning=snapshot_date
            )
        except NullValueError as error:
            logger.error("the input of %s is refused: %s", snapshot_date, error)
            null_rows = error.null_rows
        else:
            null_rows = 0
        store = Store(spark, location)
        table_stats = (
            store.read(tables.SALES).agg(F.count("*"), sum_amounts(amount())).first()
        )
        latest_date = tables.get_latest_snapshot_date(store, tables.SALES)
        outcomes.append(
            (snapshot_date, null_rows, null_rows == 0, latest_date, *table_stats)
        )
    schema = (
        "snapshot_date date, null_rows bigint, accepted boolean, live_snapshot date, "
        f"table_rows bigint, table_total {AMOUNT_TYPE}"
    )
    return literal_frame(spark, outcomes, schema)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from every snapshot and return the row counts recorded in the audit table."""
    location = scratch_location(spark, "daily")

    def refresh_with_audit(
        raw: DataFrame, snapshot_date: date, audit_location: str
    ) -> None:
        run = refresh.refresh(raw, location, location, morning=snapshot_date)
        refresh.record_run(spark, audit_location, snapshot_date, run)

    audit = _run_per_snapshot(spark, data_dir, refresh_with_audit, refresh.AUDIT)
    return audit.drop("started_at", "seconds")


def storage_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals over all table files and the latest report after each refresh and purge."""
    table_path = scratch_location(spark, "table")
    report_path = scratch_location(spark, "report")
    refresher = Refresher(spark, table_path, report_path, keep=0)
    metrics = []
    for snapshot_date, raw in split_by_snapshot_date(SNAPSHOTS.read(spark, data_dir)):
        refresher.refresh(raw, morning=snapshot_date)
        refresher.purge()
        sales = spark.read.schema(tables.SALES.schema).parquet(
            table_path, recursiveFileLookup=True
        )
        latest_paths = [exports.latest_report_path(report_path)]
        report = read_files(spark, latest_paths, "csv", exports.export_table().schema)
        table_stats = sales.agg(F.count("*"), sum_amounts(amount())).first()
        report_stats = report.agg(
            F.count("*"), sum_amounts(F.col("total_ventas")).cast(MONEY_TYPE)
        ).first()
        metrics.append((snapshot_date, *table_stats, *report_stats))
    schema = (
        f"snapshot_date date, stored_rows bigint, stored_total {AMOUNT_TYPE}, "
        f"report_rows bigint, report_total {MONEY_TYPE}"
    )
    return literal_frame(spark, metrics, schema)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table after a create, a load and a second create that preserves its rows."""
    location = scratch_location(spark, "table")
    tables.create_sales_table(spark, location)
    tables.replace_sales(RAW_SALES.read(spark, data_dir), location)
    tables.create_sales_table(spark, location)
    return tables.read_sales(spark, location)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned sales table after overwriting it with each snapshot in turn."""
    return _run_per_snapshot(
        spark,
        data_dir,
        lambda raw, _, location: tables.replace_sales(raw, location),
        tables.SALES,
    )


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded batches, each atomically, in two loads and return the sales table."""
    location = scratch_location(spark, "table")
    feed = FEED.read(spark, data_dir)
    min_batch_id, max_batch_id = (
        feed.agg(F.min("batch_id"), F.max("batch_id")).fillna(0).first()
    )
    is_first_half = F.col("batch_id") <= (min_batch_id + max_batch_id) // 2
    for predicate in (is_first_half, ~is_first_half):
        loads.append_batches(feed.where(predicate), location)
    return tables.read_sales(spark, location)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw sales, clean the table in place and return it."""
    location = scratch_location(spark, "table")
    tables.replace_sales(RAW_SALES.read(spark, data_dir), location)
    tables.clean_stored_sales(spark, location)
    return tables.read_sales(spark, location)


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files in two runs split by arrival date, and return each file's status."""
    location = scratch_location(spark, "deliveries")
    files = DELIVERED_FILES.read(spark, data_dir)
    received_on = F.col("received_at").cast("date")
    median_date = files.agg(F.percentile_approx(received_on, 0.5)).first()[0]
    for available_files in (files.where(received_on <= F.lit(median_date)), files):
        deliveries.load_files(available_files, location, location)
    ledger = Store(spark, location).read(deliveries.LEDGER)
    return ledger.withColumn("file_id", F.col("file_id").cast("bigint")).drop(
        "file_name", "received_at", "detail"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay outcome of each quarantined record whose only error is number format."""
    location = scratch_location(spark, "quarantine")
    quarantine.load_with_quarantine(
        CSV_RECORDS.read(spark, data_dir), location, location
    )
    quarantine.replay_quarantine(spark, location, location)
    replayed = Store(spark, location).read(quarantine.REPLAYED_RECORDS)
    return replayed.select(
        "row_no", "cantidad", "precio_unitario", "outcome", "recovered_amount"
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV record removed by cleaning, with its rejection reason."""
    location = scratch_location(spark, "quarantine")
    quarantine.load_with_quarantine(
        CSV_RECORDS.read(spark, data_dir), location, location
    )
    rejected = Store(spark, location).read(quarantine.REJECTED_RECORDS)
    return rejected.select("row_no", "reason", "duplicate_of", "null_columns")


def range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sale against its product's limits on the sale date, quarantining failures."""
    raw = RAW_SALES.read(spark, data_dir)
    limits = PRODUCT_LIMITS.read(spark, data_dir)
    return quarantine.validate_ranges(
        raw, limits, scratch_location(spark, "quarantine")
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly report as CSV, JSON and Parquet, and read each export back."""
    location = scratch_location(spark, "report")
    exports.export_report(read_clean_sales(spark, data_dir), location, FORMATS)
    return _union_all(
        exports.read_report(spark, location, fmt).select(
            F.lit(fmt).alias("format"), "*"
        )
        for fmt in FORMATS
    )


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly report and read it back with row numbers and a total row count."""
    location = scratch_location(spark, "report")
    exports.export_report(read_clean_sales(spark, data_dir), location)
    return numbered_report(exports.read_report(spark, location))


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the four reports published from one version of the clean table."""
    location = scratch_location(spark, "pack")
    tables.replace_sales(read_clean_sales(spark, data_dir), location)
    exports.publish_reports(tables.read_sales(spark, location), location)
    return exports.control_totals(spark, location)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in three incremental runs of whole days and return the daily load log."""
    location = _new_location(spark, loads.LOAD_LOG)
    feed = FEED.read(spark, data_dir)
    received_on = F.col("received_at").cast("date")
    min_date, max_date = feed.agg(F.min(received_on), F.max(received_on)).first()
    for run in (1, 2, 3) if min_date else ():
        loads.load_new_sales(
            feed, location, through=min_date + (max_date - min_date) * run // 3
        )
    return Store(spark, location).read(loads.LOAD_LOG)


def summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly summary after upserting every snapshot's totals."""
    return _run_per_snapshot(spark, data_dir, merges.upsert_summary, merges.SUMMARY)


def changed_months_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which month partitions each snapshot added, rewrote, removed or left unchanged."""
    return _run_per_snapshot(
        spark, data_dir, merges.reload_changed_months, merges.MONTH_ACTIONS
    )


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 sales history, from which any past snapshot can be reconstructed."""
    return _run_per_snapshot(spark, data_dir, merges.merge_history, merges.HISTORY)


def _run_per_snapshot(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, date, str], None],
    output: Table,
) -> DataFrame:
    location = _new_location(spark, output)
    for snapshot_date, raw in split_by_snapshot_date(SNAPSHOTS.read(spark, data_dir)):
        job(raw, snapshot_date, location)
    return Store(spark, location).read(output)


def _new_location(spark: SparkSession, table: Table) -> str:
    with publishing(spark, scratch_location(spark, table.name)) as draft:
        draft.create(table)
    return draft.location


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

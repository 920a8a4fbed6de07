"""File ingestion with an audit ledger of deliveries and source-file lineage for each sale."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.errors import format_error
from cuadre.functions.money import amount, sum_amounts
from cuadre.functions.rows import has_null
from cuadre.operators.ingest import cast_records
from cuadre.operators.novelty import find_new_rows
from cuadre.plans.tables import SALES_BY_MONTH
from cuadre.schema import AMOUNT_TYPE, SALES_COLUMNS
from cuadre.sources.drop_folder import (
    OK,
    ParsedFiles,
    error_detail,
    parse_files,
    open_folder,
)
from cuadre.sources.scratch import materialize, releasing_scratch
from cuadre.sources.store import Draft, Table, publishing_together

logger = logging.getLogger(__name__)

LEDGER = Table(
    "delivery_ledger",
    "file_id string, file_name string, received_at timestamp_ntz, status string, detail string, "
    "records bigint, null_rows bigint, new_sales bigint, already_known bigint, "
    f"new_total {AMOUNT_TYPE}",
)


def load_folder(
    spark: SparkSession, folder: str, table_location: str, ledger_location: str
) -> None:
    """Load unprocessed files from a drop folder and record them in the ledger."""
    _load_deliveries(
        spark,
        lambda processed: open_folder(spark, folder, processed),
        table_location,
        ledger_location,
    )


def load_files(files: DataFrame, table_location: str, ledger_location: str) -> None:
    """Like :func:`load_folder`, for files provided as DataFrame rows."""

    def open_new(processed: DataFrame) -> ParsedFiles:
        ids = processed.select(
            F.col("file_id").try_cast(files.schema["file_id"].dataType)
        )
        return parse_files(files.join(ids.toDF("file_id"), "file_id", "left_anti"))

    _load_deliveries(files.sparkSession, open_new, table_location, ledger_location)


def stage_deliveries(draft: Draft, parsed: ParsedFiles) -> tuple[DataFrame, DataFrame]:
    """Append the new sales and one ledger entry per file to the draft, and return both.

    Each sale is attributed to the first file containing it, by arrival time and then file ID. A
    single aggregation deduplicates sales and counts each file's incomplete rows.
    """
    incomplete = has_null()
    grouped = materialize(
        cast_records(parsed.records)
        .groupBy(
            F.when(incomplete, F.col("file_id")).alias("incomplete_in"),
            *(F.when(~incomplete, F.col(name)).alias(name) for name in SALES_COLUMNS),
        )
        .agg(
            F.min(F.struct("received_at", "file_id")).alias("first"),
            F.count("*").alias("rows"),
        )
    )
    sales = grouped.where(F.isnull("incomplete_in")).select(
        *SALES_COLUMNS, F.col("first.file_id").cast("string").alias("file_id")
    )
    new_sales = draft.append(
        SALES_BY_MONTH, find_new_rows(draft, SALES_BY_MONTH, sales)
    )
    new_sales_by_file = new_sales.groupBy("file_id").agg(
        F.count("*").alias("new_sales"), sum_amounts(amount()).alias("new_total")
    )
    null_rows = grouped.where(F.isnotnull("incomplete_in")).select(
        F.col("incomplete_in").cast("string").alias("file_id"),
        F.col("rows").alias("null_rows"),
    )
    is_ok = F.col("status") == OK
    file_statuses = parsed.verdicts.withColumns(
        {
            "file_id": F.col("file_id").cast("string"),
            "detail": error_detail(),
            "records": F.when(is_ok, F.col("records")),
            "status": F.when(is_ok, "loaded").otherwise(F.col("status")),
        }
    )
    entries = draft.append(
        LEDGER,
        file_statuses.join(new_sales_by_file, "file_id", "left")
        .join(null_rows, "file_id", "left")
        .fillna(0)
        .withColumn(
            "already_known", F.col("records") - F.col("null_rows") - F.col("new_sales")
        ),
    )
    for entry in entries.where(F.isnotnull("detail")).toLocalIterator():
        logger.error("%s: %s %s", entry.status, entry.file_name, entry.detail)
    return new_sales, entries


@releasing_scratch()
def _load_deliveries(
    spark: SparkSession,
    open_new: Callable[[DataFrame], ParsedFiles],
    table_location: str,
    ledger_location: str,
) -> None:
    """Publish sales and ledger atomically in one location, so they stay consistent on failure.

    If ``ledger_location`` is a different location, it holds a replica that is synced on every run.
    """
    try:
        with publishing_together(spark, table_location, ledger_location) as (
            tables,
            ledger,
        ):
            tables.create(LEDGER)
            stage_deliveries(tables, open_new(tables.read(LEDGER).select("file_id")))
            if ledger is not tables:
                ledger.create(LEDGER)
                missing = tables.read(LEDGER).join(
                    ledger.read(LEDGER), "file_id", "left_anti"
                )
                ledger.append(LEDGER, missing)
    except Exception as error:
        logger.error("%s", format_error(error))
        raise

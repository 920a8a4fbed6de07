"""Streaming ingestion into the clean sales table and its summary tables.

Each job takes a streaming source and a dedicated output location, and starts a query as
described in :func:`cuadre.streaming.runner.start`.
"""

import logging
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.errors import MissingInputError
from cuadre.functions.money import amount
from cuadre.functions.rows import has_null
from cuadre.operators.cleaning import clean
from cuadre.operators.ingest import select_columns
from cuadre.operators.lookup import Lookup
from cuadre.operators.novelty import find_new_rows
from cuadre.operators.ranking import top_per_group
from cuadre.plans.deliveries import LEDGER, stage_deliveries
from cuadre.plans.exports import PRODUCT_SCHEMA
from cuadre.plans.tables import SALES_BY_MONTH, CleaningCounts
from cuadre.reports.summaries import (
    REGION_MONTH,
    round_to_cents,
    monthly_revenue,
    product_totals,
)
from cuadre.schema import AMOUNT_TYPE, SALES_SCHEMA
from cuadre.sources.drop_folder import (
    REFUSED_FILES,
    ParsedFiles,
    parse_files,
    open_folder,
)
from cuadre.sources.filesystem import Folder
from cuadre.sources.scratch import materialize
from cuadre.sources.store import Draft, Store, Table
from cuadre.streaming.runner import add_to_totals, start

logger = logging.getLogger(__name__)

MONTHLY_REVENUE = Table(
    "monthly_revenue", f"region string, anio int, mes int, total_ventas {AMOUNT_TYPE}"
)
PRODUCT_SUMMARY = Table("product_summary", PRODUCT_SCHEMA)
TOP_SALES = Table(
    "top_sales", f"{SALES_SCHEMA}, venta_total {AMOUNT_TYPE}, position int"
)

_FILE_TABLES = [SALES_BY_MONTH, LEDGER, REFUSED_FILES, PRODUCT_SUMMARY]


def store_new_sales(draft: Draft, batch: DataFrame) -> DataFrame:
    """Append and return a batch's clean sales that aren't stored yet, and update the row counts."""
    clean_df = materialize(clean(batch))
    new_sales_df = draft.append(
        SALES_BY_MONTH, find_new_rows(draft, SALES_BY_MONTH, clean_df)
    )
    loaded_count, null_count = batch.agg(F.count("*"), F.count_if(has_null())).first()
    _accumulate_counts(draft, loaded_count, null_count, new_sales_df.count())
    return new_sales_df


def ingest_counts(spark: SparkSession, location: str) -> CleaningCounts:
    """Return a location's cumulative cleaning counts. Every incomplete row counts as a null row."""
    metadata = Store(spark, location).notes
    return CleaningCounts(
        *(metadata.get(field.name, 0) for field in fields(CleaningCounts))
    )


def ingest_sales(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest each complete sale from a feed exactly once."""
    return start(feed, location, [SALES_BY_MONTH], store_new_sales, interval)


def track_monthly_revenue(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`ingest_sales`, but also add each new sale to the revenue for its sale month."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_sales_df = store_new_sales(draft, batch)
        add_to_totals(
            draft, MONTHLY_REVENUE, monthly_revenue(new_sales_df), REGION_MONTH
        )

    return start(
        feed, location, [SALES_BY_MONTH, MONTHLY_REVENUE], process_batch, interval
    )


def read_monthly_summary(spark: SparkSession, location: str) -> DataFrame:
    """Read monthly revenue rounded to cents. It is stored unrounded to keep running sums exact."""
    return round_to_cents(Store(spark, location).read(MONTHLY_REVENUE))


def ingest_files(
    files: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming CSV files and update the product summary. Invalid files are only listed."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _store_files(draft, parse_files(batch))

    return start(files, location, _FILE_TABLES, process_batch, interval)


def watch_folder(
    spark: SparkSession, folder: str, location: str, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`ingest_files`, but poll a folder for fully written files moved into it.

    Spark's file source would skip reused names and empty files, and load each file as one row.
    Instead, a rate stream acts as the trigger, and each batch loads the files not in the ledger.
    """
    if not Folder(spark, folder).exists():
        raise MissingInputError(f"no input at {folder}")

    def process_batch(draft: Draft, _: DataFrame) -> None:
        parsed_files = open_folder(
            draft.spark, folder, known=draft.read(LEDGER).select("file_id")
        )
        if not parsed_files.verdicts.isEmpty():
            _store_files(draft, parsed_files)

    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(trigger_df, location, _FILE_TABLES, process_batch, interval)


def track_top_sales(
    feed: DataFrame, location: str, interval: str | None = None, count: int = 10
) -> StreamingQuery:
    """Maintain the top ``count`` sales by amount for each region.

    The ranking is the only state needed: sales are ordered by all columns, so an evicted sale
    can't re-enter as a later duplicate. Once a region's ranking is full, rows below its lowest
    amount are filtered out on read, before any shuffle.
    """
    order_by = [
        F.desc("venta_total"),
        "fecha",
        "producto",
        "cantidad",
        "precio_unitario",
    ]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        current_top_df = draft.read(TOP_SALES)
        cutoffs_df = current_top_df.where(F.col("position") == count).select(
            "region", "venta_total"
        )
        is_below_cutoff = amount() < F.col("venta_total")
        eligible_df = Lookup(cutoffs_df, ["region"]).join(
            select_columns(batch), "left_anti", is_below_cutoff
        )
        combined_df = select_columns(current_top_df).unionByName(eligible_df)
        candidates_df = clean(combined_df).withColumn("venta_total", amount())
        draft.replace(
            TOP_SALES, top_per_group(candidates_df, ["region"], order_by, count)
        )

    return start(feed, location, [TOP_SALES], process_batch, interval)


def _store_files(draft: Draft, parsed_files: ParsedFiles) -> None:
    new_sales_df, ledger_df = stage_deliveries(draft, parsed_files)
    rejected_df = ledger_df.where(F.isnotnull("detail")).withColumnRenamed(
        "status", "reason"
    )
    draft.append(REFUSED_FILES, rejected_df)
    add_to_totals(draft, PRODUCT_SUMMARY, product_totals(new_sales_df), ["producto"])
    totals_df = ledger_df.agg(*map(F.sum, ("records", "null_rows", "new_sales")))
    _accumulate_counts(draft, *totals_df.fillna(0).first())


def _accumulate_counts(
    draft: Draft, loaded_count: int, null_count: int, inserted_count: int
) -> None:
    counts = CleaningCounts(
        loaded_count,
        loaded_count - null_count - inserted_count,
        null_count,
        inserted_count,
    )
    logger.info("batch stored: %s", counts)
    for name, count in asdict(counts).items():
        draft.notes[name] = draft.notes.get(name, 0) + count

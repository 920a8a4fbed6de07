"""Sales table definitions and basic operations."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from cuadre.functions.dates import month_label, sale_day
from cuadre.operators.cleaning import clean_with_metrics
from cuadre.schema import SALES_COLUMNS, SALES_SCHEMA
from cuadre.session import limit_task_size
from cuadre.sources.scratch import materialize, releasing_scratch
from cuadre.sources.store import Draft, Store, Table, publishing

logger = logging.getLogger(__name__)


def sale_month() -> Column:
    """Return a sale's month partition key. Duplicates share it regardless of arrival time."""
    return month_label(sale_day())


def by_month(name: str, schema: str = SALES_SCHEMA, trace: str = "") -> Table:
    """Define a month-partitioned sales table that supports efficient lookups of existing sales."""
    return Table(name, schema, "parquet", sale_month, sale_day, SALES_COLUMNS, trace)


SALES = Table("ventas", SALES_SCHEMA)
# The same table in the layout used by incremental jobs, with arrival date and source file lineage.
SALES_BY_MONTH = by_month("ventas", trace="received_on date, file_id string")


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts from cleaning; ``duplicates``, ``null_rows`` and ``clean`` sum to ``loaded``."""

    loaded: int
    duplicates: int
    null_rows: int
    clean: int

    def __str__(self) -> str:
        return (
            f"{self.loaded} rows loaded, {self.duplicates} duplicates and "
            f"{self.null_rows} null rows removed, {self.clean} kept"
        )


def read_sales(spark: SparkSession, location: str) -> DataFrame:
    """Read the current sales table at a location, regardless of which job wrote it."""
    return Store(spark, location).read(SALES)


def stored_layout(store: Store) -> Table:
    """Return the table definition to use for appending rows without changing the stored layout."""
    return SALES_BY_MONTH if store.has_layout(SALES_BY_MONTH) else SALES


def get_latest_snapshot_date(store: Store, table: Table) -> date | None:
    """Return the date of the latest snapshot loaded into a table, if any."""
    snapshot_date = store.notes.get(f"{table.name}_morning")
    return date.fromisoformat(snapshot_date) if snapshot_date else None


def set_snapshot_date(draft: Draft, table: Table, snapshot_date: date) -> None:
    """Record a table's snapshot date in the draft's metadata, to be published with the table."""
    draft.notes[f"{table.name}_morning"] = snapshot_date.isoformat()


def create_sales_table(spark: SparkSession, location: str) -> None:
    """Create an empty sales table if it does not exist."""
    with publishing(spark, location) as draft:
        draft.create(SALES)


def replace_sales(sales: DataFrame, location: str) -> None:
    """Overwrite the sales table with the given rows, without cleaning them."""
    with publishing(sales.sparkSession, location) as draft:
        draft.replace(SALES, sales)


def clean_stored_sales(spark: SparkSession, location: str) -> CleaningCounts:
    """Deduplicate the stored table, then drop rows with nulls, preserving its layout."""
    with publishing(spark, location) as draft, releasing_scratch():
        with limit_task_size(spark, draft.read(SALES).count()):
            if draft.has_layout(SALES_BY_MONTH):
                stored = draft.read_stored(SALES_BY_MONTH)
                sales, metrics = clean_with_metrics(stored, "received_on", "file_id")
                draft.replace(SALES_BY_MONTH, materialize(sales))
            else:
                sales, metrics = clean_with_metrics(draft.read(SALES))
                draft.replace(SALES, sales)
    counts = CleaningCounts(**metrics.get)
    logger.info("table cleaned: %s", counts)
    return counts

"""Quarantine invalid records with a rejection reason so the sender can correct them."""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import amount
from cuadre.functions.numbers import repair_price, repair_quantity
from cuadre.functions.rows import has_null
from cuadre.operators.cleaning import drop_nulls, keep_first
from cuadre.operators.ingest import present, cast_records
from cuadre.operators.lookup import Lookup
from cuadre.plans.tables import SALES, stored_layout
from cuadre.quality.limits import check_limits, limits_timeline
from cuadre.schema import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    SALES_COLUMNS,
    SALES_SCHEMA,
    TEXT_COLUMNS,
)
from cuadre.sources.scratch import materialize, releasing_scratch
from cuadre.sources.store import Table, publishing, publishing_together

_ORIGINAL_COLUMNS = {f"original_{name}": name for name in SALES_COLUMNS}
_ORIGINAL_COLUMNS_SCHEMA = ", ".join(f"{name} string" for name in _ORIGINAL_COLUMNS)

REJECTED_RECORDS = Table(
    "rejected_records",
    f"row_no bigint, reason string, duplicate_of bigint, null_columns string, {_ORIGINAL_COLUMNS_SCHEMA}",
)
REPLAYED_RECORDS = Table(
    "replayed_records",
    f"row_no bigint, cantidad bigint, precio_unitario {PRICE_TYPE}, outcome string, "
    f"recovered_amount {AMOUNT_TYPE}, {_ORIGINAL_COLUMNS_SCHEMA}",
)
INVALID_SALES = Table(
    "invalid_sales",
    f"{SALES_SCHEMA}, valid_from date, bad_cantidad boolean, bad_precio boolean",
)


@releasing_scratch()
def load_with_quarantine(
    records: DataFrame, table_location: str, quarantine_location: str
) -> None:
    """Overwrite the sales table with the valid text records, and the quarantine with the rest.

    The rejection reason is ``duplicate`` if a lower ``row_no`` has the same values after casting,
    otherwise ``missing`` if a field is missing, otherwise ``bad_number`` if a numeric cast fails.
    """
    deduplicated = materialize(keep_first(cast_records(records)))
    flagged = deduplicated.where((F.col("removed") > 0) | has_null()).select(
        *SALES_COLUMNS,
        F.col("row_no").alias("first_row"),
        (F.col("removed") + 1).alias("copies"),
    )
    original_columns = {alias: F.col(name) for alias, name in _ORIGINAL_COLUMNS.items()}
    typed = cast_records(records.withColumns(original_columns))

    is_duplicate = F.col("row_no") > F.col("first_row")
    is_missing = _has_missing_field()
    rejection_columns = {
        "reason": F.when(is_duplicate, "duplicate")
        .when(is_missing, "missing")
        .otherwise("bad_number"),
        "duplicate_of": F.when(is_duplicate, F.col("first_row")),
        "null_columns": F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in SALES_COLUMNS)
        ),
    }
    rejected = (
        Lookup(flagged, SALES_COLUMNS, "copies")
        .join(typed)
        .where(is_duplicate | has_null())
    )

    locations = (table_location, quarantine_location)
    with publishing_together(records.sparkSession, *locations) as (tables, quarantine):
        tables.replace(SALES, drop_nulls(deduplicated))
        quarantine.replace(REJECTED_RECORDS, rejected.withColumns(rejection_columns))
        quarantine.notes["quarantined"] = uuid.uuid4().hex


@releasing_scratch()
def replay_quarantine(
    spark: SparkSession, table_location: str, quarantine_location: str
) -> None:
    """Repair numbers in quarantined records with no missing fields, and append recovered sales.

    Each such record is logged in ``REPLAYED_RECORDS``, alongside the sales table, as
    ``unrepaired``, ``duplicate`` (of a stored sale or an earlier record) or ``recovered``. Of
    these, only unrepaired records stay in quarantine. The log is published atomically with the
    sales and the quarantine's load ID, so a rerun or restart only finishes the quarantine cleanup.
    """
    with publishing_together(spark, table_location, quarantine_location) as (
        tables,
        quarantine,
    ):
        rejected = quarantine.read(REJECTED_RECORDS)
        load_id = quarantine.notes.get("quarantined", "")
        if tables.notes.get("replayed") != load_id:
            outcomes = materialize(
                _assign_replay_outcomes(_repair_records(rejected), tables.read(SALES))
            )
            tables.append(
                stored_layout(tables), outcomes.where(F.col("outcome") == "recovered")
            )
            tables.replace(REPLAYED_RECORDS, outcomes)
            tables.notes["replayed"] = load_id
        resolved = tables.read(REPLAYED_RECORDS).where(F.col("outcome") != "unrepaired")
        quarantine.replace(
            REJECTED_RECORDS, rejected.join(resolved, "row_no", "left_anti")
        )


def validate_ranges(
    raw: DataFrame, limits: DataFrame, quarantine_location: str
) -> DataFrame:
    """Overwrite the quarantine with out-of-range sales, and return all validation results."""
    results = materialize(check_limits(raw, limits_timeline(limits)), split_by="status")
    with publishing(raw.sparkSession, quarantine_location) as quarantine:
        quarantine.replace(INVALID_SALES, results.where(F.col("status") == "invalid"))
    return results


def _has_missing_field() -> Column:
    return reduce(or_, (present(F.col(name)).isNull() for name in _ORIGINAL_COLUMNS))


def _repair_records(rejected: DataFrame) -> DataFrame:
    repaired_columns = {name: F.col(f"original_{name}") for name in TEXT_COLUMNS} | {
        "cantidad": repair_quantity(F.col("original_cantidad")),
        "precio_unitario": repair_price(F.col("original_precio_unitario")),
    }
    repairable = rejected.where((F.col("null_columns") != "") & ~_has_missing_field())
    return materialize(repairable.withColumns(repaired_columns))


def _assign_replay_outcomes(repaired: DataFrame, sales: DataFrame) -> DataFrame:
    deduplicated = keep_first(drop_nulls(repaired))
    # Use the small set of repaired sales as the lookup side to scan the table without a shuffle.
    existing = Lookup(deduplicated, SALES_COLUMNS).join(sales).select("row_no")
    recovered = (
        deduplicated.select("row_no")
        .subtract(existing)
        .withColumn("outcome", F.lit("recovered"))
    )
    fallback_outcome = F.when(has_null(), "unrepaired").otherwise("duplicate")
    return repaired.join(recovered, "row_no", "left").withColumns(
        {
            "recovered_amount": F.when(F.isnotnull("outcome"), amount()).otherwise(0),
            "outcome": F.coalesce("outcome", fallback_outcome),
        }
    )

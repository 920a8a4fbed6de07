"""Quantity and price range checks against configured limits, and price outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import sale_day
from cuadre.operators.as_of import AsOfTable
from cuadre.operators.cleaning import clean, drop_nulls
from cuadre.operators.ingest import select_columns
from cuadre.operators.lookup import Lookup
from cuadre.operators.ranking import middle_values
from cuadre.schema import SALES_COLUMNS


def limits_timeline(limits: DataFrame) -> AsOfTable:
    """Build an as-of table of product limits, using the strictest bounds on same-date conflicts."""
    strictest_limits = (
        limits.dropna(subset=["producto", "valid_from"])
        .groupBy("producto", "valid_from")
        .agg(
            *(F.max(name).alias(name) for name in ("cantidad_min", "precio_min")),
            *(F.min(name).alias(name) for name in ("cantidad_max", "precio_max")),
        )
    )
    return AsOfTable(strictest_limits, "producto")


def check_limits(raw: DataFrame, timeline: AsOfTable) -> DataFrame:
    """Return clean sales with their limits' effective date, two violation flags and a ``status``.

    Bounds are inclusive and null means unbounded. A sale is ``unchecked`` if it is undated or its
    product had no limits yet, otherwise ``valid`` or ``invalid``. Deduplication runs last, so a
    caller that filters by status only pays to deduplicate the matching rows.
    """

    def is_out_of_range(column: str, bounds_prefix: str) -> Column:
        in_range = F.col(column).between(
            F.col(f"{bounds_prefix}_min"), F.col(f"{bounds_prefix}_max")
        )
        return in_range.eqNullSafe(False)

    status = (
        F.when(F.isnull("valid_from"), "unchecked")
        .when(F.col("bad_cantidad") | F.col("bad_precio"), "invalid")
        .otherwise("valid")
    )
    complete_sales = drop_nulls(select_columns(raw)).withColumn("sale_day", sale_day())
    return (
        timeline.join(complete_sales, "sale_day")
        .select(
            *SALES_COLUMNS,
            "valid_from",
            is_out_of_range("cantidad", "cantidad").alias("bad_cantidad"),
            is_out_of_range("precio_unitario", "precio").alias("bad_precio"),
        )
        .withColumn("status", status)
        .distinct()
    )


def find_price_outliers(
    raw: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median.

    Only positive prices are considered. The second pass compares raw rows and deduplicates only
    the outliers, which avoids cleaning the input twice.
    """
    price = F.col("precio_unitario")
    priced_sales = drop_nulls(select_columns(raw)).where(price > 0)
    median_bounds = middle_values(clean(priced_sales), ["producto"], price).where(
        F.col("rows") >= min_sales
    )
    median_price = ((F.col("lower") + F.col("upper")) / 2).cast("decimal(19,5)")
    medians = median_bounds.select("producto", median_price.alias("median_price"))

    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged_sales = (
        Lookup(medians, ["producto"])
        .join(priced_sales)
        .withColumn("direction", direction)
    )
    return flagged_sales.where(F.isnotnull("direction")).distinct()


def find_invalid_limits(limits: DataFrame) -> DataFrame:
    """Return invalid limit entries, one row per product, date and ``fault``.

    An entry is ``unusable`` without a product or date, ``conflicting`` if its rows disagree, and
    ``impossible`` if a minimum exceeds its maximum, so that no sale can satisfy it.
    """
    is_usable = F.isnotnull("producto") & F.isnotnull("valid_from")
    is_quantity_range_empty = F.max("cantidad_min") > F.min("cantidad_max")
    is_price_range_empty = F.max("precio_min") > F.min("precio_max")
    checks = {
        "unusable": ~is_usable,
        "conflicting": is_usable & (F.count("*") > 1),
        "impossible": is_usable & (is_quantity_range_empty | is_price_range_empty),
    }
    faults = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        limits.distinct()
        .groupBy("producto", "valid_from")
        .agg(faults.alias("faults"), F.count("*").alias("different_rows"))
        .select(
            "producto",
            "valid_from",
            F.explode("faults").alias("fault"),
            "different_rows",
        )
    )

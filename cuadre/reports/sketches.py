"""Fast approximate aggregates using mergeable sketches that tasks build independently."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales, month_index, date_to_month_index
from cuadre.functions.money import amount
from cuadre.operators.cleaning import drop_nulls
from cuadre.operators.lookup import Lookup
from cuadre.operators.ranking import percentile_rank, values_at_ranks
from cuadre.reports.summaries import REGION_MONTH
from cuadre.sources.scratch import materialize_with_metric
from cuadre.sources.store import Table, publishing

PRODUCT_SKETCHES = Table(
    "product_sketches", "region string, anio int, mes int, sketch binary"
)

# 2**14 registers: at most 16 KB per sketch, for a standard error below 1%.
_SKETCH_BITS = 14
_RANK_ACCURACY = 1000
# A double guarantees 15 significant digits, and amounts use four of them for decimal places.
_DOUBLE_PRECISION_LIMIT = 10**11


def store_product_sketches(raw: DataFrame, location: str) -> DataFrame:
    """Publish and return a HyperLogLog sketch of products for each region and month."""
    # Hash the product name because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("producto"), _SKETCH_BITS).alias("sketch")
    sketches = filter_dated_sales(drop_nulls(raw)).groupBy(*REGION_MONTH).agg(sketch)
    with publishing(raw.sparkSession, location) as draft:
        return draft.replace(PRODUCT_SKETCHES, sketches)


def _product_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products")


def estimate_products_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each region's distinct product count per month, per year and overall."""
    period = (
        F.when(F.isnotnull("mes"), "month")
        .when(F.isnotnull("anio"), "year")
        .otherwise("all")
    )
    return (
        sketches.groupingSets(
            [REGION_MONTH, ("region", "anio"), ("region",)], *REGION_MONTH
        )
        .agg(_product_estimate())
        .select("region", period.alias("period"), "anio", "mes", "products")
    )


def estimate_products_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct products per region from the start month to the end month, inclusive."""
    in_range = month_index().between(
        date_to_month_index(start), date_to_month_index(end)
    )
    return sketches.where(in_range).groupBy("region").agg(_product_estimate())


def amount_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each product's amounts, with a rank error of at most 0.1%.

    Every estimate is a value from the input. ``percentile_approx`` uses doubles internally, so
    products with an amount that exceeds double precision fall back to exact ranking.
    """
    names = [f"p{percentile}" for percentile in percentiles]
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(amount(), probabilities, _RANK_ACCURACY)
    summaries, fallback_count = materialize_with_metric(
        sales.groupBy("producto").agg(
            F.count("*").alias("transacciones"),
            *(estimates[index].alias(name) for index, name in enumerate(names)),
            F.bool_or(F.abs(amount()) >= _DOUBLE_PRECISION_LIMIT).alias("is_wide"),
        ),
        F.count_if("is_wide"),
    )
    approximate = summaries.where("NOT is_wide").drop("is_wide")
    if not fallback_count:
        return approximate
    fallback_lookup = Lookup(
        summaries.where("is_wide").select("producto"), ["producto"]
    )
    ranks = dict(zip(names, map(percentile_rank, percentiles), strict=True))
    exact = values_at_ranks(
        fallback_lookup.join(sales, "left_semi"), ["producto"], amount(), ranks
    )
    return approximate.unionByName(exact.withColumnRenamed("rows", "transacciones"))


def frequent_products(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Find the products that account for at least ``support`` of a region's raw rows.

    False positives are possible, but none below half of ``support``. A sketch that tracks k items
    has a count error of at most 3.5/k of the rows. Here that is under an eighth of ``support``, so
    a threshold at three quarters of ``support`` satisfies both bounds.
    """
    max_items = round(1 / support)
    sketch = F.call_function(
        "approx_top_k", F.col("producto"), F.lit(2 * max_items), F.lit(30 * max_items)
    )
    return (
        raw.dropna(subset=["region", "producto"])
        .groupBy("region")
        .agg(F.count("*").alias("region_rows"), sketch.alias("leaders"))
        .select(
            "region",
            "region_rows",
            F.inline("leaders").alias("producto", "estimated_rows"),
        )
        .where(F.col("estimated_rows") >= F.col("region_rows") * (0.75 * support))
        .select("region", "producto", "region_rows", "estimated_rows")
    )

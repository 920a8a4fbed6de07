"""Regional comparisons of sale amount distributions and prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales
from cuadre.functions.money import amount, is_purchase, safe_ratio, revenue
from cuadre.operators.ranking import percentile_rank, values_at_ranks
from cuadre.reports.summaries import REGION_MONTH


def exact_amount_percentiles(
    sales: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return exact percentiles of each region's sale amounts, without interpolation."""
    ranks = {f"p{percent}": percentile_rank(percent) for percent in percents}
    percentiles = values_at_ranks(sales, ["region"], amount(), ranks)
    return percentiles.withColumnRenamed("rows", "transacciones")


def price_gaps(sales: DataFrame) -> DataFrame:
    """Return the ratio of actual revenue to revenue at other regions' prices, per region and month.

    Only products that another region also sold that month are included. A ``price_ratio`` above 1
    means that the region is more expensive. Each window partition has one row per region.
    """
    region_revenue = F.col("total_ventas")
    units = F.col("units")
    by_product_month = Window.partitionBy("producto", "anio", "mes")
    other_regions_price = safe_ratio(
        F.sum(region_revenue).over(by_product_month) - region_revenue,
        F.sum(units).over(by_product_month) - units,
    )
    return (
        filter_dated_sales(sales.where(is_purchase()))
        .groupBy(*REGION_MONTH, "producto")
        .agg(revenue(), F.sum("cantidad").alias("units"))
        .withColumn("at_outside_price", units * other_regions_price)
        .where(F.isnotnull("at_outside_price"))
        .groupBy(*REGION_MONTH)
        .agg(
            F.count("*").alias("shared_products"),
            F.sum(region_revenue).alias("total_ventas"),
            safe_ratio(F.sum(region_revenue), F.sum("at_outside_price")).alias(
                "price_ratio"
            ),
        )
    )

"""Product ranking and time series reports.

Per-product windows run over daily aggregates instead of individual sales, so partition size is
bounded by the number of days even for top-selling products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales
from cuadre.functions.money import safe_ratio, revenue
from cuadre.operators.cleaning import drop_nulls
from cuadre.operators.ranking import top_per_group, with_running_totals
from cuadre.reports.summaries import REGION_MONTH


def _revenue_order() -> list[Column]:
    return [F.desc("total_ventas"), F.asc("producto")]


def best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per region and month, with their revenue ``share``."""
    totals = filter_dated_sales(sales).groupBy(*REGION_MONTH, "producto").agg(revenue())
    monthly_totals = totals.groupBy(*REGION_MONTH).agg(
        F.sum("total_ventas").alias("month_total")
    )
    share = safe_ratio(F.col("total_ventas"), F.col("month_total")).alias("share")
    return (
        top_per_group(totals, REGION_MONTH, _revenue_order(), top_n)
        .join(monthly_totals, list(REGION_MONTH))
        .select(*REGION_MONTH, "position", "producto", "total_ventas", share)
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it."""
    product_revenue = F.col("total_ventas")
    totals = sales.groupBy("producto").agg(revenue()).where(product_revenue > 0)
    ranked = with_running_totals(
        totals, [], _revenue_order(), {"rows": F.lit(1), "revenue": product_revenue}
    )
    running_total = F.col("running_revenue")
    grand_total = F.col("overall_revenue")
    scaled_preceding_total = (running_total - product_revenue) * 100
    abc_class = (
        F.when(scaled_preceding_total < grand_total * a_percent, "A")
        .when(scaled_preceding_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "producto",
        product_revenue,
        F.col("running_rows").alias("position"),
        safe_ratio(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def trailing_revenue(sales: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Return revenue per product and selling day, with rolling totals over ``spans`` calendar days."""
    by_product = Window.partitionBy("producto").orderBy("day_number")
    totals = {
        f"total_{n}d": F.sum("total_ventas").over(by_product.rangeBetween(1 - n, 0))
        for n in spans
    }
    # Convert back to a date last, so that shuffles carry only the day number.
    day = F.date_from_unix_date("day_number").alias("sale_day")
    return (
        filter_dated_sales(sales)
        .groupBy(F.unix_date("sale_day").alias("day_number"), "producto")
        .agg(revenue())
        .withColumns(totals)
        .select("producto", day, "total_ventas", *totals)
    )


def product_activity_stats(raw: DataFrame) -> DataFrame:
    """Return each product's first and last selling day, longest daily streak and longest gap."""
    day = F.col("sale_day")
    by_product = Window.partitionBy("producto").orderBy(day)
    is_consecutive = F.col("pause").eqNullSafe(0)
    streak_start = F.max(F.when(~is_consecutive, day)).over(by_product)
    return (
        filter_dated_sales(drop_nulls(raw).where(F.col("cantidad") > 0))
        .select("producto", day)
        .distinct()
        .withColumn("pause", F.datediff(day, F.lag(day).over(by_product)) - 1)
        .withColumn("streak", F.datediff(day, streak_start) + 1)
        .groupBy("producto")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").cast("int").alias("selling_days"),
            F.max("streak").alias("longest_streak"),
            F.coalesce(F.max("pause"), F.lit(0)).alias("longest_pause"),
        )
    )

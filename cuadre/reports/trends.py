"""Monthly and yearly revenue trends by region.

Windows here run over monthly or yearly totals, so their size is bounded by the number of periods.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales, month_index
from cuadre.functions.money import is_purchase, safe_ratio, revenue, sum_amounts
from cuadre.reports.summaries import REGION_MONTH, round_to_cents, monthly_revenue
from cuadre.schema import AMOUNT_TYPE


def _dated_monthly_revenue(sales: DataFrame) -> DataFrame:
    return (
        monthly_revenue(sales)
        .where(F.isnotnull("anio"))
        .withColumn("month", month_index())
    )


def _month_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window over calendar month offsets, so months without sales still count."""
    return Window.partitionBy("region").orderBy("month").rangeBetween(start, end)


def growth_by_month(sales: DataFrame) -> DataFrame:
    """Return monthly revenue with YTD totals and month-over-month and year-over-year growth.

    Undated sales are excluded.
    """
    rounded_revenue = F.col("total_ventas")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.max(rounded_revenue).over(
            _month_range_window(-lag_months, -lag_months)
        )
        return safe_ratio(rounded_revenue - prior_revenue, prior_revenue)

    ytd_window = Window.partitionBy("region", "anio").orderBy("mes")
    return (
        round_to_cents(_dated_monthly_revenue(sales))
        .withColumns(
            {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
        )
        .withColumn("year_to_date", F.sum(rounded_revenue).over(ytd_window))
        .select(
            *REGION_MONTH,
            rounded_revenue,
            "year_to_date",
            "month_growth",
            "year_growth",
        )
    )


def seasonality(sales: DataFrame) -> DataFrame:
    """Compute the seasonal index for each region and calendar month.

    The index is the mean ratio of revenue to its centred 12-month moving average. A month is
    included only if it and the six months on either side all have positive revenue.
    """
    total = F.col("total_ventas")
    has_full_window = F.count_if(total > 0).over(_month_range_window(-6, 6)) == 13
    # Numerator of the 2x12 moving average: 13 months, the outer two weighted 1 and the rest 2.
    trend_times_24 = F.sum(total).over(_month_range_window(-6, 6)) + F.sum(total).over(
        _month_range_window(-5, 5)
    )
    return (
        _dated_monthly_revenue(sales)
        .withColumn(
            "to_trend", F.when(has_full_window, 24 * safe_ratio(total, trend_times_24))
        )
        .where(F.isnotnull("to_trend"))
        .groupBy("region", "mes")
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.avg("to_trend").alias("seasonal_index"),
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each region's year-over-year change in purchase revenue into four effects.

    For products sold in both years, the volume effect is the change in units times the prior-year
    price, and the price effect is the change in price times the current-year units. The rest comes
    from new and lost products.
    """
    yearly = (
        filter_dated_sales(sales.where(is_purchase()))
        .groupBy("region", "producto", "anio")
        .agg(revenue(), F.sum("cantidad").alias("units"))
    )
    # Each year's totals are used twice: as the current year, and as the next year's baseline.
    year_offsets = {"later": 0, "earlier": 1}
    year_pairs = (
        yearly.withColumn("shift", F.explode(F.lit(list(year_offsets.values()))))
        .groupBy("region", "producto", (F.col("anio") + F.col("shift")).alias("anio"))
        .agg(
            *(
                F.max(F.when(F.col("shift") == offset, F.col(source))).alias(
                    f"{prefix}_{name}"
                )
                for prefix, offset in year_offsets.items()
                for name, source in {
                    "revenue": "total_ventas",
                    "units": "units",
                }.items()
            )
        )
    )
    current_revenue = F.col("later_revenue")
    prior_revenue = F.col("earlier_revenue")
    current_units = F.col("later_units")
    prior_units = F.col("earlier_units")
    # Large effects of opposite sign would cause catastrophic cancellation in doubles. Value current
    # units exactly at the integer part of the prior price, and use a double only for its fraction.
    remainder = prior_revenue % prior_units
    integer_price_value = ((prior_revenue - remainder) / prior_units).cast(
        AMOUNT_TYPE
    ) * current_units
    fractional_price_value = F.sum(safe_ratio(remainder, prior_units) * current_units)
    return (
        year_pairs.groupBy("region", "anio")
        .agg(
            (F.sum(integer_price_value - prior_revenue) + fractional_price_value).alias(
                "volume_effect"
            ),
            (
                F.sum(current_revenue - integer_price_value) - fractional_price_value
            ).alias("price_effect"),
            sum_amounts(F.when(prior_revenue.isNull(), current_revenue)).alias(
                "new_effect"
            ),
            sum_amounts(F.when(current_revenue.isNull(), -prior_revenue)).alias(
                "lost_effect"
            ),
            (F.sum(current_revenue) - F.sum(prior_revenue))
            .cast(AMOUNT_TYPE)
            .alias("revenue_change"),
        )
        .where(F.isnotnull("revenue_change"))
        .fillna(0.0, ["volume_effect", "price_effect"])
    )

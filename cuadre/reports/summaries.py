"""Standard reports: revenue by month, product and region, and the largest sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import with_calendar
from cuadre.functions.money import amount, safe_ratio, revenue, to_cents
from cuadre.operators.cleaning import clean, drop_nulls
from cuadre.operators.ingest import select_columns
from cuadre.operators.ranking import with_running_totals
from cuadre.schema import REGIONS, SALES_COLUMNS, SALES_SCHEMA, TEXT_COLUMNS
from cuadre.sources.literals import literal_frame

REGION_MONTH = ("region", "anio", "mes")


def sales_measures() -> list[Column]:
    """Return aggregate expressions for transaction count, units sold and exact revenue."""
    return [
        F.count("*").alias("transacciones"),
        F.sum("cantidad").alias("unidades_vendidas"),
        revenue(),
    ]


def line_amounts(sales: DataFrame) -> DataFrame:
    """Return line-level detail: each sale with its amount (``venta_total``), year and month."""
    return with_calendar(sales).select(
        *SALES_COLUMNS, amount().alias("venta_total"), "anio", "mes"
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate exact revenue by region and month. A region's undated sales form one group."""
    return with_calendar(sales).groupBy(*REGION_MONTH).agg(revenue())


def round_to_cents(totals: DataFrame) -> DataFrame:
    """Round ``total_ventas`` to cents for reporting."""
    return totals.withColumn("total_ventas", to_cents("total_ventas"))


def monthly_report(sales: DataFrame) -> DataFrame:
    """Return monthly revenue rounded to cents, sorted by region and month, undated sales first."""
    return round_to_cents(monthly_revenue(sales)).orderBy(*REGION_MONTH)


def numbered_report(report: DataFrame) -> DataFrame:
    """Sort a monthly report and add the row number (``position``) and count (``report_rows``)."""
    numbered = with_running_totals(report, [], REGION_MONTH, {"rows": F.lit(1)})
    renames = {"running_rows": "position", "overall_rows": "report_rows"}
    return numbered.withColumnsRenamed(renames).orderBy("position")


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, units and exact revenue by product. The result is unordered."""
    return sales.groupBy("producto").agg(*sales_measures())


def product_report(sales: DataFrame) -> DataFrame:
    """Return :func:`product_totals` sorted by descending revenue."""
    return product_totals(sales).orderBy(F.desc("total_ventas"), "producto")


def region_averages(sales: DataFrame) -> DataFrame:
    """Return the mean sale amount per region as ``promedio_venta``."""
    return sales.groupBy("region").agg(
        safe_ratio(F.sum(amount()), F.count("*")).alias("promedio_venta")
    )


def largest_sales(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top sales by amount; break ties by ascending date string, region and product."""
    lines = sales.select(*TEXT_COLUMNS, amount().alias("venta_total"))
    return lines.orderBy(F.desc("venta_total"), *TEXT_COLUMNS).limit(count)


def largest_raw_sales(raw: DataFrame, count: int = 10) -> DataFrame:
    """Compute :func:`largest_sales` from raw input, cleaning only the candidate rows.

    Amounts are binned into a few thousand log-scale buckets, each about 1.5% wide. The top
    ``count`` non-empty buckets hold at least that many distinct sales, so lower buckets can be
    pruned. One extra bucket is kept to allow for floating-point error.
    """
    approx_amount = F.col("cantidad") * F.col("precio_unitario").cast("double")
    bucket = F.floor(64 * F.signum(approx_amount) * F.log1p(F.abs(approx_amount)))
    buckets = drop_nulls(raw).select(bucket.alias("band")).distinct()
    cutoff = (
        buckets.orderBy(F.desc("band")).limit(count).agg(F.min("band")).first()[0] or 0
    )
    return largest_sales(clean(raw.where(bucket >= cutoff - 1)), count)


def preview_sales(raw: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary clean sales.

    The full input is cleaned only if its first rows contain too few distinct, complete sales.
    """
    first_rows = drop_nulls(select_columns(raw)).take(count * 100)
    distinct_rows = list(dict.fromkeys(first_rows))[:count]
    if len(distinct_rows) < count:
        return clean(raw).limit(count)
    return literal_frame(raw.sparkSession, distinct_rows, SALES_SCHEMA)


def pivot_by_region(sales: DataFrame) -> DataFrame:
    """Pivot the monthly report to one column per region. Cells without sales are null."""
    region = F.col("region")

    def sum_revenue_if(condition: Column) -> Column:
        return to_cents(F.sum(F.when(condition, F.col("total_ventas"))))

    return (
        monthly_revenue(sales)
        .groupBy("anio", "mes")
        .agg(
            *(sum_revenue_if(region == name).alias(name.lower()) for name in REGIONS),
            sum_revenue_if(~region.isin(*REGIONS)).alias("other_regions"),
            to_cents(F.sum("total_ventas")).alias("total_ventas"),
        )
    )


def drilldown_totals(sales: DataFrame) -> DataFrame:
    """Compute totals and subtotals by region, product and ``period`` (month, year or all).

    Only totals by month and region are shuffled, both per product and across all products. Coarser
    levels are rolled up within each product's partition, where even a hot key contributes just one
    row per month and region.
    """
    keys = ["month", "region", "producto"]
    monthly = (
        with_calendar(sales)
        .withColumn("month", F.trunc("sale_day", "month"))
        .groupingSets([keys, ["month", "region"]], *keys)
        .agg(F.grouping("producto").alias("all_products"), *sales_measures())
    )
    measures = monthly.drop(*keys, "all_products").columns
    # An explicit count stops AQE from coalescing partitions based on their size before the explode.
    # Each task holds both partial and final aggregates, so use twice the usual partition count.
    num_partitions = 2 * int(
        sales.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    period = F.col("period")
    return (
        monthly.repartition(num_partitions, "producto")
        # Unlike grouping sets, explode preserves the partitioning, which avoids another shuffle.
        .withColumn("all_regions", F.explode(F.lit([False, True])))
        .withColumn("period", F.explode(F.lit(["month", "year", "all"])))
        .withColumns(
            {
                "region": F.when(~F.col("all_regions"), F.col("region")),
                "anio": F.when(period != "all", F.year("month")),
                "mes": F.when(period == "month", F.month("month")),
            }
        )
        .groupBy(
            "region", "producto", "period", "anio", "mes", "all_regions", "all_products"
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
        .drop("all_regions", "all_products")
    )

"""Predefined reports over the raw sales in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import with_calendar
from cuadre.functions.money import to_cents
from cuadre.reports import (
    products,
    regions,
    returns,
    sampling,
    sketches,
    summaries,
    trends,
)
from cuadre.sources.inputs import RAW_SALES, read_clean_sales
from cuadre.sources.scratch import scratch_location


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: revenue per region, year and month."""
    return summaries.monthly_report(read_clean_sales(spark, data_dir))


def ordered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report with row numbers, for consumers that don't preserve row order."""
    totals = summaries.monthly_revenue(read_clean_sales(spark, data_dir))
    return summaries.numbered_report(summaries.round_to_cents(totals))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's exact monthly revenue and the reported value rounded to cents."""
    totals = summaries.monthly_revenue(read_clean_sales(spark, data_dir))
    exact_totals = totals.withColumnRenamed("total_ventas", "exact_total")
    return exact_totals.withColumn("total_ventas", to_cents("exact_total"))


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its row count and parsed year and month."""
    date_counts = (
        RAW_SALES.read(spark, data_dir)
        .groupBy("fecha")
        .agg(F.count("*").alias("loaded"))
    )
    return with_calendar(date_counts).drop("sale_day")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean sale with its amount, year and month."""
    return summaries.line_amounts(read_clean_sales(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units and revenue per product, highest revenue first."""
    return summaries.product_report(read_clean_sales(spark, data_dir))


def region_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sale amount per region."""
    return summaries.region_averages(read_clean_sales(spark, data_dir))


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest sales."""
    return summaries.largest_raw_sales(RAW_SALES.read(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary clean sales."""
    return summaries.preview_sales(RAW_SALES.read(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of region, product and period, for dashboard drill-down."""
    return summaries.drilldown_totals(read_clean_sales(spark, data_dir))


def region_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly report to one column per region, for use in spreadsheets."""
    return summaries.pivot_by_region(read_clean_sales(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report with YTD totals and month-over-month and year-over-year growth."""
    return trends.growth_by_month(read_clean_sales(spark, data_dir))


def seasonal_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's seasonal index relative to the region's trend."""
    return trends.seasonality(read_clean_sales(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's yearly revenue change into volume, price, new and lost product effects."""
    return trends.revenue_bridge(read_clean_sales(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per region and month, with their revenue share."""
    return products.best_sellers(read_clean_sales(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(read_clean_sales(spark, data_dir))


def product_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily revenue with its trailing 7-day and 28-day totals."""
    return products.trailing_revenue(read_clean_sales(spark, data_dir))


def product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first and last selling day, longest daily streak and longest gap."""
    return products.product_activity_stats(RAW_SALES.read(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact sale amount percentiles per region, showing the spread that the mean hides."""
    return regions.exact_amount_percentiles(read_clean_sales(spark, data_dir))


def regional_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's prices with those of other regions for the same products and month."""
    return regions.price_gaps(read_clean_sales(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct product count per month, per year and overall."""
    location = scratch_location(spark, "sketches")
    stored_sketches = sketches.store_product_sketches(
        RAW_SALES.read(spark, data_dir), location
    )
    return sketches.estimate_products_by_period(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail quantiles of sale amounts per product."""
    return sketches.amount_quantiles(read_clean_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's most frequent products in raw rows, as a quick pre-cleaning check."""
    return sketches.frequent_products(RAW_SALES.read(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of 30 sales per region and month."""
    return sampling.stratified_sample(read_clean_sales(spark, data_dir))


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returned units to the latest eligible sales and report any left unmatched."""
    return returns.match_returns(read_clean_sales(spark, data_dir))

"""Predefined data quality checks over the inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.quality import arrivals, limits, profiling, snapshots, spellings, twins
from cuadre.reports.summaries import monthly_report
from cuadre.sources.inputs import (
    CSV_RECORDS,
    DELIVERED_FILES,
    FEED,
    PRODUCT_LIMITS,
    RAW_SALES,
    SNAPSHOTS,
    read_clean_sales,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV column: missing, unparseable and distinct counts, max length and mode."""
    return profiling.profile_columns(CSV_RECORDS.read(spark, data_dir))


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from sales with unparseable dates, grouped by region and date pattern."""
    return profiling.undated_revenue(read_clean_sales(spark, data_dir))


def normalized_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report after normalizing region spellings and common date formats."""
    return monthly_report(profiling.normalize_sales(RAW_SALES.read(spark, data_dir)))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded and reported revenue, showing amounts dropped for duplicates and nulls."""
    return profiling.reconcile_cleaning(RAW_SALES.read(spark, data_dir))


def text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions and products whose spellings differ only in case, whitespace or accents."""
    return spellings.find_spelling_variants(read_clean_sales(spark, data_dir))


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product names connected by single edits under their most frequent spelling."""
    return spellings.cluster_product_names(read_clean_sales(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate sales that differ slightly in quantity or price."""
    return twins.find_near_duplicate_sales(read_clean_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price errors: sales far from their product's median price."""
    return limits.find_price_outliers(RAW_SALES.read(spark, data_dir))


def limit_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusable, conflicting or unsatisfiable entries in the manually maintained limits."""
    return limits.find_invalid_limits(PRODUCT_LIMITS.read(spark, data_dir))


def region_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each region's daily sales and count the gap days with sales in other regions."""
    return arrivals.find_missing_days(RAW_SALES.read(spark, data_dir))


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that mostly duplicate rows from earlier batches."""
    return arrivals.find_duplicate_batches(FEED.read(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that are byte-identical to an earlier one, regardless of file name."""
    return arrivals.find_duplicate_files(DELIVERED_FILES.read(spark, data_dir))


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delays per region, showing how long a report must wait for late data."""
    return arrivals.delay_distribution(FEED.read(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales added or removed between consecutive snapshots."""
    return snapshots.changed_sales(SNAPSHOTS.read(spark, data_dir))


def revenue_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's revenue change between snapshots by movement type."""
    return snapshots.revenue_movements(SNAPSHOTS.read(spark, data_dir))


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that lost a large share of a region's sales since the previous snapshot."""
    return snapshots.volume_losses(SNAPSHOTS.read(spark, data_dir))


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed months whose reported revenue changed in a later snapshot."""
    return snapshots.find_restatements(SNAPSHOTS.read(spark, data_dir))


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each snapshot's duplicate rate and the cumulative distinct row count."""
    return snapshots.estimate_distinct_rows(SNAPSHOTS.read(spark, data_dir))

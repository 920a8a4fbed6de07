"""Built-in queries that run the streaming jobs over the inputs in a data directory.

Each processes all available data into a new scratch location and returns the stored result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.plans.tables import SALES
from cuadre.sources.inputs import DELIVERED_FILES, FEED, PRODUCT_LIMITS
from cuadre.sources.scratch import scratch_location
from cuadre.sources.store import Store
from cuadre.streaming import daily_close, ingest, monitors


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the sales table, without duplicates or incomplete rows."""
    return _run_available_now(ingest.ingest_sales, FEED.stream(spark, data_dir)).read(
        SALES
    )


def stream_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and return the product summary."""
    files_df = DELIVERED_FILES.stream(spark, data_dir)
    return _run_available_now(ingest.ingest_files, files_df).read(
        ingest.PRODUCT_SUMMARY
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region and month, with late-arriving sales counted in their sale month."""
    store = _run_available_now(
        ingest.track_monthly_revenue, FEED.stream(spark, data_dir)
    )
    return ingest.read_monthly_summary(spark, store.location)


def stream_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top ten sales by amount for each region."""
    top_sales_df = _run_available_now(
        ingest.track_top_sales, FEED.stream(spark, data_dir)
    ).read(ingest.TOP_SALES)
    return top_sales_df.select("region", "position", "fecha", "producto", "venta_total")


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily on-time and late totals per region, with a cutoff of 08:00 the next day."""
    feed_df = FEED.stream(spark, data_dir)
    return _run_available_now(daily_close.track_daily_close, feed_df).read(
        daily_close.DAILY_FIGURES
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, duplicate and incomplete row counts per region and 08:00-to-08:00 window."""
    feed_df = FEED.stream(spark, data_dir)
    return _run_available_now(monitors.track_quality, feed_df).read(
        monitors.WINDOW_COUNTS
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incoming sale whose quantity or price violates its product's limits."""
    feed_df = FEED.stream(spark, data_dir)
    limits_df = PRODUCT_LIMITS.read(spark, data_dir)
    return _run_available_now(monitors.raise_range_alerts, feed_df, limits_df).read(
        monitors.ALERTS
    )


def stream_region_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than 24 hours in each region's uploads."""
    return _run_available_now(
        monitors.track_silences, FEED.stream(spark, data_dir)
    ).read(monitors.SILENCES)


def _run_available_now(
    job: Callable[..., StreamingQuery], stream_df: DataFrame, *static_dfs: DataFrame
) -> Store:
    location = scratch_location(stream_df.sparkSession, "stream")
    job(stream_df, *static_dfs, location).awaitTermination()
    return Store(stream_df.sparkSession, location)

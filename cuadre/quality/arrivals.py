"""Delivery checks for duplicate uploads, late-arriving data and missing days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales
from cuadre.functions.money import revenue
from cuadre.functions.rows import most_frequent
from cuadre.operators.cleaning import drop_nulls
from cuadre.operators.lookup import Lookup
from cuadre.schema import REGIONS, SALES_COLUMNS
from cuadre.sources.scratch import materialize


def find_duplicate_batches(feed: DataFrame) -> DataFrame:
    """Return batches in which at least half the distinct rows appeared in earlier batches.

    A row's origin is the first batch containing it, ordered by earliest ``received_at`` and then
    ``batch_id``. ``source_batch_id`` is the most frequent origin of a batch's duplicate rows. Each
    row is joined to its single origin, which avoids comparing batches pairwise.
    """
    batch_starts = feed.groupBy("batch_id").agg(
        F.min("received_at").alias("started_at"), F.count("*").alias("rows")
    )
    batch_rows = materialize(feed.select("batch_id", *SALES_COLUMNS).distinct())
    origins = (
        Lookup(batch_starts, ["batch_id"], "rows")
        .join(batch_rows)
        .groupBy(*SALES_COLUMNS)
        .agg(
            F.min(F.struct("started_at", "batch_id"))["batch_id"].alias("origin"),
            F.count("*").alias("batches"),
        )
        .where(F.col("batches") > 1)
    )
    earlier_origin = F.nullif(F.col("origin"), F.col("batch_id")).alias("source")
    return (
        Lookup(origins, SALES_COLUMNS, "batches")
        .join(batch_rows, "left")
        .groupBy("batch_id", earlier_origin)
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(F.when(F.isnotnull("source"), F.col("count"))).alias("known_lines"),
            most_frequent("source", "count").alias("source_batch_id"),
        )
        .where(F.col("known_lines") * 2 >= F.col("line_count"))
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that are byte-identical to an earlier one, identified by ``first_file_id``.

    Digests are shuffled instead of contents. Empty files are failed uploads, not duplicates.
    """
    digests = materialize(
        files.where(F.length("content") > 0).select(
            "file_id",
            "file_name",
            "received_at",
            F.sha2("content", 256).alias("digest"),
        )
    )
    first_file_id = F.min(F.struct("received_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    digest_counts = digests.groupBy("digest").agg(
        first_file_id, F.count("*").alias("deliveries")
    )
    return (
        Lookup(digest_counts.where(F.col("deliveries") > 1), ["digest"], "deliveries")
        .join(digests)
        .where(F.col("file_id") != F.col("first_file_id"))
        .drop("digest")
    )


def delay_distribution(feed: DataFrame) -> DataFrame:
    """Return sale count, revenue and cumulative share by region and first-arrival delay in days."""
    first_arrivals = (
        drop_nulls(feed)
        .groupBy(*SALES_COLUMNS)
        .agg(F.min("received_at").cast("date").alias("received_on"))
    )
    by_region = Window.partitionBy("region")
    sale_count = F.sum("transacciones")
    return (
        filter_dated_sales(first_arrivals)
        .groupBy("region", F.datediff("received_on", "sale_day").alias("delay_days"))
        .agg(F.count("*").alias("transacciones"), revenue())
        .withColumn(
            "arrived_share",
            sale_count.over(by_region.orderBy("delay_days"))
            / sale_count.over(by_region),
        )
    )


def find_missing_days(raw: DataFrame) -> DataFrame:
    """Return the date ranges in which one of the four regions had no sales.

    ``days_others_sold`` distinguishes data loss (other regions kept selling) from a holiday. Each
    region's window partition has one row per calendar day with sales in any region.
    """
    day = F.col("sale_day")
    rank = F.col("selling_day_rank")
    by_region = Window.partitionBy("region").orderBy(day)
    return (
        filter_dated_sales(drop_nulls(raw).where(F.col("region").isin(*REGIONS)))
        .select("region", day)
        .distinct()
        .groupBy(day)
        .agg(F.collect_list("region").alias("sellers"))
        .withColumn("region", F.explode(F.lit(list(REGIONS))))
        .withColumn("selling_day_rank", F.row_number().over(by_region))
        .where(F.array_contains("sellers", F.col("region")))
        .select(
            "region",
            F.date_add(F.lag(day).over(by_region), 1).alias("gap_start"),
            F.date_sub(day, 1).alias("gap_end"),
            (F.datediff(day, F.lag(day).over(by_region)) - 1).alias("gap_days"),
            (rank - F.lag(rank).over(by_region) - 1).alias("days_others_sold"),
        )
        .where(F.col("gap_days") > 0)
    )

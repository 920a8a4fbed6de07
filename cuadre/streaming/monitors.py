"""Streaming monitors for data quality, limit violations and inactive regions.

Each job takes a streaming DataFrame and a dedicated output location, and starts a query as
described in :func:`cuadre.streaming.runner.start`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.dates import hours_interval, month_label
from cuadre.functions.rows import has_null
from cuadre.operators.cleaning import deduplicate_with_counts
from cuadre.operators.novelty import find_new_rows
from cuadre.plans.tables import by_month
from cuadre.quality.limits import check_limits, limits_timeline
from cuadre.schema import REGIONS, RUN_HOUR, SALES_COLUMNS, SALES_SCHEMA
from cuadre.sources.scratch import materialize
from cuadre.sources.store import Draft, Table
from cuadre.streaming.runner import add_to_totals, start


def _window_day() -> Column:
    return F.col("window_start").cast("date")


WINDOW_ROWS = Table(
    "window_rows",
    f"window_start timestamp_ntz, {SALES_SCHEMA}",
    partition=lambda: month_label(_window_day()),
    cluster=_window_day,
    keys=("window_start", *SALES_COLUMNS),
)
WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp_ntz, region string, loaded bigint, duplicates bigint, "
    "null_rows bigint, clean bigint",
)
ALERTS = by_month(
    "range_alerts", f"{SALES_SCHEMA}, bad_cantidad boolean, bad_precio boolean"
)
SILENCES = Table(
    "silences", "region string, silent_from timestamp_ntz, silent_until timestamp_ntz"
)


def track_quality(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Count total, duplicate and incomplete rows per region in each window between morning runs."""
    return start(
        feed, location, [WINDOW_ROWS, WINDOW_COUNTS], _update_window_counts, interval
    )


def _update_window_counts(draft: Draft, batch: DataFrame) -> None:
    run_day = (F.col("received_at") - hours_interval(RUN_HOUR)).cast("date")
    windowed_df = batch.withColumn(
        "window_start", run_day.cast("timestamp_ntz") + hours_interval(RUN_HOUR)
    )
    group_keys = ["window_start", "region"]
    deduped_df = materialize(deduplicate_with_counts(windowed_df, "window_start"))
    new_rows_df = find_new_rows(draft, WINDOW_ROWS, deduped_df)

    # Count every row as a duplicate, then subtract one for each first occurrence.
    row_count = F.col("copies")
    loaded_df = deduped_df.select(
        *group_keys, row_count.alias("loaded"), row_count.alias("duplicates")
    )
    first_seen_df = draft.append(WINDOW_ROWS, new_rows_df).select(
        *group_keys,
        F.lit(-1).alias("duplicates"),
        has_null().cast("int").alias("null_rows"),
        (~has_null()).cast("int").alias("clean"),
    )
    deltas_df = loaded_df.unionByName(first_seen_df, allowMissingColumns=True).fillna(0)
    add_to_totals(draft, WINDOW_COUNTS, deltas_df, group_keys)


def raise_range_alerts(
    feed: DataFrame, limits: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Store one alert per sale that violates its limits. The limits are read once at startup."""
    timeline = limits_timeline(limits)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        violations_df = materialize(
            check_limits(batch, timeline).where(F.col("status") == "invalid")
        )
        draft.append(ALERTS, find_new_rows(draft, ALERTS, violations_df))

    return start(feed, location, [ALERTS], process_batch, interval)


def track_silences(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Track gaps of more than 24 hours in which an official region sent no data.

    Such a gap can't fall within one calendar day, so only each day's first and last arrival times
    are needed: five rows of Spark state per day, with all unofficial regions grouped as one. A
    gap that is still open at the feed's latest arrival has a null ``silent_until``.
    """
    official_region = F.when(F.col("region").isin(*REGIONS), F.col("region"))
    day = F.col("received_at").cast("date")
    days = feed.groupBy(official_region.alias("region"), day.alias("day")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    return start(
        days, location, [SILENCES], _update_silences, interval, output_mode="complete"
    )


def _update_silences(draft: Draft, days: DataFrame) -> None:
    gaps_df = days.select(
        "region",
        F.col("last_at").alias("silent_from"),
        F.max("last_at").over(Window.partitionBy()).alias("latest"),
        F.lead("first_at")
        .over(Window.partitionBy("region").orderBy("day"))
        .alias("silent_until"),
    )
    exceeds_threshold = F.coalesce("silent_until", "latest") > F.col(
        "silent_from"
    ) + hours_interval(24)
    draft.replace(SILENCES, gaps_df.where(F.isnotnull("region") & exceeds_threshold))

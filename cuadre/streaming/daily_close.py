"""Next-morning daily close of each region's sales, with late arrivals recorded as adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.dates import filter_dated_sales, hours_interval, sale_day
from cuadre.functions.money import amount, sum_amounts
from cuadre.operators.cleaning import drop_nulls
from cuadre.operators.lookup import Lookup
from cuadre.operators.novelty import find_candidate_matches
from cuadre.plans.tables import by_month, sale_month
from cuadre.schema import AMOUNT_TYPE, RUN_HOUR, SALES_COLUMNS, SALES_SCHEMA
from cuadre.sources.scratch import materialize
from cuadre.sources.store import Draft, Table
from cuadre.streaming.runner import add_to_totals, start

# on_time and late are count deltas: 1 adds the sale, -1 retracts it and 0 makes no change.
POSTINGS = by_month("postings", f"{SALES_SCHEMA}, on_time int, late int")
ADJUSTMENTS = Table("adjustments", SALES_SCHEMA, partition=sale_month, cluster=sale_day)
DAILY_FIGURES = Table(
    "daily_figures",
    f"region string, sale_day date, on_time_sales bigint, on_time_total {AMOUNT_TYPE}, "
    f"late_sales bigint, late_total {AMOUNT_TYPE}",
)


def track_daily_close(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily on-time and late totals, plus a table of the late-arriving sales.

    A sale is on time if any copy was received before the next morning's run. If that copy is
    processed after a late duplicate, the sale moves from the late totals to the on-time totals.
    """
    return start(
        feed, location, [POSTINGS, ADJUSTMENTS, DAILY_FIGURES], _close_batch, interval
    )


def _close_batch(draft: Draft, batch: DataFrame) -> None:
    postings_df = _upsert_postings(draft, batch)

    deltas_df = postings_df.groupBy("region", sale_day().alias("sale_day")).agg(
        *(F.sum(status).alias(f"{status}_sales") for status in ("on_time", "late")),
        *(
            sum_amounts(amount() * F.col(status)).alias(f"{status}_total")
            for status in ("on_time", "late")
        ),
    )
    add_to_totals(draft, DAILY_FIGURES, deltas_df, ["region", "sale_day"])

    # Only month partitions with a retracted adjustment are rewritten; the rest are appended to.
    retracted_df = postings_df.where(F.col("late") < 0)
    months = retracted_df.agg(F.collect_set(sale_month())).first()[0]
    retained_df = draft.read(ADJUSTMENTS, months).join(
        retracted_df, list(SALES_COLUMNS), "left_anti"
    )
    new_adjustments_df = postings_df.where(F.col("late") > 0).select(*SALES_COLUMNS)
    draft.replace(ADJUSTMENTS, retained_df.unionByName(new_adjustments_df), months)


def _upsert_postings(draft: Draft, batch: DataFrame) -> DataFrame:
    """Append and return a posting for each sale that is new or reclassified as on time."""
    deadline = F.col("sale_day").cast("timestamp_ntz") + hours_interval(24 + RUN_HOUR)
    is_on_time = (F.col("received_at") < deadline).cast("int")
    sales_df = materialize(
        filter_dated_sales(drop_nulls(batch))
        .groupBy(*SALES_COLUMNS)
        .agg(F.max(is_on_time).alias("on_time"))
    )
    existing_df = (
        find_candidate_matches(draft, POSTINGS, sales_df)
        .groupBy(*SALES_COLUMNS)
        .agg(F.max("on_time").alias("was_on_time"))
    )
    on_time = F.col("on_time")
    was_on_time = F.col("was_on_time")
    postings_df = (
        Lookup(existing_df, SALES_COLUMNS)
        .join(sales_df, "left")
        .where(was_on_time.isNull() | (on_time > was_on_time))
        .withColumn("late", F.when(was_on_time.isNull(), 1 - on_time).otherwise(-1))
    )
    return draft.append(POSTINGS, postings_df)

"""Change detection between consecutive daily snapshots.

``snapshots`` are raw sales with a ``snapshot_date``: a full copy of the input as of that morning.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.errors import TruncatedInputError
from cuadre.functions.dates import filter_dated_sales, with_calendar
from cuadre.functions.money import amount, revenue
from cuadre.functions.rows import row_hash
from cuadre.operators.cleaning import drop_nulls
from cuadre.reports.summaries import REGION_MONTH, round_to_cents
from cuadre.schema import (
    MONEY_TYPE,
    NUMBER_COLUMNS,
    REGIONS,
    SALES_COLUMNS,
    TEXT_COLUMNS,
)
from cuadre.sources.literals import literal_frame

_SNAPSHOTS_PER_MASK = 62
# 2**18 registers: at most 256 KB per snapshot, for a standard error of 0.2%.
_SKETCH_BITS = 18


def snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. There is at most one snapshot per calendar day."""
    return sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )


def split_by_snapshot_date(snapshots: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return a ``(date, sales)`` pair for each snapshot, in date order."""
    return [
        (day, snapshots.where(F.col("snapshot_date") == day).select(*SALES_COLUMNS))
        for day in snapshot_dates(snapshots)
    ]


def _flag_presence(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    """Flag sales present in each snapshot (``is_there``) or the previous one (``was_there``).

    Most sales appear in most snapshots, so presence is encoded as a bitmask in a single
    aggregation, which also deduplicates. A mask covers 63 snapshots; consecutive masks overlap by
    one so that every pair of adjacent snapshots falls within a single mask.
    """
    index_rows = [
        (n, *pair) for n, pair in enumerate(pairwise([None, *dates]), start=1)
    ]
    schema = "number int, previous_date date, snapshot_date date"
    # Safe to broadcast: only one row per snapshot date.
    snapshot_index = F.broadcast(
        literal_frame(snapshots.sparkSession, index_rows, schema)
    )
    number = F.col("number")
    block = F.col("block")
    bit = F.col("bit")
    blocks = F.sequence(
        *(F.floor(n / _SNAPSHOTS_PER_MASK).cast("int") for n in (number - 1, number))
    )
    bit_position = number - block * _SNAPSHOTS_PER_MASK
    snapshot_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    block_size = F.least(
        F.lit(_SNAPSHOTS_PER_MASK), len(dates) - block * _SNAPSHOTS_PER_MASK
    )
    return (
        drop_nulls(snapshots)
        .join(snapshot_index, "snapshot_date")
        .withColumn("block", F.explode(blocks))
        .where(block_size > 0)
        .groupBy("block", *SALES_COLUMNS)
        .agg(F.bit_or(snapshot_bit).alias("mask"))
        .withColumn("bit", F.explode(F.sequence(F.lit(1), block_size)))
        .select(
            (block * _SNAPSHOTS_PER_MASK + bit).alias("number"),
            *SALES_COLUMNS,
            (F.bit_get("mask", bit) == 1).alias("is_there"),
            (F.bit_get("mask", bit - 1) == 1).alias("was_there"),
        )
        .where(F.col("is_there") | F.col("was_there"))
        .join(snapshot_index, "number")
    )


def _diff_snapshots(snapshots: DataFrame) -> DataFrame:
    presence = _flag_presence(snapshots, snapshot_dates(snapshots))
    return presence.where(
        (F.col("number") > 1) & (F.col("is_there") != F.col("was_there"))
    )


def changed_sales(snapshots: DataFrame) -> DataFrame:
    """Return the sales ``added`` or ``removed`` in each snapshot after the first."""
    change = F.when(F.col("is_there"), "added").otherwise("removed").alias("change")
    return _diff_snapshots(snapshots).select("snapshot_date", *SALES_COLUMNS, change)


def revenue_movements(snapshots: DataFrame) -> DataFrame:
    """Break down the revenue change between consecutive snapshots by region and ``movement``.

    An added sale is ``restored`` if an earlier snapshot contained it. A removed sale is
    ``rolled_off`` if no sales remain for its month. Sales have no ID, so other added and removed
    rows with the same date string, region and product are matched one-to-one, in quantity and price
    order, as ``corrected``. Unmatched rows are ``withdrawn`` if removed, ``late`` if dated before
    the previous snapshot, and otherwise ``new``.
    """
    is_added = F.col("is_there")
    # Safe to broadcast: only one row per snapshot date and month.
    month_counts = (
        filter_dated_sales(drop_nulls(snapshots))
        .groupBy("snapshot_date", "anio", "mes")
        .count()
    )
    previous_change = F.lag("number").over(
        Window.partitionBy(*SALES_COLUMNS).orderBy("number")
    )
    cause = F.when(is_added & previous_change.isNotNull(), "restored").when(
        F.isnotnull("anio") & F.isnull("count"), "rolled_off"
    )
    match_keys = ["snapshot_date", *TEXT_COLUMNS, "cause"]
    pair_count = F.least(
        *(
            F.count_if(x).over(Window.partitionBy(match_keys))
            for x in (is_added, ~is_added)
        )
    )
    match_rank = F.row_number().over(
        Window.partitionBy(*match_keys, is_added).orderBy(*NUMBER_COLUMNS)
    )
    movement = F.coalesce(
        "cause",
        F.when(match_rank <= pair_count, "corrected")
        .when(~is_added, "withdrawn")
        .when(F.col("sale_day") < F.col("previous_date"), "late")
        .otherwise("new"),
    )
    return (
        with_calendar(_diff_snapshots(snapshots))
        .repartition(*TEXT_COLUMNS)
        .join(F.broadcast(month_counts), ["snapshot_date", "anio", "mes"], "left")
        .withColumn("cause", cause)
        .withColumn("movement", movement)
        .groupBy("snapshot_date", "region", "movement")
        .agg(
            F.count_if(is_added).alias("added_sales"),
            F.count_if(~is_added).alias("removed_sales"),
            F.sum(F.when(is_added, amount()).otherwise(-amount())).alias(
                "revenue_change"
            ),
        )
    )


def volume_losses(snapshots: DataFrame, max_loss_percent: int = 30) -> DataFrame:
    """Count the sales removed since the previous snapshot, per snapshot and region.

    Unrecognized regions are grouped as ``other``. Every region gets a row for every snapshot,
    since a region that is missing entirely is the most important case to detect.
    """
    return _compute_volume_losses(
        snapshots, snapshot_dates(snapshots), max_loss_percent
    )


def _compute_volume_losses(
    snapshots: DataFrame, dates: list[date], max_loss_percent: int
) -> DataFrame:
    region = F.when(F.col("region").isin(*REGIONS), F.col("region")).otherwise("other")
    row_counts = (
        _flag_presence(snapshots, dates)
        .groupBy("snapshot_date", region.alias("region"))
        .agg(
            F.count_if("is_there").alias("clean_rows"),
            F.count_if("was_there").alias("previous_rows"),
            F.count_if(F.col("was_there") & ~F.col("is_there")).alias("lost_rows"),
        )
    )
    date_region_spine = literal_frame(
        snapshots.sparkSession,
        [(day, name, day > dates[0]) for day in dates for name in (*REGIONS, "other")],
        "snapshot_date date, region string, has_previous boolean",
    )
    previous_rows = F.col("previous_rows")
    lost_rows = F.col("lost_rows")
    return (
        date_region_spine.join(row_counts, ["snapshot_date", "region"], "left")
        .fillna(0)
        .select(
            "snapshot_date",
            "region",
            "clean_rows",
            F.when(F.col("has_previous"), previous_rows).alias("previous_rows"),
            F.when(F.col("has_previous"), lost_rows).alias("lost_rows"),
            (lost_rows * 100 > previous_rows * max_loss_percent).alias("suspect"),
        )
    )


def validate_volume_loss(
    live: DataFrame, incoming: DataFrame, max_loss_percent: int
) -> None:
    """Raise if ``incoming`` lacks more than ``max_loss_percent`` of any region's live sales."""
    dummy_dates = [date(2000, 1, 1), date(2000, 1, 2)]
    before = live.withColumn("snapshot_date", F.lit(dummy_dates[0]))
    after = incoming.withColumn("snapshot_date", F.lit(dummy_dates[1]))
    losses = _compute_volume_losses(
        before.unionByName(after), dummy_dates, max_loss_percent
    )
    if violations := losses.where("suspect").collect():
        details = (
            f"{row.region} ({row.lost_rows} of {row.previous_rows})"
            for row in violations
        )
        raise TruncatedInputError(
            f"the input has lost sales in {', '.join(sorted(details))}"
        )


def find_restatements(snapshots: DataFrame) -> DataFrame:
    """Find changes to the reported revenue of months that ended before the previous snapshot."""
    dates = snapshot_dates(snapshots)
    comparisons = literal_frame(
        snapshots.sparkSession,
        [(day, *pair) for pair in pairwise(dates) for day in pair],
        "snapshot_date date, earlier date, later date",
    )
    sales = drop_nulls(snapshots).select("snapshot_date", *SALES_COLUMNS).distinct()
    totals = round_to_cents(
        filter_dated_sales(sales).groupBy("snapshot_date", *REGION_MONTH).agg(revenue())
    )
    month_end = F.last_day(F.make_date("anio", "mes", F.lit(1)))
    date_col_by_total = {"previous_total": "earlier", "total_ventas": "later"}
    previous = F.col("previous_total")
    current = F.col("total_ventas")
    return (
        totals.join(comparisons, "snapshot_date")
        .where(month_end < F.col("earlier"))
        .groupBy("later", *REGION_MONTH)
        .agg(
            *(
                F.max(F.when(F.col("snapshot_date") == F.col(date_col), current)).alias(
                    name
                )
                for name, date_col in date_col_by_total.items()
            )
        )
        .withColumnRenamed("later", "snapshot_date")
        .where(~previous.eqNullSafe(current))
        .withColumn(
            "difference",
            (F.zeroifnull(current) - F.zeroifnull(previous)).cast(MONEY_TYPE),
        )
    )


def estimate_distinct_rows(snapshots: DataFrame) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct row counts.

    Only HyperLogLog sketches are shuffled, not rows, and the window merges one per snapshot.
    """
    cumulative_window = Window.orderBy("snapshot_date")
    loaded_rows = F.col("loaded")
    distinct_rows = F.col("distinct_rows")
    return (
        snapshots.groupBy("snapshot_date")
        .agg(
            F.count("*").alias("loaded"),
            F.hll_sketch_agg(row_hash(), _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "snapshot_date",
            loaded_rows,
            F.least(F.hll_sketch_estimate("sketch"), loaded_rows).alias(
                "distinct_rows"
            ),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("distinct_so_far"),
        )
        .withColumn("duplicate_rate", 1 - distinct_rows / loaded_rows)
    )

"""Rankings, running totals and exact order statistics for groups of any size.

A window sorts each group in a single task. That works for groups bounded by the calendar, but
doesn't scale to all products of a company or all sales of a region.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle (up to the session's
    ``windowGroupLimitThreshold``, 1,000 by default), so no task receives an entire large group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive running total ``running_<name>`` and the group total ``overall_<name>``.

    ``order_by`` must be unique within a group. Rows are range-partitioned and materialized so that
    partition boundaries stay fixed across task retries. Each partition is then summed separately,
    starting from an offset row that holds the totals of the preceding partitions. The only window
    over a whole group processes one row per partition.
    """
    value_cols = {f"_{name}": value for name, value in values.items()}
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_range": F.spark_partition_id(), **value_cols}
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(
            {f"overall{name}": F.sum(name).over(group_window) for name in value_cols}
        )
        .withColumns({name: F.sum(name).over(preceding_window) for name in value_cols})
    )

    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(F.desc("_is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {f"running{name}": F.sum(name).over(window) for name in value_cols}
    overall = {
        f"overall{name}": F.first(f"overall{name}").over(window) for name in value_cols
    }
    return (
        partitioned.withColumn("_is_carry", F.lit(False))
        .unionByName(
            offsets.withColumn("_is_carry", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(running | overall)
        .where(~F.col("_is_carry"))
        .select(*df.columns, *running, *overall)
    )


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's ``rows`` count and an exact order statistic for each entry in ``ranks``.

    A rank function maps the group's row count to a 1-based position among its values in ascending
    order. Values are aggregated into frequencies first, so only distinct values are sorted.
    """
    frequencies = df.groupBy(*group_cols, value.alias("value")).count()
    ranked = with_running_totals(
        frequencies, group_cols, ["value"], {"rows": F.col("count")}
    )
    cumulative_count = F.col("running_rows")
    group_size = F.col("overall_rows")
    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("rows"),
        *(
            F.min(
                F.when(cumulative_count >= rank_fn(group_size), F.col("value"))
            ).alias(name)
            for name, rank_fn in ranks.items()
        ),
    )


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return a nearest-rank function that computes ``ceil(size * percent / 100)``."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def middle_values(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return each group's ``rows`` count and ``lower`` and ``upper`` medians (possibly equal)."""
    ranks = {
        "lower": percentile_rank(50),
        "upper": lambda size: F.shiftright(size, 1) + 1,
    }
    return values_at_ranks(df, group_cols, value, ranks)

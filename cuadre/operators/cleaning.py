"""Deduplication and null filtering for sales, with data quality metrics.

Rows that match on all five columns are duplicates of one sale; rows with a null can't be reported.
Strings are compared exactly. Duplicates are counted first, so two identical incomplete rows count
as one duplicate and one null row.

Deduplication always groups by all five columns. That key is evenly distributed, and map-side
aggregation combines any number of duplicates before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cuadre.errors import NullValueError
from cuadre.functions.dates import with_calendar
from cuadre.functions.rows import has_null
from cuadre.operators.ingest import select_columns
from cuadre.schema import SALES_COLUMNS


def drop_nulls(sales: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the five sales columns. Other columns pass through."""
    return sales.where(~has_null())


def clean(sales: DataFrame) -> DataFrame:
    """Select the five sales columns, drop rows with nulls and deduplicate."""
    return drop_nulls(select_columns(sales)).distinct()


def deduplicate_with_counts(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate within each group and count occurrences in ``copies``, keeping null rows."""
    return sales.groupBy(*group_cols, *SALES_COLUMNS).agg(F.count("*").alias("copies"))


def keep_first(records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the lowest ``row_no`` and counting the rest in ``removed``."""
    return (
        records.groupBy(*SALES_COLUMNS)
        .agg(F.min("row_no").alias("row_no"), (F.count("*") - 1).alias("removed"))
        .select("row_no", *SALES_COLUMNS, "removed")
    )


def _metric_aggregates() -> dict[str, Column]:
    """Return aggregates over :func:`deduplicate_with_counts`. The last three sum to the first."""
    incomplete = has_null()
    return {
        "loaded": F.coalesce(F.sum("copies"), F.lit(0)),
        "duplicates": F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)),
        "null_rows": F.count_if(incomplete),
        "clean": F.count_if(~incomplete),
    }


def clean_with_metrics(
    sales: DataFrame, *extra_cols: str
) -> tuple[DataFrame, Observation]:
    """Like :func:`clean`, also counting ``loaded``, ``duplicates``, ``null_rows`` and ``clean``.

    The metrics need no extra pass and are available once the result is written. Write it without
    another shuffle: Spark counts a retried task exactly once only in a job's final stage.
    For each of ``extra_cols``, a sale keeps the minimum value across its duplicates.
    """
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in _metric_aggregates().items())
    grouped = select_columns(sales, [*SALES_COLUMNS, *extra_cols]).groupBy(
        *SALES_COLUMNS
    )
    min_exprs = (F.min(name).alias(name) for name in extra_cols)
    deduped = grouped.agg(F.count("*").alias("copies"), *min_exprs).observe(
        observation, *metrics
    )
    return drop_nulls(deduped).drop("copies"), observation


def cleaning_metrics(sales: DataFrame) -> DataFrame:
    """Return one row with the metrics a refresh of these sales would report, without writing."""
    metrics = _metric_aggregates()
    per_report_row = (
        with_calendar(deduplicate_with_counts(sales))
        .groupBy("region", "anio", "mes")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return per_report_row.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics),
        F.count_if(F.col("clean") > 0).alias("summary_rows"),
    )


def null_counts(sales: DataFrame) -> DataFrame:
    """Return one row with null counts per column and whether the not-null check passes."""
    return sales.agg(
        F.count("*").alias("loaded"),
        *(F.count_if(F.isnull(name)).alias(f"null_{name}") for name in SALES_COLUMNS),
        F.count_if(has_null()).alias("null_rows"),
    ).withColumn("accepted", F.col("null_rows") == 0)


def require_no_nulls(sales: DataFrame) -> DataFrame:
    """Return ``sales`` unchanged, or raise ``NullValueError`` listing the columns with nulls."""
    counts = null_counts(sales).first()
    if not counts.accepted:
        nulls = {
            name: count for name in SALES_COLUMNS if (count := counts[f"null_{name}"])
        }
        raise NullValueError(counts.null_rows, nulls)
    return sales

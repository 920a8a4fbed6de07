"""Input profiling and the revenue impact of data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import lenient_day, sale_day, with_calendar
from cuadre.functions.money import amount, revenue, sum_amounts
from cuadre.functions.rows import has_null, most_frequent
from cuadre.functions.text import mask_digits, normalize_region, trim_white_space
from cuadre.operators.cleaning import deduplicate_with_counts, drop_nulls
from cuadre.operators.ingest import NUMBER_PARSERS, present, select_columns
from cuadre.reports.summaries import REGION_MONTH
from cuadre.schema import REGIONS, SALES_COLUMNS
from cuadre.sources.literals import literal_frame


def profile_columns(records: DataFrame) -> DataFrame:
    """Return missing, present and unparseable counts and value statistics for each string column.

    Values are counted for all columns in one pass, so each distinct numeric string is parsed once.
    """
    fields = records.unpivot([], SALES_COLUMNS, "column_name", "field")
    # Zero-count placeholders ensure that every column gets a row even if the input is empty.
    placeholders = literal_frame(
        records.sparkSession,
        [(name, None, 0) for name in SALES_COLUMNS],
        "column_name string, field string, count bigint",
    )
    value, count = F.col("value"), F.col("count")
    is_unparseable = value.isNotNull() & F.coalesce(
        *(
            F.when(F.col("column_name") == name, parse(value).isNull())
            for name, parse in NUMBER_PARSERS.items()
        )
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        fields.groupBy("column_name", "field")
        .count()
        .unionByName(placeholders)
        .withColumn("value", present(F.col("field")))
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("missing"),
            count_where(value.isNotNull()).alias("present"),
            count_where(is_unparseable).alias("unusable"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )


def undated_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue with unparseable dates by region and date pattern, with an example of each."""
    return (
        sales.where(sale_day().isNull())
        .groupBy("region", mask_digits(F.col("fecha")).alias("shape"))
        .agg(
            F.count("*").alias("transacciones"),
            revenue(),
            F.min("fecha").alias("example"),
        )
    )


def normalize_sales(raw: DataFrame) -> DataFrame:
    """Clean sales after normalizing whitespace, the four regions' casing and common date formats.

    Normalization runs before deduplication, so differently formatted duplicates count once.
    Unparseable dates are kept as trimmed strings.
    """
    fecha, region = F.col("fecha"), F.col("region")
    # Most values are already canonical. They are null here, so they skip further pattern matching.
    nonstandard_cols = {
        "odd_fecha": F.when(
            ~fecha.rlike(r"^\d{4}-\d\d-\d\d\z"), trim_white_space(fecha)
        ),
        "odd_region": F.when(~region.isin(*REGIONS), trim_white_space(region)),
    }
    normalized_cols = {
        "fecha": F.coalesce(
            lenient_day(F.col("odd_fecha")).cast("string"), "odd_fecha", fecha
        ),
        "region": F.coalesce(normalize_region(F.col("odd_region")), region),
    }
    return select_columns(
        drop_nulls(raw).withColumns(nonstandard_cols).withColumns(normalized_cols)
    ).distinct()


def reconcile_cleaning(raw: DataFrame) -> DataFrame:
    """Split loaded revenue into duplicate, incomplete and clean totals per region and month."""
    copies = F.col("copies")
    return (
        with_calendar(deduplicate_with_counts(raw))
        .groupBy(*REGION_MONTH)
        .agg(
            sum_amounts(amount() * copies).alias("loaded_total"),
            sum_amounts(amount() * (copies - 1)).alias("duplicate_total"),
            sum_amounts(F.when(has_null(), amount())).alias("null_total"),
            sum_amounts(F.when(~has_null(), amount())).alias("clean_total"),
        )
    )

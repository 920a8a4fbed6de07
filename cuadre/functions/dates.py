"""Parse sale dates from the free-text ``fecha`` column."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_DATE_END = r"(?:\z|[ T])"
ISO_DAY = rf"^{_YEAR}-(?:0[1-9]|1[0-2])-[0-3]\d{_DATE_END}"
_YEAR_FIRST = rf"^({_YEAR}([-/])\d\d?\2\d\d?){_DATE_END}"
_DAY_FIRST = rf"^(\d\d?/\d\d?/{_YEAR}){_DATE_END}"

UNDATED = "undated"


def sale_day() -> Column:
    """Parse the leading ``YYYY-MM-DD`` date in ``fecha``, returning null if missing or invalid.

    A time or zone offset may follow a space or ``T`` and is ignored. The regex is checked first
    because Spark's cast alone would also accept ``2025`` or ``2025-1-6``.
    """
    fecha = F.col("fecha")
    return F.when(fecha.rlike(ISO_DAY), fecha.substr(1, 10).try_cast("date"))


def lenient_day(text: Column) -> Column:
    """Parse a leading ``yyyy-M-d``, ``yyyy/M/d`` or ``d/M/yyyy`` date. Zero padding is optional."""
    year_first = F.translate(F.regexp_extract(text, _YEAR_FIRST, 1), "/", "-")
    day_first = F.array_join(
        F.reverse(F.split(F.regexp_extract(text, _DAY_FIRST, 1), "/")), "-"
    )
    empty = F.lit("")
    return F.coalesce(F.nullif(year_first, empty), F.nullif(day_first, empty)).try_cast(
        "date"
    )


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add ``sale_day``, ``anio`` (year) and ``mes`` (month). All are null for undated sales."""
    return sales.withColumn("sale_day", sale_day()).withColumns(
        {"anio": F.year("sale_day"), "mes": F.month("sale_day")}
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a valid date, adding the columns from :func:`with_calendar`."""
    return with_calendar(sales).where(F.col("sale_day").isNotNull())


def month_index() -> Column:
    """Combine ``anio`` and ``mes`` into an index where consecutive months differ by one."""
    return F.col("anio") * 12 + F.col("mes") - 1


def date_to_month_index(day: date) -> int:
    """Return the :func:`month_index` of a Python date."""
    return day.year * 12 + day.month - 1


def month_label(date_col: Column) -> Column:
    """Format a date or timestamp as a ``YYYY-MM`` partition label, or ``undated`` if null."""
    return F.coalesce(date_col.cast("string").substr(1, 7), F.lit(UNDATED))


def hours_interval(hours: int) -> Column:
    """Build an interval for arrival timestamps, which are timezone-naive and unaffected by DST."""
    return F.make_dt_interval(hours=F.lit(hours))

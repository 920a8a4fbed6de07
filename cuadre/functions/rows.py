"""Multi-column and aggregate expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.schema import SALES_COLUMNS


def has_null() -> Column:
    """Check whether any of the five sales columns is null."""
    return reduce(or_, (F.isnull(name) for name in SALES_COLUMNS))


def row_hash(columns: Sequence[str] = SALES_COLUMNS) -> Column:
    """Hash the columns to 64 bits. Null flags are included because Spark's hashes skip nulls."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the most frequent non-null value, breaking ties by the lowest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.isnotnull(value_col), sort_key))["value"]

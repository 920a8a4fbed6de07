"""Exact money arithmetic.

Amounts are always decimals. Sums of doubles would depend on how rows are partitioned, so two runs
over the same input could differ by a cent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.schema import AMOUNT_TYPE, MONEY_TYPE


def amount() -> Column:
    """Return quantity times unit price, unrounded."""
    return (F.col("cantidad") * F.col("precio_unitario")).cast(AMOUNT_TYPE)


def revenue() -> Column:
    """Return the exact sum of sale amounts, aliased as ``total_ventas``."""
    return F.sum(amount()).alias("total_ventas")


def sum_amounts(amounts: Column) -> Column:
    """Sum amounts exactly, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(AMOUNT_TYPE)


def to_cents(value: Column | str) -> Column:
    """Round half-even to two decimal places. Apply after summing, never before."""
    return F.bround(value, 2).cast(MONEY_TYPE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive.

    Dividing two high-precision decimals directly would keep only six decimal places.
    """
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def is_purchase() -> Column:
    """Check for positive quantity and price, excluding returns, zero quantities and free items."""
    return (F.col("cantidad") > 0) & (F.col("precio_unitario") > 0)

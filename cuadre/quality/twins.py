"""Detection of near-duplicate sales that differ slightly in quantity or price."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.schema import SALES_COLUMNS, TEXT_COLUMNS

# Prices are converted to integer ticks of 0.0001.
_TICKS_PER_UNIT = Decimal(10_000)
_TICKS_PER_CENT = 100
# A cell spans 2**5 quantities and 2**14 price ticks, so it holds at most half a million sales.
_QUANTITY_BITS = 5
_PRICE_BITS = 14


def find_near_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return sales that have near-duplicates, with the number of matches in ``twins``.

    Near-duplicates share a date string, region and product, and differ either by one in quantity
    or by at most a cent in price. They are counted with range windows instead of a self-join. One
    day of a top product could still overload a task, so rows are partitioned into a quantity-price
    grid to limit skew, and rows near a cell boundary are replicated to the adjacent cell.
    """
    ticks = (F.col("precio_unitario") * _TICKS_PER_UNIT).cast("bigint")
    quantity_cell, quantity_step = _grid_cell(F.col("cantidad"), _QUANTITY_BITS, 1)
    price_cell, price_step = _grid_cell(F.col("ticks"), _PRICE_BITS, _TICKS_PER_CENT)

    def assign_cell(x: Column, y: Column, is_primary: bool) -> Column:
        return F.struct(
            x.alias("across"), y.alias("up"), F.lit(is_primary).alias("is_home")
        )

    cell_assignments = F.array(
        assign_cell(quantity_cell, price_cell, True),
        assign_cell(quantity_cell + quantity_step, price_cell, False),
        assign_cell(quantity_cell, price_cell + price_step, False),
    )
    cell_keys = [*TEXT_COLUMNS, "across", "up"]

    def count_neighbours(tolerance: int, range_col: str, match_col: str) -> Column:
        # Leading with a hash lets the sort skip most string comparisons.
        window = Window.partitionBy(
            F.xxhash64(*cell_keys, match_col), *cell_keys, match_col
        )
        range_window = window.orderBy(range_col).rangeBetween(-tolerance, tolerance)
        return F.count("*").over(range_window) - 1

    return (
        sales.withColumn("ticks", ticks)
        .select("*", F.inline(cell_assignments))
        .dropna(subset=["across", "up"])
        .repartition(*cell_keys)
        # Use the quantity's offset within the cell so the window's +1 bound can't overflow.
        .withColumn("offset", F.col("cantidad") - F.shiftleft("across", _QUANTITY_BITS))
        .withColumn(
            "twins",
            count_neighbours(1, range_col="offset", match_col="ticks")
            + count_neighbours(_TICKS_PER_CENT, range_col="ticks", match_col="offset"),
        )
        .where(F.col("is_home") & (F.col("twins") > 0))
        .select(*SALES_COLUMNS, "twins")
    )


def _grid_cell(value: Column, bits: int, tolerance: int) -> tuple[Column, Column]:
    """Return a value's cell index and the step to an adjacent cell within ``tolerance``, if any."""
    cell = F.shiftright(value, bits)
    lower_cell = F.shiftright(F.try_subtract(value, F.lit(tolerance)), bits)
    upper_cell = F.shiftright(F.try_add(value, F.lit(tolerance)), bits)
    return cell, F.when(lower_cell < cell, -1).when(upper_cell > cell, 1)

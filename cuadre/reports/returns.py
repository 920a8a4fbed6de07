"""Match returned units to their most likely original sales."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales

_MATCH_SCHEMA = (
    "region string, producto string, return_day date, sale_day date, units bigint"
)


def match_returns(sales: DataFrame) -> DataFrame:
    """Match the ``units`` of each ``return_day`` to a ``sale_day``, per region and product.

    Matching is LIFO: a return offsets the latest remaining units sold on or before its date.
    Unmatched units have a null ``sale_day``. Sales are first aggregated by day, so the length of a
    product's series is bounded by the number of days, regardless of sales volume.
    """
    units = F.col("cantidad")
    daily = (
        filter_dated_sales(sales)
        .groupBy("region", "producto", "sale_day")
        .agg(
            F.sum(F.greatest(units, F.lit(0))).alias("sold"),
            F.sum(-F.least(units, F.lit(0))).alias("returned"),
        )
    )
    series = daily.groupBy("region", "producto").agg(
        F.sort_array(F.collect_list(F.struct("sale_day", "sold", "returned"))).alias(
            "days"
        ),
        F.max("returned").alias("most_returned"),
    )
    return series.where(F.col("most_returned") > 0).mapInArrow(
        _match_return_batches, _MATCH_SCHEMA
    )


def _match_return_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        days = batch["days"].flatten()
        series_ids = batch["days"].value_parent_indices()
        daily_totals = zip(
            *(
                x.to_pylist()
                for x in (series_ids, days.field("sold"), days.field("returned"))
            )
        )
        if matches := list(_match_lifo(daily_totals)):
            return_indices, sale_indices, units = (
                pa.array(x, pa.int64()) for x in zip(*matches)
            )
            parent_indices = series_ids.take(return_indices)
            dates = days.field("sale_day")
            yield pa.record_batch(
                {
                    "region": batch["region"].take(parent_indices),
                    "producto": batch["producto"].take(parent_indices),
                    "return_day": dates.take(return_indices),
                    "sale_day": dates.take(sale_indices),
                    "units": units,
                }
            )


def _match_lifo(daily_totals: Iterable[tuple]) -> Iterator[tuple[int, int | None, int]]:
    """Yield (return index, sale index, units) from daily (series ID, sold, returned) tuples."""
    current_series_id, open_sales = None, []
    for index, (series_id, sold, returned) in enumerate(daily_totals):
        if series_id != current_series_id:
            current_series_id, open_sales = series_id, []
        if sold:
            open_sales.append((index, sold))
        while returned:
            sale_index, remaining = open_sales.pop() if open_sales else (None, returned)
            units = min(remaining, returned)
            yield index, sale_index, units
            returned -= units
            if remaining > units:
                open_sales.append((sale_index, remaining - units))

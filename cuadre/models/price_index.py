"""Time-product dummy price index, robust to changes in the product mix.

The log of each product's mean monthly price is modeled as a product effect plus a month effect.
Demeaning by product removes the product fixed effects and leaves one equation per month, so only
month-level aggregates are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales, month_index
from cuadre.functions.money import amount, is_purchase, safe_ratio
from cuadre.sources.literals import literal_frame
from cuadre.sources.scratch import materialize

_SCHEMA = "anio int, mes int, products bigint, price_index double"
_TOLERANCE = 1e-13
# Allows for rounding error: in exact arithmetic, conjugate gradient needs one step per unknown.
_STEPS_PER_UNKNOWN = 20

_LinearOperator = Callable[[np.ndarray], np.ndarray]


def monthly_price_index(sales: DataFrame, max_matrix_months: int = 500) -> DataFrame:
    """Compute the price index and ``products`` count for each month.

    The base month (index 100) is the one with the most products. The index is null for months not
    connected to it by a chain of shared products. Up to ``max_matrix_months`` months, the system
    matrix is built in one pass. Above that, the solver is matrix-free and scans the products on
    every iteration.
    """
    mean_price = safe_ratio(F.sum(amount()), F.sum(F.col("cantidad").cast("double")))
    products = materialize(
        filter_dated_sales(sales.where(is_purchase()))
        .groupBy("producto", month_index().alias("month"))
        .agg(F.log(mean_price).alias("log_price"))
        .groupBy("producto")
        .agg(
            F.collect_list(F.struct("month", "log_price")).alias("prices"),
            F.avg("log_price").alias("own_mean"),
        )
        .drop("producto")
    )
    monthly_stats = sorted(
        products.select("own_mean", F.inline("prices"))
        .groupBy("month")
        .agg(F.count("*"), F.sum(F.col("log_price") - F.col("own_mean")))
        .collect()
    )
    if not monthly_stats:
        return literal_frame(sales.sparkSession, [], _SCHEMA)
    months, counts, deviations = map(np.array, zip(*monthly_stats, strict=True))

    product_means = _build_product_means_operator(
        products, months, len(months) <= max_matrix_months
    )
    is_base = np.arange(len(months)) == counts.argmax()
    is_connected = _find_connected_months(product_means, is_base)
    is_free = is_connected & ~is_base
    effects = _conjugate_gradient(
        lambda x: is_free * (counts * x - product_means(x)),
        is_free * deviations,
        counts,
    )
    levels = np.where(is_connected, 100 * np.exp(effects), None)
    rows = [
        (month // 12, month % 12 + 1, count, level)
        for month, count, level in zip(months, counts, levels, strict=True)
    ]
    return literal_frame(sales.sparkSession, rows, _SCHEMA)


def _build_product_means_operator(
    products: DataFrame, months: np.ndarray, as_matrix: bool
) -> _LinearOperator:
    """Build an operator that averages monthly values per product, then sums those means per month."""
    num_months = len(months)

    def compute_partial_matrix(
        product_idx: np.ndarray, month_idx: np.ndarray
    ) -> np.ndarray:
        incidence = np.zeros((product_idx[-1] + 1, num_months))
        incidence[product_idx, month_idx] = 1
        return (
            incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
        ).ravel()

    def apply_matrix_free(values: np.ndarray) -> np.ndarray:
        def compute_partial_vector(
            product_idx: np.ndarray, month_idx: np.ndarray
        ) -> np.ndarray:
            means = np.bincount(product_idx, values[month_idx]) / np.bincount(
                product_idx
            )
            return np.bincount(month_idx, means[product_idx], num_months)

        return _sum_over_products(products, months, compute_partial_vector, num_months)

    if as_matrix:
        return (
            _sum_over_products(products, months, compute_partial_matrix, num_months**2)
            .reshape(num_months, num_months)
            .dot
        )
    return apply_matrix_free


def _sum_over_products(
    products: DataFrame,
    months: np.ndarray,
    batch_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply ``batch_func`` to each batch's (product, month) indices and sum the resulting vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for product_months in (batch.column(0) for batch in batches if batch.num_rows):
            month_idx = np.searchsorted(months, product_months.flatten().to_numpy())
            total += batch_func(
                product_months.value_parent_indices().to_numpy(), month_idx
            )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = products.select("prices.month").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), length)


def _find_connected_months(
    product_means: _LinearOperator, start: np.ndarray
) -> np.ndarray:
    visited = start
    prev_visited = np.zeros_like(start)
    while (visited != prev_visited).any():
        visited, prev_visited = product_means(visited.astype(float)) > 0, visited
    return visited


def _conjugate_gradient(
    matvec: _LinearOperator, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``. The diagonal preconditioner balances high- and low-volume months."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    norm_sq = residual @ direction
    threshold = norm_sq * _TOLERANCE**2
    for _ in range(_STEPS_PER_UNKNOWN * len(rhs) + 1):
        if norm_sq <= threshold:
            return solution
        mapped_direction = matvec(direction)
        step = norm_sq / (direction @ mapped_direction)
        solution = solution + step * direction
        residual = residual - step * mapped_direction
        norm_sq, prev_norm_sq = residual @ (residual / preconditioner), norm_sq
        direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the price index doesn't converge")

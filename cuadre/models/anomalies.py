"""Score quantity and price anomalies to rank sales for review."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import with_calendar
from cuadre.operators.lookup import Lookup
from cuadre.schema import SALES_COLUMNS
from cuadre.sources.scratch import materialize

_MEASURES = ("cantidad", "precio")
_MEASURE_BY_STAT = {
    f"{stat}_{name}": name for stat in ("level", "spread") for name in _MEASURES
}
_CELL_KEYS = ["producto", "anio", "mes", "region"]
# Floor on the log-scale spread, so a one-cent change in a fixed price isn't flagged as an outlier.
_MIN_SPREAD = {"cantidad": 0.2, "precio": 0.02}
# Weight of the global prior, in number of sales, when shrinking a group's statistics.
_PRIOR_SALES = 8
# A normal distribution's interquartile range, in standard deviations.
_NORMAL_IQR = 1.349
# Log-scale residuals are clipped to this bound to limit one sale's influence on its group's level.
_MAX_RESIDUAL = 0.7
# A non-positive price is treated as this far below the expected price on the log scale.
_NONPOSITIVE_PRICE_LOG = math.log(10_000)
# A best seller (a skewed key) exceeds both this share of all sales and this sale count.
_BEST_SELLER_SHARE = 1 / 4096
_BEST_SELLER_SALES = 1024
_SALES_PER_TASK = 2**20


def anomaly_scores(sales: DataFrame) -> DataFrame:
    """Return each sale with its expected quantity, expected price and anomaly scores.

    Both measures are compared on a log scale. The expected value is the product's median, adjusted
    by region and calendar month and then by product and year-month, so regional pricing and
    promotions aren't flagged. ``cantidad_score`` and ``precio_score`` are signed robust z-scores;
    ``anomaly_score`` is their Euclidean norm.

    For low-volume products, the expected quantity and both spreads shrink toward the global means.
    Returns are scored by absolute quantity. Non-positive prices are excluded from the price
    estimates and get a very high anomaly score.

    Expected values are computed per cell (product, region and month). Most products have nearly as
    many cells as sales, so they are repartitioned by product and scored within each partition. To
    avoid skew, best sellers' sales stay distributed and are joined to their few aggregated cells.
    """
    sales_df = materialize(with_calendar(sales).select(*SALES_COLUMNS, "anio", "mes"))
    products = _product_baselines(sales_df)
    total_sales = products.agg(F.sum("sales")).first()[0] or 0
    is_skewed = _is_best_seller(products, total_sales) | F.isnull("producto")
    skewed_df = sales_df.where(is_skewed)
    regular_df = sales_df.where(~is_skewed)
    num_partitions = max(
        math.ceil(total_sales / _SALES_PER_TASK),
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    # Sort first so that equal keys are adjacent and the shuffle data compresses well.
    partitioned_df = regular_df.sortWithinPartitions(*_CELL_KEYS).repartition(
        num_partitions, "producto"
    )

    best_sellers = Lookup(products.where(is_skewed), ["producto"], "sales")
    cells = materialize(best_sellers.join(_aggregate_cells(skewed_df)))
    baselines = products.hint("merge")
    regions = _region_sums(
        cells.unionByName(_aggregate_cells(partitioned_df).join(baselines, "producto"))
    )

    cells = _apply_seasonal_adjustments(cells, regions).select(
        *_CELL_KEYS, "sales_cantidad", *_MEASURE_BY_STAT
    )
    joined_df = Lookup(cells, _CELL_KEYS, "sales_cantidad").join(skewed_df)
    windowed_df = _apply_seasonal_adjustments(
        _with_cell_stats(partitioned_df).join(baselines, "producto"), regions
    )
    columns = [*SALES_COLUMNS, *_MEASURE_BY_STAT]
    return _with_scores(
        joined_df.select(columns).unionByName(windowed_df.select(columns))
    )


def _with_scores(df: DataFrame) -> DataFrame:
    scores = {
        f"{name}_score": F.coalesce(_residual(name), F.lit(-_NONPOSITIVE_PRICE_LOG))
        / F.col(f"spread_{name}")
        for name in _MEASURES
    }
    expected = {f"expected_{name}": F.exp(f"level_{name}") for name in _MEASURES}
    return (
        _with_log_measures(df)
        .withColumns(expected | scores)
        .select(*SALES_COLUMNS, *expected, *scores)
        .withColumn("anomaly_score", F.hypot(*scores))
    )


def _with_log_measures(df: DataFrame) -> DataFrame:
    price = F.col("precio_unitario")
    return df.withColumns(
        {
            "log_cantidad": F.log(
                F.greatest(F.abs(F.col("cantidad").cast("double")), F.lit(0.1))
            ),
            "log_precio": F.when(price > 0, F.log(price.cast("double"))),
        }
    )


def _residual(name: str) -> Column:
    return F.col(f"log_{name}") - F.col(f"level_{name}")


def _clipped_residual(name: str) -> Column:
    return F.least(
        F.greatest(F.zeroifnull(_residual(name)), F.lit(-_MAX_RESIDUAL)),
        F.lit(_MAX_RESIDUAL),
    )


def _trimmed_log_mean(
    name: str, apply_window: Callable[[Column], Column] = lambda expr: expr
) -> Column:
    """Return a measure's mean log value, excluding the min and max given more than two values."""
    count, total, minimum, maximum, mean = (
        apply_window(agg_func(f"log_{name}"))
        for agg_func in (F.count, F.sum, F.min, F.max, F.avg)
    )
    return F.when(count > 2, (total - minimum - maximum) / (count - 2)).otherwise(mean)


def _aggregate_cells(df: DataFrame) -> DataFrame:
    """Aggregate each measure per cell into a count (``sales_*``) and trimmed mean (``log_*``)."""
    agg_exprs = []
    for name in _MEASURES:
        count = F.count(f"log_{name}")
        agg_exprs += [
            count.alias(f"sales_{name}"),
            _trimmed_log_mean(name).alias(f"log_{name}"),
        ]
    return _with_log_measures(df).groupBy(*_CELL_KEYS).agg(*agg_exprs)


def _with_cell_stats(df: DataFrame) -> DataFrame:
    """Window version of :func:`_aggregate_cells`: keeps every row, with ``sales_*`` as 0 or 1."""
    cell_window = Window.partitionBy(*_CELL_KEYS)
    stats = {}
    for name in _MEASURES:
        stats[f"sales_{name}"] = F.isnotnull(f"log_{name}").cast("bigint")
        stats[f"log_{name}"] = _trimmed_log_mean(
            name, lambda expr: expr.over(cell_window)
        )
    return _with_log_measures(df).withColumns(stats)


def _product_baselines(df: DataFrame) -> DataFrame:
    """Compute each product's ``sales`` count and the ``level_*`` and ``spread_*`` of each measure."""
    agg_exprs = {"sales": F.count("*"), "priced": F.count("log_precio")}
    for name in _MEASURES:
        # A percentile just above 0.5 selects the upper of the two middle values.
        quantiles = F.percentile_approx(
            f"log_{name}", [0.25, 0.5, 0.5 + 1e-9, 0.75], 200
        )
        agg_exprs[f"level_{name}"] = (quantiles[1] + quantiles[2]) / 2
        agg_exprs[f"spread_{name}"] = (quantiles[3] - quantiles[0]) / _NORMAL_IQR
    aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
    products = materialize(
        _with_log_measures(df).groupBy("producto").agg(*aliased_exprs)
    )

    sample_sizes = {"cantidad": F.col("sales"), "precio": F.col("priced")}
    weights = {stat: sample_sizes[name] for stat, name in _MEASURE_BY_STAT.items()}
    means = (
        F.try_divide(F.sum(weight * F.col(name)), F.sum(weight))
        for name, weight in weights.items()
    )
    priors = dict(zip(weights, products.agg(*means).fillna(0).first(), strict=True))
    smoothed = {
        name: (weight * F.zeroifnull(name) + _PRIOR_SALES * priors[name])
        / (weight + _PRIOR_SALES)
        for name, weight in weights.items()
    }
    smoothed["level_precio"] = F.coalesce("level_precio", F.lit(priors["level_precio"]))
    for name, min_spread in _MIN_SPREAD.items():
        smoothed[f"spread_{name}"] = F.greatest(
            smoothed[f"spread_{name}"], F.lit(min_spread)
        )
    return products.withColumns(smoothed)


def _is_best_seller(products: DataFrame, total_sales: int) -> Column:
    """Build a best-seller predicate on ``producto``. The share threshold bounds the collect size."""
    best_sellers = products.where(
        F.col("sales") > max(total_sales * _BEST_SELLER_SHARE, _BEST_SELLER_SALES)
    )
    key = F.xxhash64("producto")
    return key.isin([value for (value,) in best_sellers.select(key).collect()])


def _group_sums() -> dict[str, Column]:
    sums = {}
    for name in _MEASURES:
        sums[f"group_sales_{name}"] = F.sum(f"sales_{name}")
        sums[f"group_pull_{name}"] = F.sum(
            F.col(f"sales_{name}") * _clipped_residual(name)
        )
    return sums


def _region_sums(cells: DataFrame) -> Lookup:
    group_keys = ["region", "mes"]
    sums = cells.groupBy(group_keys).agg(
        *(expr.alias(name) for name, expr in _group_sums().items())
    )
    return Lookup(sums, group_keys)


def _apply_seasonal_adjustments(cells: DataFrame, regions: Lookup) -> DataFrame:
    """Adjust levels by region and calendar month, then by product and year-month."""
    cells = _adjust_levels(regions.join(cells))
    window = Window.partitionBy("producto", "anio", "mes")
    return _adjust_levels(
        cells.withColumns(
            {name: expr.over(window) for name, expr in _group_sums().items()}
        )
    )


def _adjust_levels(cells: DataFrame) -> DataFrame:
    """Shift each cell's levels by its group's mean residual, leaving out one of the cell's sales."""

    def adjust_level(name: str) -> Column:
        sales = F.col(f"group_sales_{name}")
        # Dividing by n rather than n - 1 shrinks a small group's mean toward zero.
        mean_residual = F.when(
            sales > 2, (F.col(f"group_pull_{name}") - _clipped_residual(name)) / sales
        )
        return F.col(f"level_{name}") + F.zeroifnull(mean_residual)

    levels = {f"level_{name}": adjust_level(name) for name in _MEASURES}
    return cells.withColumns(levels).drop(*_group_sums())

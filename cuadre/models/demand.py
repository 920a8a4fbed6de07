"""Demand forecasts and dormancy risk per product.

``planning_date`` must be the first day of a month. Predictions use only data before that date;
later sales only populate the actual-outcome columns.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales, month_index, date_to_month_index
from cuadre.sources.scratch import materialize

_HORIZON_MONTHS = 3
# The history always includes this many recent months, even those with no sales.
_RECENT_MONTHS = 24
# Weights decay with a four-year half-life, so placeholder dates in 1970 have negligible weight.
_HALF_LIFE_MONTHS = 48
# A product counts as launched once its cumulative weighted sales exceed this threshold.
_LAUNCH_WEIGHT = 0.01

# Seasonal weights for the same calendar month, an adjacent month, and any other month.
_SEASON_WEIGHTS = (1.0, 0.5, 0.02)
# Prior of zero-sale months before a product's first sale; its weight falls as sales accumulate.
_PRIOR_MONTHS = 8
# Monthly probability that a product is discontinued.
_DISCONTINUATION_RATE = 0.015
# Gamma shape parameter for the rate uncertainty that remains regardless of sample size.
_RATE_SHAPE = 8


def smoothed_demand(
    sales: DataFrame, planning_date: date, alpha: float = 0.3
) -> DataFrame:
    """Exponentially smooth monthly units per region and product, and report the one-step-ahead MAE.

    Each series runs from its first month with sales up to the planning date. Months without sales
    only decay the level, so gaps are computed as a geometric series instead of being zero-filled.
    """
    decay_factor = 1 - alpha

    def advance_to(state: Column, month: Column | int) -> tuple[Column, Column]:
        decay = F.pow(decay_factor, month - state["month"] - 1)
        return (
            state["level"] * decay,
            state["error"] + state["level"] * (1 - decay) / alpha,
        )

    def make_state(month: Column, level: Column, error: Column) -> Column:
        return F.struct(
            month.alias("month"), level.alias("level"), error.alias("error")
        )

    def update_state(state: Column, entry: Column) -> Column:
        level, error = advance_to(state, entry["month"])
        units = entry["units"]
        return make_state(
            entry["month"],
            alpha * units + decay_factor * level,
            error + F.abs(units - level),
        )

    series = F.col("series")
    first, num_months = series[0], -series[0]["month"]
    initial_state = make_state(first["month"], first["units"], F.lit(0.0))
    level, error = advance_to(F.col("state"), 0)
    return (
        _with_month_offset(sales.where(F.col("cantidad") > 0), planning_date)
        .where(F.col("month") < 0)
        .groupBy("region", "producto", "month")
        .agg(F.sum(F.col("cantidad").cast("double")).alias("units"))
        .groupBy("region", "producto")
        .agg(F.sort_array(F.collect_list(F.struct("month", "units"))).alias("series"))
        .withColumn(
            "state",
            F.aggregate(
                F.slice(series, 2, F.size(series)), initial_state, update_state
            ),
        )
        .select(
            "region",
            "producto",
            num_months.alias("series_months"),
            level.alias("smoothed_units"),
            F.try_divide(error, num_months - 1).alias("mean_error"),
        )
    )


def forecast_demand(sales: DataFrame, planning_date: date) -> DataFrame:
    """Forecast units for each of the next three months, for products sold in the last 12 months.

    ``baseline`` is the trailing 12-month average.
    """
    month, units = F.col("month"), F.col("units")
    is_past = month < 0
    forecast_df = _forecast_by_product(
        sales.where(F.col("cantidad") > 0),
        planning_date,
        baseline=F.sum(F.when(month.between(-12, -1), units)) / 12,
        units_per_sale=F.sum(F.when(is_past, units))
        / F.sum(F.when(is_past, F.col("sales"))),
        actuals=F.array(
            *(
                F.sum(F.when(month == m, units).otherwise(0))
                for m in range(_HORIZON_MONTHS)
            )
        ),
    )
    target_date = F.add_months(F.lit(planning_date), F.col("ahead"))
    return (
        forecast_df.where(F.isnotnull("baseline"))
        .select("*", F.posexplode("actuals").alias("ahead", "actual"))
        .select(
            "producto",
            F.year(target_date).alias("anio"),
            F.month(target_date).alias("mes"),
            "actual",
            "baseline",
            F.round(F.get("outlook.sales", "ahead") * F.col("units_per_sale"), 6).alias(
                "forecast"
            ),
        )
    )


def dormancy_risk(sales: DataFrame, planning_date: date) -> DataFrame:
    """Estimate the ``risk`` of no sales in the next three months for products sold in the last six."""
    month = F.col("month")
    forecast_df = _forecast_by_product(
        sales,
        planning_date,
        last_day=F.max(F.when(month.between(-6, -1), F.col("last_day"))),
        dormant=F.max(month) < 0,
    )
    risk = F.round("outlook.silence", 6).alias("risk")
    return forecast_df.where(F.isnotnull("last_day")).select(
        "producto", "last_day", "dormant", risk
    )


def _with_month_offset(sales: DataFrame, planning_date: date) -> DataFrame:
    """Filter to dated sales and add ``month``, the offset from the planning month (month 0)."""
    if planning_date.day != 1:
        raise ValueError(
            f"the planning date must be the first of a month, not {planning_date}"
        )
    return filter_dated_sales(sales).withColumn(
        "month", month_index() - date_to_month_index(planning_date)
    )


def _forecast_by_product(
    sales: DataFrame, planning_date: date, **agg_exprs: Column
) -> DataFrame:
    """Return one row per product with its ``outlook`` forecast from :func:`_project_sales`.

    ``agg_exprs`` are additional aggregations over the product's monthly totals.
    """
    month = F.col("month")
    monthly_df = materialize(
        _with_month_offset(sales, planning_date)
        .where(month < _HORIZON_MONTHS)
        .groupBy("producto", month)
        .agg(
            F.count("*").alias("sales"),
            F.sum("cantidad").alias("units"),
            F.max("sale_day").alias("last_day"),
        )
    )
    # Collect one total for every past month with sales, with no lookback limit.
    totals = dict.fromkeys(range(-_RECENT_MONTHS, 0), 0)
    totals.update(monthly_df.where(month < 0).groupBy(month).sum("sales").collect())
    past_months, market_sales = np.array(sorted(totals.items())).T

    @F.pandas_udf("sales array<double>, silence double")
    def forecast_udf(histories: pd.Series) -> pd.DataFrame:
        expected, p_no_sales = _project_sales(
            np.nan_to_num(np.stack(histories.to_numpy())), past_months, market_sales
        )
        return pd.DataFrame({"sales": list(expected), "silence": p_no_sales})

    history = F.transform(
        F.lit(past_months.tolist()), lambda m: F.try_element_at("by_month", m)
    )
    by_month = F.map_from_entries(
        F.collect_list(F.struct(month, F.col("sales").cast("double")))
    )
    return (
        monthly_df.groupBy("producto")
        .agg(
            by_month.alias("by_month"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("producto", *agg_exprs, forecast_udf(history).alias("outlook"))
    )


def _project_sales(
    history: np.ndarray, past_months: np.ndarray, market_sales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each product's expected monthly sales and probability of no sales over the horizon.

    ``history`` has one row of sale counts per product for ``past_months``, and ``market_sales``
    holds the totals across products. Each product's seasonal market share is estimated from the
    months since its launch, weighted by seasonal similarity and recency. The probability that it
    was discontinued grows with the sales expected since its last sale, so an off-season gap isn't
    mistaken for discontinuation.
    """
    months = np.append(past_months, np.arange(_HORIZON_MONTHS))
    weights = 0.5 ** (-past_months / _HALF_LIFE_MONTHS)
    distance = np.abs((past_months[:, None] - months + 6) % 12 - 6)
    similarity = np.array(_SEASON_WEIGHTS)[np.minimum(distance, 2)] * weights[:, None]
    volume = np.concatenate([market_sales, _forecast_market(market_sales)])

    sales = np.maximum(history.sum(axis=1, keepdims=True), 1)
    launched = (history * weights).cumsum(axis=1) > _LAUNCH_WEIGHT
    dormant = history[:, ::-1].cumsum(axis=1)[:, ::-1] == 0
    recent = slice(-_RECENT_MONTHS, None)
    prior = (
        _PRIOR_MONTHS
        * similarity[recent].mean()
        * _mean_active_month_sales(market_sales[recent])
        / sales
    )

    def estimate_sales(is_active: np.ndarray) -> np.ndarray:
        return (
            volume
            * (history @ similarity)
            / ((is_active * market_sales) @ similarity + prior)
        )

    def prob_no_sales(mean: np.ndarray) -> np.ndarray:
        shape = 1 / (1 / sales + 1 / _RATE_SHAPE)
        return (1 + mean / shape) ** -shape

    missed = (estimate_sales(launched & ~dormant)[:, :-_HORIZON_MONTHS] * dormant)[
        :, ::-1
    ].cumsum(axis=1)[:, ::-1]
    p_active = 1 / (
        1
        + _DISCONTINUATION_RATE
        * (dormant / prob_no_sales(missed)).sum(axis=1, keepdims=True)
    )
    forecast = estimate_sales(launched)[:, -_HORIZON_MONTHS:]
    p_any_sale = (
        p_active
        * (1 - _DISCONTINUATION_RATE)
        * (1 - prob_no_sales(forecast.sum(axis=1, keepdims=True)))
    )
    return p_active * forecast, 1 - p_any_sale[:, 0]


def _forecast_market(market_sales: np.ndarray) -> np.ndarray:
    """Return a seasonal naive forecast of total sales, scaled by median year-over-year growth.

    Months with no sales a year ago fall back to the mean of the last year's active months.
    """
    last_year = market_sales[-12:]
    year_before = market_sales[-24:-12]
    comparable = (last_year > 0) & (year_before > 0)
    growth = (
        np.median(last_year[comparable] / year_before[comparable])
        if comparable.any()
        else 1
    )
    year_ago_sales = last_year[:_HORIZON_MONTHS]
    return np.where(
        year_ago_sales > 0, year_ago_sales * growth, _mean_active_month_sales(last_year)
    )


def _mean_active_month_sales(market_sales: np.ndarray) -> float:
    return max(market_sales.sum(), 1) / max(np.count_nonzero(market_sales), 1)

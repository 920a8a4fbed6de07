"""Daily revenue forecasting by region."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales
from cuadre.functions.money import amount, sum_amounts
from cuadre.schema import REGIONS
from cuadre.sources.scratch import materialize_with_metric

# Sample weights halve every two years, so a placeholder date in 1970 has negligible weight.
_HALF_LIFE_DAYS = 730
# Region and weekday are weakly regularized; month and trend need more data to take effect.
_WEAK_PRIOR, _STRONG_PRIOR = 0.01, 1.0
# A region is closed on weekdays whose sales frequency is below this fraction of its best weekday's.
_OPEN_SHARE = 0.25
_MAX_HOLIDAY_DAYS = 3


def forecast_revenue(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``actual``, a flat ``baseline`` and ``forecast`` per official region and day in range.

    Trains on all days before ``first_day`` with exponentially decaying weights. A ridge regression
    models log daily revenue from region, weekday, month and trend. Days without revenue are
    excluded so that an outage doesn't bias its month downward. Holidays and weekdays on which a
    region is closed are predicted as 0. Forecasts for regions with few training days are shrunk
    toward the baseline, which is the previous year's daily mean.
    """
    day, actual = F.col("sale_day"), F.col("actual")
    is_past = day < first_day
    is_training_row = is_past & (actual > 0)
    daily, selling_days = materialize_with_metric(
        _daily_revenue(sales, first_day, last_day),
        F.collect_set(F.when(is_training_row, F.unix_date(day))),
    )
    selling_days = sorted(
        date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in selling_days
    )

    by_region = Window.partitionBy("region")
    last_year = F.when(is_past & (day >= first_day - timedelta(365)), actual).otherwise(
        0
    )
    scored = daily.withColumn(
        "baseline", F.sum(last_year).over(by_region).cast("double") / 365
    )
    forecast = F.greatest("baseline", F.lit(0.0))
    if selling_days:
        age = F.datediff(F.lit(selling_days[-1]), day)
        inputs = {
            "features": _build_features(age),
            "weight": F.when(
                is_training_row, F.pow(0.5, age / _HALF_LIFE_DAYS)
            ).otherwise(0),
        }
        train_df = daily.where(is_training_row).withColumns(
            inputs | {"label": F.log(actual)}
        )
        scored = _fit_predict(train_df, scored.withColumns(inputs)).withColumn(
            "trading",
            F.sum("weight").over(Window.partitionBy("region", F.weekday(day))),
        )
        is_closed = (
            (F.col("trading") < _OPEN_SHARE * F.max("trading").over(by_region))
            | F.date_format(day, "MM-dd").isin(_infer_holidays(selling_days))
            | (F.col("baseline") <= 0)
        )
        model_weight = (
            1
            - 1 / F.greatest(F.count_if(is_training_row).over(by_region), F.lit(1)) ** 2
        )
        forecast += model_weight * (
            F.when(is_closed, 0.0).otherwise(F.exp("prediction")) - forecast
        )
    return (
        scored.withColumn("forecast", F.round(forecast, 2))
        .where(~is_past)
        .select("region", day, actual, "baseline", "forecast")
    )


def _daily_revenue(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Aggregate revenue by official region and day, filling date gaps from ``first_day`` onward."""
    calendar = (
        sales.sparkSession.range(0, 1, numPartitions=1)
        .select(
            F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("sale_day")
        )
        .withColumn("region", F.explode(F.lit(list(REGIONS))))
    )
    return (
        filter_dated_sales(sales.where(F.col("region").isin(*REGIONS)))
        .where(F.col("sale_day") <= last_day)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("region", "sale_day")
        .agg(sum_amounts(amount()).alias("actual"))
    )


def _build_features(age: Column) -> Column:
    """Build features, scaled so one L2 penalty gives each its own prior strength in days."""
    day = F.col("sale_day")
    by_prior = {
        _WEAK_PRIOR: [
            *(F.col("region") == region for region in REGIONS),
            *(F.weekday(day) == weekday for weekday in range(7)),
        ],
        _STRONG_PRIOR: [age / 365, *(F.month(day) == month for month in range(1, 13))],
    }
    scaled = (
        x.cast("double") / prior**0.5
        for prior, columns in by_prior.items()
        for x in columns
    )
    return array_to_vector(F.array(*scaled))


def _fit_predict(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    # MLlib divides the loss by the total weight and the penalty by the label's standard deviation.
    weight_sum, label_std = train_df.agg(F.sum("weight"), F.stddev_pop("label")).first()
    regression = LinearRegression(
        solver="normal",
        weightCol="weight",
        standardization=False,
        regParam=label_std / weight_sum,
    )
    return regression.fit(train_df).transform(predict_df)


def _infer_holidays(selling_days: list[date]) -> list[str]:
    """Return ``MM-dd`` dates that fall in a short sales gap and have no sales in any year."""
    weekdays = {day.weekday() for day in selling_days}
    gap_days = (
        prev_day + timedelta(offset)
        for prev_day, next_day in pairwise(selling_days)
        if (next_day - prev_day).days <= _MAX_HOLIDAY_DAYS + 1
        for offset in range(1, (next_day - prev_day).days)
    )
    candidates = {f"{day:%m-%d}" for day in gap_days if day.weekday() in weekdays}
    return sorted(candidates - {f"{day:%m-%d}" for day in selling_days})

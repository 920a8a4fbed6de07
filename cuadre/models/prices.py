"""Price elasticity estimation and missing price imputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import month_index, with_calendar
from cuadre.functions.money import is_purchase
from cuadre.operators.ingest import select_columns
from cuadre.operators.lookup import Lookup
from cuadre.schema import TEXT_COLUMNS

_MIN_PRICE_OBSERVATIONS = 3
_NEARBY_MONTHS = 3


def estimate_elasticities(sales: DataFrame, min_observations: int = 30) -> DataFrame:
    """Estimate each product's price elasticity by OLS regression of log quantity on log price.

    Spark's regression aggregates merge partial moments, so each task shuffles one row per product.
    """
    quantity = F.col("cantidad")
    price = F.col("precio_unitario")
    slope = F.regr_slope(F.log(quantity), F.log(price))
    return (
        sales.where(is_purchase())
        .groupBy("producto")
        .agg(
            F.count("*").alias("observations"),
            F.when(F.min(quantity) < F.max(quantity), slope)
            .otherwise(0.0)
            .alias("elasticity"),
            F.regr_intercept(F.log(quantity), F.log(price)).alias("intercept"),
            (F.min(price) < F.max(price)).alias("price_varies"),
        )
        .where((F.col("observations") >= min_observations) & F.col("price_varies"))
        .drop("price_varies")
    )


def estimate_missing_prices(raw_df: DataFrame) -> DataFrame:
    """Impute the price and amount of sales where price is the only missing field.

    Uses the product's median price in the month of the sale, which reflects promotions. If that
    month has too few prices, falls back to the median of nearby monthly medians, then to the
    median of all the product's monthly medians.
    """
    required_cols = [*TEXT_COLUMNS, "cantidad"]
    price = F.col("precio_unitario")

    def prepare_sales(df: DataFrame) -> DataFrame:
        valid_df = select_columns(df).dropna(subset=required_cols).distinct()
        return with_calendar(valid_df).withColumn("month", month_index())

    product_window = Window.partitionBy("producto")
    nearby_window = product_window.orderBy("month").rangeBetween(
        -_NEARBY_MONTHS, _NEARBY_MONTHS
    )
    fallback_median = F.percentile_approx("median", 0.5)
    has_enough_prices = F.col("prices") >= _MIN_PRICE_OBSERVATIONS
    monthly_estimate = F.when(has_enough_prices, F.col("median")).otherwise(
        fallback_median.over(nearby_window)
    )
    estimate = F.coalesce(
        F.when(F.isnotnull("month"), monthly_estimate),
        fallback_median.over(product_window),
    )
    # A percentile just above 0.5 selects the upper of the two middle prices.
    middle_prices = F.percentile_approx(price.cast("double"), [0.5, 0.500001], 1000)
    estimates_df = (
        prepare_sales(raw_df.where(price.isNull() | (price > 0)))
        .groupBy("producto", "month")
        .agg(
            F.count(price).alias("prices"),
            ((middle_prices[0] + middle_prices[1]) / 2).alias("median"),
            F.bool_or(price.isNull()).alias("is_needed"),
        )
        .withColumns(
            {
                "known_prices": F.sum("prices").over(product_window),
                "estimated_price": estimate,
            }
        )
        .where("is_needed")
        .select("producto", "month", "known_prices", "estimated_price")
    )
    return (
        Lookup(estimates_df, ["producto", "month"])
        .join(prepare_sales(raw_df.where(price.isNull())))
        .select(*required_cols, "known_prices", "estimated_price")
        .withColumn("estimated_amount", F.col("cantidad") * F.col("estimated_price"))
    )

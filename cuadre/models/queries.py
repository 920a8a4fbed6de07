"""Predefined model queries over the raw sales in a data directory.

Forecasts use the last quarter of 2025 as a holdout period, so they can be compared with actuals.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cuadre.models import anomalies, demand, prices, revenue, segments
from cuadre.models.price_index import monthly_price_index
from cuadre.sources.inputs import RAW_SALES, read_clean_sales

HELD_OUT_FROM = date(2025, 10, 1)
PLANNING_DATE = date(2026, 1, 1)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per region for the holdout quarter."""
    last_day = PLANNING_DATE - timedelta(days=1)
    return revenue.forecast_revenue(
        read_clean_sales(spark, data_dir), HELD_OUT_FROM, last_day
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly units per product for the holdout quarter."""
    return demand.forecast_demand(read_clean_sales(spark, data_dir), HELD_OUT_FROM)


def product_dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active product's risk of no sales in the holdout quarter, with the outcome."""
    return demand.dormancy_risk(read_clean_sales(spark, data_dir), HELD_OUT_FROM)


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed monthly demand per product and region for replenishment planning."""
    return demand.smoothed_demand(read_clean_sales(spark, data_dir), PLANNING_DATE)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly price index that is robust to new, discontinued and seasonal products."""
    return monthly_price_index(read_clean_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each product."""
    return prices.estimate_elasticities(read_clean_sales(spark, data_dir))


def missing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sale prices to estimate the revenue excluded from reports."""
    return prices.estimate_missing_prices(RAW_SALES.read(spark, data_dir))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by sales seasonality."""
    return segments.seasonal_segments(read_clean_sales(spark, data_dir))


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each sale's quantity and price are for its product, region and season."""
    return anomalies.anomaly_scores(read_clean_sales(spark, data_dir))

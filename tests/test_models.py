"""Tests that validate the models against reference solutions and held-out sales."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cuadre.functions.dates import sale_day
from cuadre.models import anomalies, demand, queries
from cuadre.models.anomalies import anomaly_scores
from cuadre.models.price_index import monthly_price_index
from cuadre.models.queries import HELD_OUT_FROM
from cuadre.models.revenue import forecast_revenue
from cuadre.models.segments import seasonal_segments
from cuadre.operators.lookup import BROADCAST_LIMIT_SETTING
from cuadre.schema import REGIONS
from cuadre.session import configured
from cuadre.sources.inputs import read_clean_sales
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_data_folder,
    run_reference_sql,
    generate_sales,
    rows,
    make_sale,
    make_sales_df,
    task_metrics,
)

LAST_YEAR_FILTER = "sale_day BETWEEN '2024-10-01' AND '2025-09-30'"


def compute_relative_mae(forecasts):
    actual, baseline, forecast = np.array(
        [row[-3:] for row in forecasts], dtype=float
    ).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    return np.abs(forecast - actual).sum() / np.abs(baseline - actual).sum()


def is_regular_dataset(folder):
    """Return whether this is the regular dataset; the random edge-case sales have no signal."""
    return folder == get_data_folder("sf0.01")


def test_revenue_forecast(spark, any_folder):
    sql = f"""
        SELECT r, d::DATE, coalesce(sum(amount) FILTER (sale_day = d), 0),
               coalesce(sum(amount / 365) FILTER ({LAST_YEAR_FILTER}), 0)
        FROM unnest(['Norte', 'Sur', 'Este', 'Oeste']) a(r)
        CROSS JOIN generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY) b(d)
        LEFT JOIN sales ON region = r GROUP BY ALL"""
    forecasts = rows(queries.revenue_forecast(spark, any_folder))
    assert_rows_equal(
        [row[:4] for row in forecasts], run_reference_sql(any_folder, sql)
    )
    assert compute_relative_mae(forecasts) <= 0.9 or not is_regular_dataset(any_folder)


def test_product_demand_forecast(spark, any_folder):
    sql = f"""
        SELECT producto, 2025, m, coalesce(sum(cantidad) FILTER (anio = 2025 AND mes = m), 0),
               sum(cantidad) FILTER ({LAST_YEAR_FILTER}) / 12 AS baseline
        FROM sales, range(10, 13) a(m) WHERE cantidad > 0
        GROUP BY producto, m HAVING baseline > 0"""
    forecasts = rows(queries.product_demand_forecast(spark, any_folder))
    assert_rows_equal(
        [row[:5] for row in forecasts], run_reference_sql(any_folder, sql)
    )
    assert compute_relative_mae(forecasts) <= 0.9 or not is_regular_dataset(any_folder)


def test_dormant_products_get_higher_risk_scores(spark):
    folder = get_data_folder("sf0.01")
    sql = """
        SELECT producto,
               max(sale_day) FILTER (sale_day BETWEEN '2025-04-01' AND '2025-09-30') AS day,
               NOT bool_or(sale_day BETWEEN '2025-10-01' AND '2025-12-31')
        FROM dated_sales GROUP BY ALL HAVING day IS NOT NULL"""
    predictions = rows(queries.product_dormancy_risk(spark, folder))
    assert_rows_equal([row[:3] for row in predictions], run_reference_sql(folder, sql))
    dormant = np.array([row[2] for row in predictions])
    risk = np.array([row[3] for row in predictions])
    assert ((risk >= 0) & (risk <= 1)).all()
    assert (np.sign(risk[dormant, None] - risk[~dormant]).mean() + 1) / 2 >= 0.75
    assert risk.mean() == pytest.approx(dormant.mean(), abs=0.1)


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (lambda df: forecast_revenue(df, HELD_OUT_FROM, date(2025, 12, 31)), "actual"),
        (lambda df: demand.forecast_demand(df, HELD_OUT_FROM), "actual"),
        (lambda df: demand.dormancy_risk(df, HELD_OUT_FROM), "dormant"),
    ],
    ids=["revenue", "demand", "dormancy"],
)
def test_holdout_data_does_not_leak_into_predictions(spark, predict, outcome):
    sales_df = read_clean_sales(spark, get_data_folder("sf0.001"))
    train_df = sales_df.where(sale_day() < HELD_OUT_FROM)
    assert_rows_equal(
        predict(train_df).drop(outcome), rows(predict(sales_df).drop(outcome))
    )


def test_short_history_falls_back_to_simple_forecasts(spark):
    sales_df = make_sales_df(spark, [make_sale("2025-09-01", cantidad=73)])
    forecast_df = forecast_revenue(sales_df, HELD_OUT_FROM, HELD_OUT_FROM).select(
        "region", "forecast"
    )
    assert dict(rows(forecast_df)) == {"Norte": 0, "Sur": 2, "Este": 0, "Oeste": 0}
    assert all(
        0 < row[-1] < 73
        for row in rows(demand.forecast_demand(sales_df, HELD_OUT_FROM))
    )


@pytest.mark.parametrize("history_days", [28, 6 * 365])
def test_revenue_model_fits_short_and_long_histories(spark, history_days):
    days = [HELD_OUT_FROM + timedelta(n) for n in range(-history_days, 92)]
    sales = [
        make_sale(
            str(day), region, cantidad=[9, 5, 5, 6, 12, 20][day.weekday()] * scale
        )
        for day in days
        for scale, region in enumerate(REGIONS, 1)
        if day.weekday() < 6
    ]
    sales_df = make_sales_df(spark, [*sales, make_sale("1970-01-01", precio="0.01")])
    assert (
        compute_relative_mae(rows(forecast_revenue(sales_df, HELD_OUT_FROM, days[-1])))
        < 0.05
    )


def test_demand_forecast_uses_old_months_but_ignores_placeholder_dates(spark):
    def forecast(*old_sales):
        months = [
            f"{year}-{month:02}-01"
            for year in range(2019, 2026)
            for month in range(1, 13)
        ]
        baseline_sales = [
            make_sale(month, producto=name) for month in months for name in "ABCDEFGH"
        ]
        forecast_df = demand.forecast_demand(
            make_sales_df(spark, [*baseline_sales, *old_sales]), HELD_OUT_FROM
        )
        return rows(forecast_df.where("producto = 'A' AND mes = 12"))[0][-1]

    assert forecast(make_sale("1970-01-01", producto="A")) == pytest.approx(1, rel=0.02)
    assert (
        forecast(*(make_sale("2020-12-05", producto="A", precio=n) for n in range(6)))
        > 1.15
    )


def price_index_by_least_squares(observations):
    pdf = pd.DataFrame(observations, columns=["producto", "anio", "mes", "log_price"])
    counts = pdf.groupby(["anio", "mes"]).size()
    month_dummies = pd.get_dummies(pdf.anio * 12 + pdf.mes)
    design_matrix = np.hstack([month_dummies, pd.get_dummies(pdf.producto)]).astype(
        float
    )
    effects = np.linalg.lstsq(design_matrix, pdf.log_price, rcond=None)[0][
        : len(counts)
    ]
    index = 100 * np.exp(effects - effects[counts.argmax()])
    return [
        (*month, count, index[n]) for n, (month, count) in enumerate(counts.items())
    ]


@pytest.mark.parametrize("max_matrix_months", [500, 0])
def test_price_index_matches_least_squares_fit(spark, max_matrix_months):
    folder = get_data_folder("sf0.001")
    sql = """
        SELECT producto, anio, mes, ln(sum(amount) / sum(cantidad)) FROM purchases
        WHERE anio IS NOT NULL GROUP BY ALL"""
    index_df = monthly_price_index(read_clean_sales(spark, folder), max_matrix_months)
    assert_rows_equal(
        index_df, price_index_by_least_squares(run_reference_sql(folder, sql))
    )


def test_price_index_chains_linked_months_and_is_null_for_disconnected_months(spark):
    linked_sales = [
        make_sale(
            f"2025-{month + offset:02}-01", producto=f"P{month}", precio=7 * 2**offset
        )
        for month in range(1, 12)
        for offset in (0, 1)
    ]
    disconnected_sales = [
        make_sale(f"2020-0{month}-01", producto="other") for month in (1, 2)
    ]
    index_df = monthly_price_index(
        make_sales_df(spark, linked_sales + disconnected_sales)
    ).drop("products")
    expected_linked = [(2025, month, 25.0 * 2**month) for month in range(1, 13)]
    assert_rows_equal(index_df, [(2020, 1, None), (2020, 2, None), *expected_linked])


def test_missing_price_estimates(spark, any_folder):
    sql = """
        SELECT g.fecha, g.region, g.producto, g.cantidad, count(k.amount),
               min(k.precio_unitario)::DOUBLE, max(k.precio_unitario)::DOUBLE,
               list(k.precio_unitario::DOUBLE) FILTER (k.anio = g.anio AND k.mes = g.mes)
        FROM (SELECT DISTINCT * FROM described WHERE source = 'raw' AND precio_unitario IS NULL) g
        LEFT JOIN sales k ON k.producto = g.producto AND k.precio_unitario > 0
        WHERE g.fecha || g.region || g.producto || g.cantidad IS NOT NULL GROUP BY ALL"""
    price_stats = {row[:4]: row[4:] for row in run_reference_sql(any_folder, sql)}
    estimates = rows(queries.missing_price_estimates(spark, any_folder))
    assert_rows_equal(
        [row[:5] for row in estimates],
        [(*key, stats[0]) for key, stats in price_stats.items()],
    )
    within_tolerance = []
    for *key, count, price, amount in estimates:
        _, min_price, max_price, month_prices = price_stats[tuple(key)]
        if count == 0:
            assert price is amount is None
            continue
        assert min_price <= price <= max_price and amount == key[3] * price
        if len(month_prices or ()) >= 5:
            within_tolerance.append(
                price == pytest.approx(np.median(month_prices), rel=0.15)
            )
    assert np.mean(within_tolerance) >= 0.9


def test_product_segments_meet_clustering_quality_thresholds(spark):
    folder = get_data_folder("sf0.01")
    sql = "SELECT producto, list(mes - 1) FROM dated_sales GROUP BY ALL HAVING count(*) >= 24"
    months_by_product = dict(run_reference_sql(folder, sql))
    result = queries.product_segments(spark, folder).toPandas()
    assert dict(zip(result.producto, result.transacciones, strict=True)) == {
        name: len(sale_months) for name, sale_months in months_by_product.items()
    }
    counts = np.array(
        [np.bincount(months_by_product[name], minlength=12) for name in result.producto]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    assert set(result.segment) == {0, 1, 2, 3}
    centroids = np.array([profiles[result.segment == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.index, result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("months", [[1], [1] * 200 + [2, 3, 4]])
def test_distinct_profiles_get_separate_segments_up_to_cluster_count(spark, months):
    sales = [
        make_sale(f"2025-0{month}-01", producto=f"P{n}", cantidad=quantity)
        for n, month in enumerate(months)
        for quantity in range(24)
    ]
    result = rows(seasonal_segments(make_sales_df(spark, sales)))
    assert len({row[2] for row in result}) == len(set(months))
    assert {row[3] for row in result} == {0}


def test_injected_errors_score_above_promotions_and_regional_markups(spark):
    rng = random.Random(9)

    def make_normal_sale(product, region, day):
        base_price = 10 * (product + 1) * (1.5 if region == "Norte" else 1)
        promo_factor = 0.6 if day.month == product + 1 else 1
        price = base_price * promo_factor * math.exp(rng.gauss(0, 0.03))
        return make_sale(
            str(day), region, f"P{product}", rng.randint(2, 6), f"{price:.2f}"
        )

    sales = {
        make_normal_sale(rng.randrange(8), rng.choice(["Norte", "Sur", "Este"]), day)
        for day in (date(2025, 1, 1) + timedelta(n % 365) for n in range(6000))
    }
    # Synthetic data entry errors: misplaced decimal points, a bulk quantity, and prices that
    # are only plausible in another context.
    injected_errors = {
        make_sale("2025-06-01", "Sur", "P0", 3, "100"),
        make_sale("2025-06-01", "Sur", "P1", 3, "2"),
        make_sale("2025-06-01", "Sur", "P2", 400, "30"),
        make_sale("2025-06-01", "Sur", "P3", 3, "-40"),
        make_sale("2025-06-01", "Norte", "P4", 3, "30"),
        make_sale("2025-06-01", "Sur", "never seen", 900, "5"),
    }
    scores_df = anomaly_scores(make_sales_df(spark, sorted(sales | injected_errors)))
    ranked = rows(scores_df.orderBy(F.desc("anomaly_score")))
    assert len(ranked) == len(sales | injected_errors)
    assert {row[:5] for row in ranked[: len(injected_errors)]} == injected_errors


def test_every_sale_gets_a_finite_score(spark, awkward_folder):
    scores = rows(queries.sale_anomaly_scores(spark, awkward_folder))
    assert_rows_equal(
        [row[:5] for row in scores], rows(read_clean_sales(spark, awkward_folder))
    )
    assert np.isfinite(np.array([row[5:] for row in scores], dtype=float)).all()


def test_non_positive_prices_score_above_all_valid_sales(spark):
    price_lists = [
        [-40],
        [0],
        [10],
        [10, 0],
        [10, 30],
        [10, 0, -1],
        [10, 11, 0],
        [0.01, 0],
    ]
    sales = [
        make_sale(producto=f"P{n}", precio=str(price))
        for n, prices in enumerate(price_lists)
        for price in prices
    ]
    ranked = rows(anomaly_scores(make_sales_df(spark, sales)).orderBy("anomaly_score"))
    is_invalid = [row[4] <= 0 for row in ranked]
    assert is_invalid == sorted(is_invalid) and len(ranked) == len(sales)


def test_scoring_low_volume_products_has_bounded_shuffle_and_output(spark, location):
    sales_df = generate_sales(spark, 40_000, products=1000, days=700)
    with configured(spark, {BROADCAST_LIMIT_SETTING: "50000"}), task_metrics(
        spark
    ) as tasks:
        anomaly_scores(sales_df).write.parquet(location)
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < 2.2 * 40_000
    )
    assert sum(task.outputMetrics().recordsWritten() for task in tasks) < 2.2 * 40_000
    assert spark.read.parquet(location).count() == 40_000


def test_skewed_product_is_spread_across_tasks_without_changing_scores(
    spark, monkeypatch
):
    incomplete = [
        make_sale(fecha=None),
        make_sale(region=None),
        make_sale(producto=None),
        make_sale(precio=None),
    ]
    skewed_product = F.when(F.col("cantidad") % 4 > 0, "P1").otherwise(
        F.col("producto")
    )
    sales_df = generate_sales(spark, 8000, products=200, days=60).withColumn(
        "producto", skewed_product
    )
    sales_df = sales_df.union(
        make_sales_df(spark, [*incomplete, make_sale(precio="0")] * 3)
    ).coalesce(1)
    with configured(spark, LARGE_DATA_CONF):
        scores = rows(
            anomaly_scores(sales_df).withColumn("task", F.spark_partition_id())
        )
    assert len(scores) == 8015 and np.bincount([row[-1] for row in scores]).max() < 3000
    monkeypatch.setattr(anomalies, "_BEST_SELLER_SALES", len(scores))
    assert_rows_equal(anomaly_scores(sales_df), [row[:-1] for row in scores])

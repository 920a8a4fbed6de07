"""Test that sketches and samples match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cuadre.quality.queries import approx_duplicate_rate
from cuadre.reports import queries, sketches
from cuadre.reports.sampling import stratified_sample
from cuadre.reports.summaries import preview_sales
from cuadre.sources.inputs import RAW_SALES, read_clean_sales
from cuadre.sources.store import Store
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    run_reference_sql,
    rows,
    make_sale,
    make_sales_df,
)

SALE_COLUMNS = "fecha, region, producto, cantidad, precio_unitario"


def test_preview(spark, any_folder):
    preview_rows = rows(queries.preview(spark, any_folder))
    assert len(preview_rows) == len(set(preview_rows)) == 10
    assert set(preview_rows) <= set(
        run_reference_sql(any_folder, f"SELECT {SALE_COLUMNS} FROM sales")
    )


def test_preview_finds_distinct_rows_after_many_duplicates(spark):
    raw_sales = [make_sale()] * 2000 + [make_sale(cantidad=2), make_sale(region=None)]
    assert_rows_equal(
        preview_sales(make_sales_df(spark, raw_sales)),
        [make_sale(), make_sale(cantidad=2)],
    )


def test_distinct_products(spark, any_folder):
    statement = """
        SELECT region, ['month', 'year', '', 'all'][grouping(anio, mes) + 1], anio, mes,
               count(DISTINCT producto)
        FROM dated_sales GROUP BY region, ROLLUP (anio, mes)"""
    exact_counts = {row[:4]: row[4] for row in run_reference_sql(any_folder, statement)}
    estimates = rows(queries.approx_distinct_products(spark, any_folder))
    assert len(estimates) == len(exact_counts)
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_estimates_distinct_products_for_date_range_from_stored_sketches(
    spark, location
):
    folder = get_data_folder("sf0.01")
    sketches.store_product_sketches(RAW_SALES.read(spark, folder), location)
    sketches_df = Store(spark, location).read(sketches.PRODUCT_SKETCHES)
    estimates_df = sketches.estimate_products_between(
        sketches_df, date(2023, 11, 1), date(2024, 2, 1)
    )
    statement = """
        SELECT region, count(DISTINCT producto) FROM sales
        WHERE sale_day BETWEEN '2023-11-01' AND '2024-02-29' GROUP BY ALL"""
    assert dict(rows(estimates_df)) == pytest.approx(
        dict(run_reference_sql(folder, statement)), rel=0.05
    )


def test_amount_quantiles(spark, any_folder):
    statement = "SELECT producto, list(amount ORDER BY amount) FROM sales GROUP BY ALL"
    amounts = dict(run_reference_sql(any_folder, statement))
    estimates = rows(queries.approx_amount_quantiles(spark, any_folder))
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(product, len(amounts[product])) for product in amounts],
    )
    for product, count, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            lower_rank = bisect_left(amounts[product], value)
            upper_rank = bisect_right(amounts[product], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * count
                and upper_rank >= (quantile - 0.005) * count
            )


def test_quantiles_preserve_decimal_precision(spark):
    high_precision_sale = make_sale(cantidad=7, precio="99999999999999.9997")
    quantiles_df = sketches.amount_quantiles(
        make_sales_df(spark, [high_precision_sale])
    )
    assert rows(quantiles_df) == [("P1", 1, *[7 * high_precision_sale[4]] * 3)]


def check_frequent_products(estimates, exact_counts):
    totals = Counter()
    for region, _, count in exact_counts:
        totals[region] += count
    reported = {row[:2]: row[2:] for row in estimates}
    for region, product, count in exact_counts:
        if (region, product) in reported:
            region_rows, estimate = reported.pop((region, product))
            assert region_rows == totals[region]
            assert abs(estimate - count) <= 0.005 * region_rows <= count
        else:
            assert count < 0.01 * totals[region]
    assert not reported


def test_frequent_products(spark, any_folder):
    statement = """
        SELECT region, producto, count(*) FROM ventas_raw
        WHERE region IS NOT NULL AND producto IS NOT NULL GROUP BY ALL"""
    estimates = rows(queries.approx_frequent_products(spark, any_folder))
    check_frequent_products(estimates, run_reference_sql(any_folder, statement))


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product = F.when(F.col("id") % 100 < 40, F.col("id") % 100).otherwise(F.col("id"))
    columns = {"region": F.lit("Sur"), "producto": product.cast("string")}
    raw_df = spark.range(100_000).withColumns(columns)
    exact_counts = rows(raw_df.groupBy(*columns).count())
    check_frequent_products(rows(sketches.frequent_products(raw_df)), exact_counts)


def test_duplicate_rate(spark, any_folder):
    statement = """
        SELECT snapshot_date, count(*), count(DISTINCT sale),
               (SELECT count(DISTINCT sale) FROM snapshot_rows
                WHERE snapshot_date <= s.snapshot_date)
        FROM snapshot_rows s GROUP BY snapshot_date"""
    estimates = sorted(rows(approx_duplicate_rate(spark, any_folder)))
    for estimate, exact in zip(
        estimates, sorted(run_reference_sql(any_folder, statement)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:4] == pytest.approx(exact[2:], rel=0.02, abs=2)
        assert estimate[4] == 1 - estimate[2] / estimate[1] >= 0


def test_audit_sample(spark, any_folder):
    sales = run_reference_sql(
        any_folder, f"SELECT {SALE_COLUMNS}, anio, mes FROM sales"
    )
    sample = rows(queries.audit_sample(spark, any_folder))
    assert len({row[:7] for row in sample} & set(sales)) == len(sample)

    stratum_sizes = Counter((row[1], *row[5:7]) for row in sales)
    sample_sizes = Counter((row[1], *row[5:7]) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 30) for stratum, size in stratum_sizes.items()
    }
    count_errors = Counter(row[2] for row in sales)
    for _, region, product, _, _, year, month, weight in sample:
        assert (
            weight
            == stratum_sizes[region, year, month] / sample_sizes[region, year, month]
        )
        count_errors[product] -= weight
    assert max(map(abs, count_errors.values())) <= 0.04 * len(sales)


def test_sample_depends_on_seed_but_not_row_order(spark):
    sales_df = read_clean_sales(spark, get_data_folder("sf0.001"))
    sample = set(rows(stratified_sample(sales_df, size=5)))
    assert set(rows(stratified_sample(sales_df.repartition(5), size=5))) == sample
    assert set(rows(stratified_sample(sales_df, size=5, seed=1))) != sample

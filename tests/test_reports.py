"""Tests for cross-report invariants and edge cases."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from cuadre.operators.cleaning import clean
from cuadre.quality.queries import revenue_rollforward
from cuadre.reports import products, summaries, trends
from cuadre.sources.inputs import RAW_SALES, read_clean_sales
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    rows,
    make_sale,
    make_sales_df,
)


def test_monthly_report_is_invariant_to_order_partitioning_and_duplicates(
    spark, awkward_folder
):
    raw_df = RAW_SALES.read(spark, awkward_folder)
    expected = rows(summaries.monthly_report(clean(raw_df)))
    shuffled_df = clean(clean(raw_df).unionByName(raw_df).repartition(7))
    assert_rows_equal(summaries.monthly_report(shuffled_df), expected, ordered=True)


def test_every_cube_level_reconciles_with_other_reports(spark, awkward_folder):
    sales_df = read_clean_sales(spark, awkward_folder)
    level_keys = (F.isnull("region"), F.isnull("producto"), "period")
    level_totals = rows(
        summaries.drilldown_totals(sales_df).groupBy(*level_keys).sum("total_ventas")
    )
    by_month = sum(row[-1] for row in rows(summaries.monthly_revenue(sales_df)))
    by_product = sum(row[-1] for row in rows(summaries.product_totals(sales_df)))
    assert [row[-1] for row in level_totals] == [by_month] * 12 == [by_product] * 12


def test_cube_distinguishes_null_keys_from_subtotals(spark):
    days = ["2024-12-31", "2025-01-01", "2025-01-31 08:00", "2025-12-01", "ayer", None]
    sales = [
        make_sale(*keys) for keys in product(days, ["Sur", "", None], ["P1", "", None])
    ]
    null_amount_sales = [
        make_sale(producto="P2", cantidad=None),
        make_sale(producto="P3", cantidad=-2, precio=None),
    ]
    sales_df = make_sales_df(spark, sales + sales[::2] + null_amount_sales)
    statement = """
        SELECT region, producto, elt(grouping(anio) + grouping(mes) + 1, 'month', 'year', 'all'),
               anio, mes, count(*), sum(cantidad), sum(venta_total)
        FROM {lines} GROUP BY CUBE (region, producto), ROLLUP (anio, mes)"""
    expected_df = spark.sql(statement, lines=summaries.line_amounts(sales_df))
    assert_rows_equal(summaries.drilldown_totals(sales_df), rows(expected_df))
    assert_rows_equal(summaries.drilldown_totals(make_sales_df(spark, [])), [])


def test_revenue_bridge_effects_sum_to_total_change(spark, any_folder):
    bridge = rows(trends.revenue_bridge(read_clean_sales(spark, any_folder)))
    assert bridge
    for _, _, *effects, change in bridge:
        assert sum(map(float, effects)) == pytest.approx(float(change), abs=0.01)


def test_revenue_rollforward_reconciles_consecutive_snapshots(spark, any_folder):
    statement = """
        SELECT snapshot_date, coalesce(sum(amount), 0)
        FROM mornings LEFT JOIN snapshot_sales USING (snapshot_date) GROUP BY 1 ORDER BY 1"""
    net_changes = Counter()
    for snapshot_date, *_, change in rows(revenue_rollforward(spark, any_folder)):
        net_changes[snapshot_date] += change
    for (_, before), (snapshot_date, after) in pairwise(
        run_reference_sql(any_folder, statement)
    ):
        assert before + net_changes[snapshot_date] == after


@pytest.mark.parametrize("sign", [1, -1])
def test_largest_sales_are_exact_beyond_double_precision(spark, sign):
    quantities = [2**62 + n for n in range(5)] + [3**n for n in range(15, 30)]
    sales = [
        make_sale(cantidad=sign * quantity, precio="1.0001") for quantity in quantities
    ]
    expected = sorted(((*sale[:3], sale[3] * sale[4]) for sale in sales), reverse=True)[
        :10
    ]
    assert (
        rows(summaries.largest_raw_sales(make_sales_df(spark, sales * 20))) == expected
    )


def test_product_starting_on_abc_threshold_gets_lower_class(spark):
    totals = {"a": "80", "b": "15", "c": "5", "returned": "-1"}
    sales_df = make_sales_df(
        spark, [make_sale(producto=name, precio=totals[name]) for name in totals]
    )
    classes_df = products.abc_classes(sales_df).select("producto", "abc_class")
    assert dict(rows(classes_df)) == {"a": "A", "b": "B", "c": "C"}


def test_trailing_windows_use_calendar_days_on_sparse_and_dirty_data(spark):
    days = [
        "1969-12-31",
        "1970-01-06",
        "1970-01-06T09:00",
        "1970-01-07",
        "1970-01-28",
        "",
        None,
    ]
    sales = [make_sale(day, producto=name) for day in days for name in ("P1", "", None)]
    sales_df = make_sales_df(
        spark, [*sales, *sales, make_sale("9999-12-31", precio=None)]
    )
    totals = [
        (date(1969, 12, 31), 20, 20, 20),
        (date(1970, 1, 6), 40, 60, 60),
        (date(1970, 1, 7), 20, 60, 80),
        (date(1970, 1, 28), 20, 20, 80),
    ]
    expected = [(name, *day) for name in ("P1", "", None) for day in totals]
    assert_rows_equal(
        products.trailing_revenue(sales_df),
        [*expected, ("P1", date.max, None, None, None)],
    )
    assert_rows_equal(products.trailing_revenue(make_sales_df(spark, [])), [])


def test_growth_is_null_when_comparison_month_has_no_sales(spark):
    prices = {
        "2024-12-31": "10",
        "2025-01-01": "15",
        "2025-03-01": "30",
        "2025-12-01": "5",
    }
    sales_df = make_sales_df(
        spark, [make_sale(day, precio=price) for day, price in prices.items()]
    )
    expected = [
        (2024, 12, Decimal(10), None, None),
        (2025, 1, Decimal(15), 0.5, None),
        (2025, 3, Decimal(45), None, None),
        (2025, 12, Decimal(50), None, -0.5),
    ]
    assert_rows_equal(
        trends.growth_by_month(sales_df).drop("region", "total_ventas"), expected
    )

"""Tests for execution plan properties that would otherwise only show up at scale."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cuadre.catalog import discover_queries
from cuadre.operators.cleaning import clean_with_metrics
from cuadre.operators.lookup import Lookup
from cuadre.plans import refresh, tables
from cuadre.quality.limits import check_limits, find_price_outliers, limits_timeline
from cuadre.reports.products import trailing_revenue
from cuadre.reports.summaries import drilldown_totals
from cuadre.session import configured
from cuadre.sources.inputs import PRODUCT_LIMITS, RAW_SALES
from cuadre.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_data_folder,
    generate_sales,
    rows,
    make_sale,
    make_sales_df,
    task_metrics,
)

QUERIES_BY_NAME = discover_queries()


def get_final_plan(spark, query_name):
    with configured(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        result_df = QUERIES_BY_NAME[query_name](spark, get_data_folder("sf0.001"))
        result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_ingest", 0),
        ("csv_scan", 0),
        ("dedup_exact", 1),
        ("line_amount", 1),
        ("snapshot_diff", 1),
        ("top_sales", 1),
        ("region_average", 2),
        ("near_duplicates", 2),
        ("monthly_summary", 3),
        ("dashboard_cube", 3),
        ("top_products_by_month", 4),
        ("audit_sample", 4),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_slow_operators(
    spark, name, shuffles
):
    plan = get_final_plan(spark, name)
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange ") == shuffles
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_null_filters_are_pushed_down_to_scan(spark):
    pushed_filters = get_final_plan(spark, "monthly_summary").partition(
        "PushedFilters"
    )[2]
    assert pushed_filters.count("IsNotNull") == 5


def test_top_sales_avoids_global_sort(spark):
    assert "TakeOrderedAndProject" in get_final_plan(spark, "top_sales")


@pytest.mark.parametrize("name", ["top_products_by_month", "audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    lines = get_final_plan(spark, name).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


@pytest.mark.parametrize("name", ["csv_scan", "csv_file_check"])
def test_csv_file_is_parsed_once(spark, name):
    assert get_final_plan(spark, name).count("isValid") == 1


def test_cube_rollup_levels_are_not_shuffled(spark):
    sales_df = generate_sales(spark, 5000, products=2000, days=700)
    with task_metrics(spark) as tasks:
        cube_rows = rows(drilldown_totals(sales_df))
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < len(
        cube_rows
    )


def test_cube_expansion_follows_shuffle_partitions_without_coalescing(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        cube_df = drilldown_totals(generate_sales(spark, 1000, products=500, days=30))
        assert cube_df.rdd.getNumPartitions() == 2 * 13


def test_trailing_windows_shuffle_only_product_day_and_total(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = trailing_revenue(generate_sales(spark, 100, products=10, days=30))
        plan_node = result_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.output().size() == 3


@pytest.mark.parametrize("report", [drilldown_totals, trailing_revenue])
def test_skewed_product_is_aggregated_before_shuffle(spark, report):
    with configured(spark, LARGE_DATA_CONF), task_metrics(spark) as tasks:
        rows(report(generate_sales(spark, 50_000, products=1, days=90)))
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) <= 90


def test_task_retry_does_not_double_count_metrics(spark, location):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    sales_df, metrics = clean_with_metrics(
        make_sales_df(spark, [make_sale(), make_sale(), make_sale(region=None)])
    )
    sales_df.mapInArrow(fail_first_attempt, sales_df.schema).write.parquet(location)
    assert metrics.get == {"loaded": 3, "duplicates": 1, "null_rows": 1, "clean": 1}
    assert spark.read.parquet(location).count() == 1


def test_single_large_file_is_cleaned_with_bounded_task_memory(
    spark, location, tmp_path
):
    long_name = F.concat(*(F.sha2("producto", bits) for bits in (256, 384, 512)))
    sales_df = generate_sales(spark, 250_000, products=10**9, days=30).withColumn(
        "producto", long_name
    )
    tables.replace_sales(sales_df.coalesce(1), location)
    single_core_conf = {"spark.sql.files.minPartitionNum": "1"}
    with configured(spark, single_core_conf), task_metrics(spark) as tasks:
        original_conf = spark.conf.getAll
        refresh_result = refresh.refresh(
            tables.read_sales(spark, location), *[str(tmp_path / "copy")] * 2
        )
        counts = tables.clean_stored_sales(spark, location)
        assert spark.conf.getAll == original_conf
    assert refresh_result.clean == counts.clean == 250_000
    assert max(task.peakExecutionMemory() for task in tasks) < 50 * 2**20


def test_materialize_partitions_by_column_without_sorting(spark):
    sales_df = generate_sales(spark, 1000, products=10, days=30)
    original_conf = spark.conf.getAll
    with task_metrics(spark) as tasks:
        materialized_df = materialize(sales_df, split_by="region")
    assert spark.conf.getAll == original_conf
    assert max(task.peakExecutionMemory() for task in tasks) == 0
    assert_rows_equal(materialized_df.select(*sales_df.columns), rows(sales_df))


@pytest.fixture
def joins(monkeypatch):
    """Record the input and output DataFrames of each ``Lookup.join`` call."""
    calls, original_join = [], Lookup.join

    def record_join(lookup, input_df, *args):
        calls.append((input_df, original_join(lookup, input_df, *args)))
        return calls[-1][1]

    monkeypatch.setattr(Lookup, "join", record_join)
    return calls


def test_price_outlier_join_balances_duplicates_of_one_product_across_tasks(
    spark, joins
):
    skewed_id = F.when(F.col("id") % 3 == 0, F.col("id") % 5 * 1000).otherwise(
        F.col("id")
    )
    raw_df = spark.range(0, 120_000, 1, 40).select(
        *(
            F.lit(text).alias(name)
            for name, text in {"fecha": "ayer", "region": "Sur"}.items()
        ),
        (skewed_id % 1000).cast("string").alias("producto"),
        skewed_id.alias("cantidad"),
        F.lit(10).cast("decimal(18,4)").alias("precio_unitario"),
    )
    with configured(spark, LARGE_DATA_CONF):
        find_price_outliers(raw_df)
        _, joined_df = joins[-1]
        rows_per_task = [
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(rows_per_task) == 120_000 and max(rows_per_task) < 1.6 * 120_000 / 8


def test_sales_are_joined_to_large_limits_table_only_once(spark, joins):
    folder = get_data_folder("sf0.001")
    with configured(spark, LARGE_DATA_CONF):
        timeline = limits_timeline(PRODUCT_LIMITS.read(spark, folder))
        validated_df = check_limits(RAW_SALES.read(spark, folder), timeline)
        dfs = [validated_df, *(input_df for input_df, _ in joins)]
        plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in dfs]
    assert [plan.count("<=> _fact_producto") for plan in plans] == [1, 0, 0]

"""Compare each built-in query that has a fixed result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cuadre.catalog import discover_queries
from cuadre.session import configured
from cuadre.sql import equivalent_sql
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_data_folder

QUERIES_BY_NAME = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES_BY_NAME.items() if equivalent_sql(query)
]
ORDERED_QUERIES = {
    "monthly_summary",
    "ordered_summary",
    "product_summary",
    "report_readback",
    "top_sales",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder, empty_folder):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    datasets = {
        "ordinary": (get_data_folder("sf0.001"), {}),
        "awkward": (awkward_folder, LARGE_DATA_CONF),
        "empty": (empty_folder, {}),
    }

    def compare(name, data):
        session, query, (folder, conf) = (
            spark.newSession(),
            QUERIES_BY_NAME[name],
            datasets[data],
        )
        with configured(session, conf):
            result_df = query(session, folder)
            assert_matches_sql(
                result_df,
                equivalent_sql(query),
                folder,
                ordered=name in ORDERED_QUERIES,
            )

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {test.name: pool.submit(compare, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES_BY_NAME) - set(QUERIES_WITH_SQL)))
def test_queries_without_reference_sql_accept_empty_inputs(spark, name, empty_folder):
    days_times_regions = 92 * 4
    expected = days_times_regions if name == "revenue_forecast" else 0
    assert len(QUERIES_BY_NAME[name](spark, empty_folder).collect()) == expected

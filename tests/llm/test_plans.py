"""Check executed plans for extra scans and shuffles that would otherwise only show up at scale."""

import pytest

from cuadre.llm import queries
from cuadre.llm.corpus import DOCUMENTS
from cuadre.llm.shingles import shingle_sets
from cuadre.session import configured
from tests.support import LARGE_DATA_CONF, get_data_folder


def final_plan(spark, query):
    with configured(spark, LARGE_DATA_CONF):
        result_df = query(spark, get_data_folder("sf0.001"))
        result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def test_shingle_key_counting_shuffles_text_once(spark):
    plan = final_plan(
        spark, lambda *read_args: shingle_sets(DOCUMENTS.read(*read_args), 5, 75)
    )
    assert [
        plan.count(node) for node in ("FileScan", "- Exchange ", "ReusedExchange")
    ] == [1, 3, 1]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.token_file_round_trip, 0),
        (queries.quality_scores, 0),
        (queries.packed_pieces, 1),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(spark, query, shuffles):
    plan = final_plan(spark, query)
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (1, shuffles)

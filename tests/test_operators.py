"""Tests that compare the skew-resistant operators with brute-force results."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cuadre.operators.as_of import AsOfTable
from cuadre.operators.components import with_connected_components
from cuadre.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from cuadre.operators.ranking import middle_values, with_running_totals
from cuadre.session import configured
from cuadre.sources.literals import literal_frame
from tests.support import LARGE_DATA_CONF, assert_rows_equal, rows


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as if large"])
def any_size(request, spark):
    with configured(spark, request.param):
        yield spark


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(any_size, how):
    keys = ["hot"] * 5000 + [None] * 3000 + ["cold", "unknown"]
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("unused", 5)]
    lookup = Lookup(
        literal_frame(any_size, lookup_rows, "key string, fact int"), ["key"]
    )
    matches = [
        (key, value)
        for key in keys
        for lookup_key, value in lookup_rows
        if lookup_key == key
    ]
    expected = {
        "inner": matches,
        "left": [*matches, ("unknown", None)],
        "left_semi": [(key,) for key in keys[:-1]],
        "left_anti": [("unknown",)],
    }
    assert_rows_equal(
        lookup.join(literal_frame(any_size, zip(keys), "key string"), how),
        expected[how],
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    for limit, is_small in {"200000": True, "100000": False}.items():
        with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert Lookup(lookup_df, ["id"]).is_small == is_small


def test_hot_key_spanning_many_partitions_is_balanced_across_tasks(spark):
    key = F.greatest(F.col("id") - 200_000, F.lit(0))
    skewed_df = spark.range(0, 400_000, 1, 200).withColumn("id", key)
    with configured(spark, LARGE_DATA_CONF):
        joined_df = Lookup(spark.range(200_000), ["id"]).join(skewed_df)
        rows_per_task = [
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(rows_per_task) == 400_000
    assert max(rows_per_task) < 1.5 * 400_000 / 8


def test_as_of_join(any_size):
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(900)]
    counts = {"long": 200, "border": 33, "short": 2}
    versions = [
        (key, day, rng.randrange(9))
        for key, n in counts.items()
        for day in rng.sample(days[9:], n)
    ]

    def get_version_as_of(key, day):
        candidates = (v[1:] for v in versions if day and v[0] == key and v[1] <= day)
        return max(candidates, default=(None, None))

    events = [(key, day) for key in (*counts, "none", None) for day in (*days, None)]
    expected = [(*event, *get_version_as_of(*event)) for event in events]
    versions_df = literal_frame(
        any_size, versions, "key string, valid_from date, value int"
    )
    events_df = literal_frame(any_size, events, "key string, day date")
    assert_rows_equal(AsOfTable(versions_df, "key").join(events_df, "day"), expected)


def test_running_totals(any_size):
    rng = random.Random(4)
    data = [
        (rng.choice([*["big"] * 3, None, str(n)]), n, rng.randint(-5, 8))
        for n in range(900)
    ]
    totals, expected = defaultdict(int), []
    for group, number, value in reversed(data):
        totals[group] += value
        expected.append((group, number, value, totals[group]))
    df = literal_frame(any_size, data, "group string, number int, value bigint")
    result_df = with_running_totals(
        df, ["group"], [F.desc("number")], {"value": F.col("value")}
    )
    assert_rows_equal(result_df, [(*row, totals[row[0]]) for row in expected])


def test_middle_values(any_size):
    rng = random.Random(5)
    groups = {
        n: sorted(rng.randrange(n) for _ in range(n)) for n in (1, 2, 3, 4, 999, 1000)
    }
    data = [(size, value) for size, values in groups.items() for value in values]
    result_df = middle_values(
        literal_frame(any_size, data, "size int, x int"), ["size"], F.col("x")
    )
    assert_rows_equal(
        result_df, [(n, n, xs[(n - 1) // 2], xs[n // 2]) for n, xs in groups.items()]
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = range(400)
    star = range(1000, 1300)
    isolated = [2000, 2001]
    edges = [*pairwise(chain), *((star[7], node) for node in star), (2000, 2000)]
    nodes_df = literal_frame(spark, zip([*chain, *star, *isolated]), "node bigint")
    labelled_df = with_connected_components(
        nodes_df, literal_frame(spark, edges, "node bigint, other bigint")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in rows(components_df)) == [
        list(chain),
        list(star),
        [2000],
        [2001],
    ]

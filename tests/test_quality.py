"""Boundary cases for the data quality checks. The misspellings are synthetic."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, pairwise
from os.path import commonprefix

from cuadre.quality import queries
from cuadre.quality.snapshots import changed_sales, revenue_movements
from cuadre.quality.spellings import cluster_product_names
from cuadre.quality.twins import find_near_duplicate_sales
from cuadre.session import configured
from cuadre.sources.inputs import SNAPSHOTS, read_clean_sales
from cuadre.sources.literals import literal_frame
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_data_folder,
    rows,
    make_sale,
    make_sales_df,
)


def clusters_by_brute_force(sales):
    def normalize_name(name):
        unaccented = (
            c
            for c in unicodedata.normalize("NFD", name)
            if not 0x300 <= ord(c) <= 0x36F
        )
        return " ".join("".join(unaccented).lower().split())

    def is_within_one_edit(a, b):
        prefix_length = len(commonprefix([a, b]))
        a, b = a[prefix_length:], b[prefix_length:]
        return a[1:] == b[1:] or a == b[1:] or a[1:] == b

    counts = Counter(row[2] for row in sales)
    totals = defaultdict(Decimal)
    for _, _, name, quantity, price in sales:
        totals[name] += quantity * price
    normalized = {name: normalize_name(name) for name in counts}
    clusters = {name: {name} for name in counts}
    for a, b in combinations(counts, 2):
        if b not in clusters[a] and is_within_one_edit(normalized[a], normalized[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            name,
            max(sorted(members), key=counts.get),
            len(members),
            sum(map(totals.get, members)),
        )
        for name, members in clusters.items()
    ]


def test_name_clusters_match_brute_force(spark):
    folder = get_data_folder("sf0.01")
    expected = clusters_by_brute_force(rows(read_clean_sales(spark, folder)))
    assert_rows_equal(queries.product_name_clusters(spark, folder), expected)


def test_detects_typos_at_every_position_and_length(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzÉñ\N{GRINNING FACE}"
    names = {"", " ", "x", "abc", "bac", "q" * 5000, "q" * 4999 + "z", "q" * 5002}
    for length in (4, 5, 8, 9, 10, 15, 16, 17, 25, 26):
        for position in range(length + 1):
            for num_deleted, inserted in [(0, "#"), (1, ""), (1, "#"), (2, "##")]:
                name = "".join(rng.choices(letters, k=length))
                names |= {
                    name,
                    name[:position] + inserted + name[position + num_deleted :],
                }
    sales = [
        make_sale(producto=name, cantidad=n)
        for name in sorted(names)
        for n in range(rng.randint(1, 2))
    ]
    with configured(spark, LARGE_DATA_CONF):
        assert_rows_equal(
            cluster_product_names(make_sales_df(spark, sales)),
            clusters_by_brute_force(sales),
        )


def test_finds_near_duplicates_across_bucket_boundaries_and_at_type_limits(spark):
    rng = random.Random(7)
    quantities = [
        -(2**63),
        1 - 2**63,
        -33,
        -32,
        -1,
        0,
        1,
        30,
        31,
        32,
        33,
        2**63 - 2,
        2**63 - 1,
    ]
    base_prices = [-(2**14), 0, 2**14, 10**18 - 200]
    points = {
        (rng.choice(quantities), rng.choice(base_prices) + 10 * rng.randint(-15, 15))
        for _ in range(700)
    }
    match_counts = Counter()
    for a, b in combinations(points, 2):
        if (a[1] == b[1] and abs(a[0] - b[0]) == 1) or (
            a[0] == b[0] and abs(a[1] - b[1]) <= 100
        ):
            match_counts.update([a, b])
    sales = {
        point: make_sale(cantidad=point[0], precio=Decimal(point[1]) / 10**4)
        for point in points
    }
    expected = [(*sales[point], count) for point, count in match_counts.items()]
    assert_rows_equal(
        find_near_duplicate_sales(make_sales_df(spark, list(sales.values()))), expected
    )


def test_snapshot_diff_handles_more_snapshots_than_bitmask_width(spark):
    rng = random.Random(8)
    for num_snapshots in (62, 63, 130):
        snapshots = {
            date(2025, 1, 1)
            + timedelta(2 * n): {make_sale(cantidad=q) for q in rng.sample(range(6), 3)}
            for n in range(num_snapshots)
        }
        expected = [
            (later, *sale, "added" if sale in snapshots[later] else "removed")
            for earlier, later in pairwise(snapshots)
            for sale in snapshots[earlier] ^ snapshots[later]
        ]
        snapshot_rows = [
            (day, *sale) for day, sales in snapshots.items() for sale in sales
        ]
        assert_rows_equal(
            changed_sales(literal_frame(spark, snapshot_rows, SNAPSHOTS.schema)),
            expected,
        )


def test_classifies_each_revenue_movement(spark):
    old = make_sale("2024-12-31")
    missing = make_sale(producto="lost")
    cancelled = make_sale(producto="cancelled")
    mistyped, corrected, late = (make_sale(cantidad=n) for n in (20, 2, 3))
    new = make_sale("2025-01-21", cantidad=5)
    snapshots = {
        20: [old, missing, cancelled, mistyped],
        21: [corrected, late],
        22: [corrected, late, missing, new],
    }
    snapshot_rows = [
        (date(2025, 1, day), *sale)
        for day, sales in snapshots.items()
        for sale in sales
    ]
    expected = [
        (21, "rolled_off", 0, 1, -10),
        (21, "withdrawn", 0, 2, -20),
        (21, "corrected", 1, 1, -180),
        (21, "late", 1, 0, 30),
        (22, "restored", 1, 0, 10),
        (22, "new", 1, 0, 50),
    ]
    assert_rows_equal(
        revenue_movements(literal_frame(spark, snapshot_rows, SNAPSHOTS.schema)),
        [(date(2025, 1, day), "Sur", *values) for day, *values in expected],
    )

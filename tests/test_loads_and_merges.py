"""Tests for stateful load and merge jobs: idempotency, crash recovery and written output."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cuadre.plans import (
    compaction,
    deliveries,
    loads,
    merges,
    quarantine,
    queries,
    refresh,
    tables,
)
from cuadre.quality.snapshots import split_by_snapshot_date
from cuadre.schema import SALES_COLUMNS, SALES_SCHEMA
from cuadre.session import configured
from cuadre.sources.inputs import CSV_RECORDS, FEED, PRODUCT_LIMITS, SNAPSHOTS
from cuadre.sources.literals import literal_frame
from cuadre.sources.store import Store, publishing
from cuadre.sql import equivalent_sql, with_definitions
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_rows_equal,
    killed_while_publishing,
    generate_sales,
    rows,
    make_sale,
    make_sales_df,
    task_metrics,
    write_parquet,
)

LOAD_DATES = [date(2025, 3, day) for day in (1, 2, 5)]


def test_in_place_cleaning_counts_duplicates_before_nulls(spark, location):
    raw = [
        make_sale(),
        make_sale(),
        make_sale(region=None),
        make_sale(region=None),
        make_sale(region=""),
    ]
    tables.replace_sales(make_sales_df(spark, raw), location)
    with killed_while_publishing():
        tables.clean_stored_sales(spark, location)
    assert tables.clean_stored_sales(spark, location) == tables.CleaningCounts(
        5, 2, 1, 2
    )
    assert tables.clean_stored_sales(spark, location) == tables.CleaningCounts(
        2, 0, 0, 2
    )


def test_cleaning_handles_newly_created_table(spark, location):
    tables.create_sales_table(spark, location)
    assert tables.clean_stored_sales(spark, location) == tables.CleaningCounts(
        0, 0, 0, 0
    )


def test_batches_are_appended_atomically(spark, location):
    def make_feed_df(*batch_sales):
        feed_rows = [
            (batch_id, datetime(2025, 3, 1), *sale) for batch_id, sale in batch_sales
        ]
        return literal_frame(spark, feed_rows, FEED.schema)

    initial_df = make_feed_df(
        (1, make_sale()),
        (1, make_sale()),
        (2, make_sale(cantidad=2)),
        (2, make_sale(precio=None)),
    )
    assert loads.append_batches(initial_df, location) == loads.Load(
        inserted=2, refused_batches=1
    )
    with killed_while_publishing():
        loads.append_batches(make_feed_df((3, make_sale(cantidad=3))), location)
    assert loads.append_batches(make_feed_df((4, make_sale())), location) == loads.Load(
        1, 0
    )

    assert rows(tables.read_sales(spark, location)) == [make_sale()] * 3
    assert rows(Store(spark, location).read(loads.REFUSED_BATCHES)) == [(2, 1)]


def test_incremental_load_is_idempotent_and_restartable(
    spark, location, awkward_folder
):
    feed_df = FEED.read(spark, awkward_folder)
    assert loads.load_new_sales(feed_df, location, date(2025, 10, 30)) > 0
    assert loads.load_new_sales(feed_df, location, date(2025, 10, 30)) == 0
    with killed_while_publishing():
        loads.load_new_sales(feed_df, location, date(2025, 11, 1))
    with killed_while_publishing(after=True):
        loads.load_new_sales(feed_df, location, date(2025, 11, 2))
    loads.load_new_sales(feed_df, location, date(2025, 12, 31))

    log_df = Store(spark, location).read(loads.LOAD_LOG)
    assert_matches_sql(log_df, equivalent_sql(queries.incremental_load), awkward_folder)
    all_sales_sql = with_definitions(
        f"SELECT {', '.join(SALES_COLUMNS)} FROM feed_sales"
    )
    assert_matches_sql(
        tables.read_sales(spark, location), all_sales_sql, awkward_folder
    )


@pytest.mark.parametrize(
    ("merge", "table", "query"),
    [
        (merges.upsert_summary, merges.SUMMARY, queries.summary_upsert),
        (
            merges.reload_changed_months,
            merges.MONTH_ACTIONS,
            queries.changed_months_reload,
        ),
        (merges.merge_history, merges.HISTORY, queries.sales_history),
    ],
)
def test_merges_are_idempotent_and_restartable(
    spark, location, awkward_folder, merge, table, query
):
    snapshots = split_by_snapshot_date(SNAPSHOTS.read(spark, awkward_folder))
    for i, (load_date, snapshot_df) in enumerate(snapshots):
        with killed_while_publishing(after=i != 2):
            merge(snapshot_df, load_date, location)
        merge(snapshot_df, load_date, location)
    for load_date, snapshot_df in snapshots:
        merge(snapshot_df, load_date, location)
    assert_matches_sql(
        Store(spark, location).read(table), equivalent_sql(query), awkward_folder
    )


def test_reload_rewrites_only_changed_partitions(spark, location):
    unchanged = make_sale("2025-01-01")
    deleted = make_sale("ayer")
    original = make_sale("2025-02-01", cantidad=2, precio="5")
    updated = make_sale("2025-02-01", cantidad=5, precio="2")
    merges.reload_changed_months(
        make_sales_df(spark, [unchanged, original, deleted]), LOAD_DATES[0], location
    )
    january_paths = Store(spark, location).paths(tables.SALES_BY_MONTH, ["2025-01"])
    merges.reload_changed_months(
        make_sales_df(spark, [unchanged, unchanged, updated]), LOAD_DATES[1], location
    )

    assert (
        Store(spark, location).paths(tables.SALES_BY_MONTH, ["2025-01"])
        == january_paths
    )
    assert_rows_equal(tables.read_sales(spark, location), [unchanged, updated])


def test_merges_sharing_a_location_track_load_dates_independently(spark, location):
    for merge in (merges.upsert_summary, merges.merge_history):
        merge(make_sales_df(spark, [make_sale()]), LOAD_DATES[0], location)
    assert rows(merges.sales_as_of(spark, location, LOAD_DATES[0])) == [make_sale()]


def test_history_supports_point_in_time_queries(spark, location):
    deleted = make_sale()
    reinserted = make_sale(cantidad=2)
    for load_date, sales in zip(
        LOAD_DATES, [[deleted, reinserted], [deleted], [reinserted]], strict=True
    ):
        merges.merge_history(make_sales_df(spark, sales), load_date, location)
    assert rows(merges.sales_as_of(spark, location, date(2025, 2, 28))) == []
    expected = {
        1: [deleted, reinserted],
        2: [deleted],
        4: [deleted],
        5: [reinserted],
        9: [reinserted],
    }
    for day, sales in expected.items():
        assert_rows_equal(
            merges.sales_as_of(spark, location, date(2025, 3, day)), sales
        )


def test_quarantine_preserves_raw_values(spark, location):
    # Synthetic malformed records.
    quantity_price_pairs = [("1", "10"), ("1.0", "1e1"), ("NA", "$3"), ("2.5", "1")]
    raw_rows = [("2025-01-15", "Sur", "P1", *pair) for pair in quantity_price_pairs]
    records_df = literal_frame(
        spark, [(n, *row) for n, row in enumerate(raw_rows)], CSV_RECORDS.schema
    )
    for _ in range(2):
        quarantine.load_with_quarantine(records_df, location, location)
    assert rows(tables.read_sales(spark, location)) == [make_sale()]
    expected = [
        (1, "duplicate", 0, "", *raw_rows[1]),
        (2, "missing", None, "cantidad,precio_unitario", *raw_rows[2]),
        (3, "bad_number", None, "cantidad", *raw_rows[3]),
    ]
    assert_rows_equal(
        Store(spark, location).read(quarantine.REJECTED_RECORDS), expected
    )


def test_invalid_sales_are_quarantined_once(spark, location):
    valid_from = date(2025, 1, 15)
    limits_df = literal_frame(
        spark, [("P1", valid_from, None, 5, None, None)] * 2, PRODUCT_LIMITS.schema
    )
    raw = [
        make_sale(cantidad=5),
        make_sale(cantidad=6),
        make_sale(cantidad=6),
        make_sale("2025-01-14", cantidad=6),
    ]
    validated_df = quarantine.validate_ranges(
        make_sales_df(spark, raw), limits_df, location
    )
    assert_rows_equal(
        validated_df.select("status"), [("valid",), ("invalid",), ("unchecked",)]
    )
    quarantined_df = Store(spark, location).read(quarantine.INVALID_SALES)
    assert rows(quarantined_df) == [(*make_sale(cantidad=6), valid_from, True, False)]


def test_quarantine_rereads_only_invalid_sales(spark, tmp_path, location):
    quantity_limit = ("P1", date(2025, 1, 1), None, 990, None, None)
    limits_df = literal_frame(spark, [quantity_limit], PRODUCT_LIMITS.schema)
    path = tmp_path / "sales.parquet"
    write_parquet(path, [make_sale(cantidad=n) for n in range(1, 1001)], SALES_SCHEMA)
    with task_metrics(spark) as tasks:
        validated_df = quarantine.validate_ranges(
            spark.read.parquet(str(path)), limits_df, location
        )
    assert sum(task.inputMetrics().recordsRead() for task in tasks) < 1020
    assert_rows_equal(
        validated_df.groupBy("status").count(), [("valid", 990), ("invalid", 10)]
    )


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ([], []),
        (
            [
                make_sale(producto=None),
                make_sale(fecha=None),
                make_sale(cantidad=6, precio=None),
            ],
            [],
        ),
        (
            [make_sale("", "", "")] * 2,
            [(*make_sale("", "", ""), None, False, False, "unchecked")],
        ),
        ([make_sale()] * 2, [(*make_sale(), date(2025, 1, 1), False, False, "valid")]),
        (
            [make_sale(cantidad=6)] * 2,
            [(*make_sale(cantidad=6), date(2025, 1, 1), True, False, "invalid")],
        ),
    ],
    ids=["empty", "incomplete", "unchecked", "valid", "invalid"],
)
def test_empty_or_single_status_load_overwrites_quarantine(
    spark, location, raw, expected
):
    quantity_limits = [
        ("P1", date(2025, 1, 1), 5),
        (None, date(2025, 1, 1), 0),
        ("P1", None, 0),
    ] * 2
    limit_rows = [
        (product, valid_from, None, max_qty, None, None)
        for product, valid_from, max_qty in quantity_limits
    ]
    limits_df = literal_frame(spark, limit_rows, PRODUCT_LIMITS.schema)
    quarantine.validate_ranges(
        make_sales_df(spark, [make_sale(cantidad=9)]), limits_df, location
    )
    assert (
        rows(quarantine.validate_ranges(make_sales_df(spark, raw), limits_df, location))
        == expected
    )
    quarantined_df = Store(spark, location).read(quarantine.INVALID_SALES)
    assert rows(quarantined_df) == [
        row[:-1] for row in expected if row[-1] == "invalid"
    ]


def make_delivered_sale(day, quantity):
    return (1, datetime(2025, 1, day), *make_sale(cantidad=quantity))


@pytest.mark.parametrize("stored_as", ["a new file", "a rewritten file", "no file"])
def test_late_arriving_rows_are_loaded_and_logged_under_their_delivery_date(
    spark, tmp_path, location, stored_as
):
    feed_rows = []

    def run_load(cutoff_day, *new_rows):
        feed_rows.extend(new_rows)
        name, file_rows = (
            (cutoff_day, new_rows) if stored_as == "a new file" else (0, feed_rows)
        )
        write_parquet(
            tmp_path / f"{FEED.name}.parquet" / f"{name}.parquet",
            file_rows,
            FEED.schema,
        )
        feed_df = FEED.read(spark, str(tmp_path))
        if stored_as == "no file":
            feed_df = literal_frame(spark, feed_rows, FEED.schema)
        return loads.load_new_sales(feed_df, location, date(2025, 1, cutoff_day))

    assert (
        run_load(
            15,
            make_delivered_sale(15, 1),
            make_delivered_sale(15, 2),
            make_delivered_sale(16, 3),
        )
        == 2
    )
    assert (
        run_load(
            16,
            make_delivered_sale(15, 4),
            make_delivered_sale(14, 1),
            make_delivered_sale(14, None),
        )
        == 2
    )
    assert run_load(17, make_delivered_sale(13, 1), make_delivered_sale(14, 1)) == 0

    assert_rows_equal(
        tables.read_sales(spark, location),
        [make_sale(cantidad=n) for n in (1, 2, 3, 4)],
    )
    counts_by_day = {
        13: (1, 0, 1, 0, 1),
        14: (3, 1, 0, 2, 1),
        15: (3, 0, 2, 1, 3),
        16: (1, 0, 1, 0, 4),
    }
    expected = [(date(2025, 1, day), *counts) for day, counts in counts_by_day.items()]
    assert_rows_equal(Store(spark, location).read(loads.LOAD_LOG), expected)


def test_different_jobs_run_sequentially_on_same_table(spark, location):
    def run_load(day):
        feed_df = literal_frame(
            spark, [make_delivered_sale(n, n) for n in range(1, day + 1)], FEED.schema
        )
        return loads.load_new_sales(feed_df, location, date(2025, 1, day))

    refresh.refresh(make_sales_df(spark, [make_sale(cantidad=1)]), location, location)
    assert run_load(2) == 1
    loads.append_batches(
        literal_frame(spark, [make_delivered_sale(2, 2)], FEED.schema), location
    )
    assert tables.clean_stored_sales(spark, location) == tables.CleaningCounts(
        3, 1, 0, 2
    )
    assert Store(spark, location).partitions(tables.SALES) == ["2025-01"]
    assert run_load(3) == 1
    assert rows(compaction.compact_sales(spark, location))[0][:3] == ("2025-01", 2, 1)
    assert run_load(4) == 1
    assert_rows_equal(
        tables.read_sales(spark, location),
        [make_sale(cantidad=n) for n in (1, 2, 3, 4)],
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, location
):
    january_sales = [make_sale(cantidad=n) for n in range(6000)]
    for offset in range(6):
        with publishing(spark, location) as transaction:
            undated_sales = [make_sale("ayer")] * (offset == 0)
            transaction.append(
                tables.SALES_BY_MONTH,
                make_sales_df(spark, january_sales[offset::6] + undated_sales),
            )
    with killed_while_publishing():
        compaction.compact_sales(spark, location, 50_000)
    partition_stats = rows(compaction.compact_sales(spark, location, 50_000))
    assert [row[:3] for row in partition_stats] == [
        ("2025-01", 6, 2),
        ("undated", 1, 1),
    ]

    store = Store(spark, location)
    assert store.paths(tables.SALES, ["undated"]) == transaction.paths(
        tables.SALES, ["undated"]
    )
    assert_rows_equal(store.read(tables.SALES), [*january_sales, make_sale("ayer")])
    compaction.compact_sales(spark, location, 50_000)
    assert Store(spark, location).version == store.version


def test_large_partition_is_compacted_into_sorted_files_with_bounded_memory(
    spark, location
):
    undated_df = make_sales_df(
        spark,
        [
            make_sale("ayer"),
            make_sale(None, precio=None),
            make_sale("año"),
            make_sale(""),
        ],
    )
    for _ in range(2):
        with publishing(spark, location) as transaction:
            sales_df = generate_sales(spark, 100_000, products=50, days=5).union(
                undated_df
            )
            transaction.append(tables.SALES_BY_MONTH, sales_df)
    with configured(spark, {"spark.cuadre.maxSortBytes": "200000"}), task_metrics(
        spark
    ) as tasks:
        compaction.compact_sales(spark, location)
    assert max(task.peakExecutionMemory() for task in tasks) < 12 * 2**20

    store = Store(spark, location)
    for folder in store.paths(tables.SALES):
        (file,) = Path(folder.removeprefix("file:")).glob("*.parquet")
        days = pq.read_table(file)["fecha"].to_pylist()
        assert days == sorted(days, key=lambda day: (day is not None, day))
    before_df, after_df = (
        snapshot.read_stored(tables.SALES_BY_MONTH) for snapshot in (transaction, store)
    )
    assert after_df.count() == 200_008 and before_df.exceptAll(after_df).isEmpty()


def test_corrected_input_replaces_earlier_input_for_same_load_date(spark, location):
    existing, incorrect, corrected = (make_sale(cantidad=n) for n in (1, 200, 2))
    inputs = [
        (LOAD_DATES[0], [existing]),
        (LOAD_DATES[1], [incorrect]),
        (LOAD_DATES[1], [existing, corrected]),
    ]
    for load_date, sales in inputs:
        for merge in (
            merges.upsert_summary,
            merges.reload_changed_months,
            merges.merge_history,
        ):
            merge(make_sales_df(spark, sales), load_date, location)
    store = Store(spark, location)
    assert_rows_equal(store.read(tables.SALES), [existing, corrected])
    assert_rows_equal(
        store.read(merges.SUMMARY), [("Sur", 2025, 1, 30, *LOAD_DATES[:2])]
    )
    expected_history = [
        (*existing, LOAD_DATES[0], None),
        (*corrected, LOAD_DATES[1], None),
    ]
    assert_rows_equal(store.read(merges.HISTORY), expected_history)


def test_ledger_records_each_delivery_exactly_once(spark, tmp_path, location, caplog):
    landing_dir = tmp_path / "drop"
    ledger_path = str(tmp_path / "ledger")
    with pytest.raises(FileNotFoundError):
        deliveries.load_folder(spark, str(landing_dir), location, ledger_path)
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(f"{HEADER}\nayer,Sur,P1,1,10\nx\nx\n")
    with killed_while_publishing(after=True):
        deliveries.load_folder(spark, str(landing_dir), location, ledger_path)
    (landing_dir / "a.csv").write_text(
        f"{HEADER}\nayer,Sur,P1,1,10\nayer,Sur,P1,2,10\n"
    )
    (landing_dir / "b.csv").write_text("fecha,region,producto")
    for _ in range(2):
        deliveries.load_folder(spark, str(landing_dir), location, ledger_path)

    ledger_df = Store(spark, ledger_path).read(deliveries.LEDGER)
    expected = [
        ("a.csv", "loaded", None, 3, 2, 1, 0, 10),
        ("a.csv", "loaded", None, 2, 0, 1, 1, 20),
        ("b.csv", "missing_column", "lacks cantidad,precio_unitario", 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(ledger_df.drop("file_id", "received_at"), expected)
    lineage_df = (
        Store(spark, location)
        .read_stored(tables.SALES_BY_MONTH)
        .join(ledger_df, "file_id")
    )
    assert_rows_equal(lineage_df.select("cantidad", "new_total"), [(1, 10), (2, 20)])
    error_types = [
        r.getMessage().split(":")[0]
        for r in caplog.records
        if r.name == deliveries.__name__
    ]
    assert error_types == ["MissingInputError", "OSError", "missing_column"]


def test_restarted_quarantine_replay_recovers_each_sale_exactly_once(
    spark, tmp_path, location
):
    # Synthetic malformed records.
    quantity_price_pairs = [
        ("1", "10"),
        ("1 pza", "$10"),
        ("2", "$10,0"),
        ("2 u", "10"),
        ("tres", "1,200"),
    ]
    raw_rows = [
        (n, "2025-01-15", "Sur", "P1", *pair)
        for n, pair in enumerate(quantity_price_pairs)
    ]
    records_df = literal_frame(spark, raw_rows, CSV_RECORDS.schema)
    quarantine_path = str(tmp_path / "quarantine")
    quarantine.load_with_quarantine(records_df, location, quarantine_path)
    with killed_while_publishing(after=True):
        quarantine.replay_quarantine(spark, location, quarantine_path)
    for _ in range(2):
        quarantine.replay_quarantine(spark, location, quarantine_path)

    assert_rows_equal(
        tables.read_sales(spark, location), [make_sale(), make_sale(cantidad=2)]
    )
    outcomes_df = (
        Store(spark, location)
        .read(quarantine.REPLAYED_RECORDS)
        .select("row_no", "outcome")
    )
    assert_rows_equal(
        outcomes_df,
        [*enumerate(["duplicate", "recovered", "duplicate", "unrepaired"], 1)],
    )
    assert rows(
        Store(spark, quarantine_path).read(quarantine.REJECTED_RECORDS).select("row_no")
    ) == [(4,)]

"""Streaming tests with out-of-order micro-batches and crashes before and after publishing."""

import os
import shutil
import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cuadre.errors import LocationInUseError
from cuadre.operators.cleaning import clean
from cuadre.operators.lookup import BROADCAST_LIMIT_SETTING
from cuadre.operators.novelty import find_candidate_matches, find_new_rows
from cuadre.plans.tables import SALES, SALES_BY_MONTH, CleaningCounts
from cuadre.schema import SALES_COLUMNS
from cuadre.session import configured
from cuadre.sources.drop_folder import REFUSED_FILES
from cuadre.sources.inputs import DELIVERED_FILES, FEED, PRODUCT_LIMITS
from cuadre.sources.store import Store, publishing
from cuadre.streaming import daily_close, ingest, monitors, queries, runner
from tests.support import (
    HEADER,
    assert_rows_equal,
    get_data_folder,
    rows,
    make_sale,
    make_sales_df,
    write_parquet,
)

STREAMING_QUERIES = [name for name in vars(queries) if name.startswith("stream_")]


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def deliver(spark, tmp_path, location):
    """Add a file of (received_at, sale) records to the feed, run a job and return its store.

    Each file's modification time is a month earlier than the previous file's, as can happen
    when a file is moved into the folder.
    """

    def write_batch_and_run(job, *events):
        folder = tmp_path / f"{FEED.name}.parquet"
        feed_rows = [
            (1, datetime.fromisoformat(received_at), *sale)
            for received_at, sale in events
        ]
        file_index = len(list(folder.glob("*")))
        write_parquet(folder / f"{file_index}.parquet", feed_rows, FEED.schema)
        backdate(folder / f"{file_index}.parquet", days=30 * file_index)
        job(FEED.stream(spark, str(tmp_path)), location).awaitTermination()
        return Store(spark, location)

    return write_batch_and_run


def test_dropped_rows_are_counted_across_batches(spark, deliver, location):
    deliver(
        ingest.ingest_sales,
        ("2025-01-15", make_sale()),
        ("2025-01-15", make_sale(region=None)),
    )
    deliver(
        ingest.ingest_sales,
        ("2025-09-01", make_sale()),
        ("2025-09-01", make_sale(cantidad=2)),
    )
    assert ingest.ingest_counts(spark, location) == CleaningCounts(4, 1, 1, 2)


def test_two_jobs_cannot_share_a_checkpoint(deliver):
    deliver(ingest.track_top_sales, ("2025-01-15", make_sale()))
    with pytest.raises(LocationInUseError):
        deliver(ingest.ingest_sales, ("2025-01-16", make_sale()))


def test_out_of_order_duplicate_before_cutoff_retracts_adjustment(deliver):
    job = daily_close.track_daily_close
    cutoff = "2025-01-16 08:00:00"
    other_sale = make_sale(cantidad=2)
    store = deliver(job, (cutoff, make_sale()), (cutoff, other_sale))
    assert_rows_equal(store.read(daily_close.ADJUSTMENTS), [make_sale(), other_sale])

    store = deliver(job, ("2025-01-16 07:59:59", make_sale()), (cutoff, other_sale))
    assert rows(store.read(daily_close.ADJUSTMENTS)) == [other_sale]
    assert rows(store.read(daily_close.DAILY_FIGURES)) == [
        ("Sur", date(2025, 1, 15), 1, 10, 1, 20)
    ]


def test_late_row_retracts_inactivity_gap(deliver):
    store = deliver(
        monitors.track_silences,
        ("2025-01-01", make_sale()),
        ("2025-01-03", make_sale()),
    )
    two_day_gap = ("Sur", datetime(2025, 1, 1), datetime(2025, 1, 3))
    assert rows(store.read(monitors.SILENCES)) == [two_day_gap]

    null_region_event = ("2025-01-05", make_sale(region=None))
    store = deliver(
        monitors.track_silences, ("2025-01-02", make_sale()), null_region_event
    )
    assert rows(store.read(monitors.SILENCES)) == [("Sur", datetime(2025, 1, 3), None)]


def test_lookup_prunes_partitions_to_batch_months(spark, location):
    with publishing(spark, location) as draft:
        draft.append(
            SALES_BY_MONTH,
            make_sales_df(spark, [make_sale("2025-01-15"), make_sale("2025-02-15")]),
        )
        files = find_candidate_matches(
            draft, SALES_BY_MONTH, make_sales_df(spark, [make_sale()])
        ).inputFiles()
    assert files and all("=2025-01/" in name for name in files)


def test_low_volume_months_use_broadcast_join_and_high_volume_months_shuffle(
    spark, location
):
    late_sales = [make_sale("2024-06-01", cantidad=n) for n in range(4)]
    current_sales = [make_sale(cantidad=n) for n in range(400)]
    with publishing(spark, location) as draft, configured(
        spark, {BROADCAST_LIMIT_SETTING: "500"}
    ):
        draft.append(
            SALES_BY_MONTH, make_sales_df(spark, late_sales[1:] + current_sales[100:])
        )
        batch_df = make_sales_df(spark, late_sales[:3] + current_sales[:300])
        matches_df = find_candidate_matches(draft, SALES_BY_MONTH, batch_df)
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert_rows_equal(
        matches_df.select(*SALES_COLUMNS), late_sales[1:3] + current_sales[100:300]
    )


def test_folder_watcher_ingests_files_added_while_running(spark, tmp_path, location):
    folder = tmp_path / "drop"
    folder.mkdir()
    stream = ingest.watch_folder(spark, str(folder), location, "100 milliseconds")
    try:
        files = {"bad.csv": "fecha\n", "good.csv": f"{HEADER}\nayer,Sur,P1,2,3\n"}
        for name, text in files.items():
            version, deadline = Store(spark, location).version, time.monotonic() + 120
            (tmp_path / name).write_text(text)
            (folder / name).hardlink_to(tmp_path / name)
            while (
                Store(spark, location).version == version
                and time.monotonic() < deadline
            ):
                stream.awaitTermination(1)
    finally:
        stream.stop()
    store = Store(spark, location)
    assert rows(store.read(REFUSED_FILES).drop("file_id")) == [
        ("bad.csv", "missing_column")
    ]
    assert rows(store.read(ingest.PRODUCT_SUMMARY)) == [("P1", 1, 2, 6)]


def test_files_are_not_silently_skipped_by_name_age_or_size(spark, tmp_path, location):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "ventas.csv").write_text(f"{HEADER}\nayer,Sur,first,1,1")
    ingest.watch_folder(spark, str(folder), location).awaitTermination()

    for name, product in {
        "ventas.csv": "again",
        "old.csv": "old",
        "_sur.csv": "hidden",
    }.items():
        (folder / name).write_text(f"{HEADER}\nayer,Sur,{product},1,1")
    backdate(folder / "old.csv", days=30)
    (folder / "empty.csv").touch()
    for _ in range(2):
        ingest.watch_folder(spark, str(folder), location).awaitTermination()

    store = Store(spark, location)
    assert_rows_equal(
        store.read(SALES).select("producto"), [("first",), ("again",), ("old",)]
    )
    rejected_df = store.read(REFUSED_FILES).drop("file_id")
    assert_rows_equal(
        rejected_df, [("_sur.csv", "hidden_name"), ("empty.csv", "empty")]
    )
    assert ingest.ingest_counts(spark, location) == CleaningCounts(3, 0, 0, 3)


def test_running_stream_purges_only_its_own_files(spark, awkward_folder, location):
    with publishing(spark, location) as earlier_run:
        earlier_run.replace(
            ingest.TOP_SALES, spark.createDataFrame([], ingest.TOP_SALES.schema)
        )
    with configured(spark, {runner.KEPT_VERSIONS_SETTING: "0"}):
        feed_df = FEED.stream(spark, awkward_folder, bytes_per_trigger=1)
        ingest.track_top_sales(feed_df, location).awaitTermination()
    store = Store(spark, location)
    remaining_paths = [path for path in store.superseded() if "_versions" not in path]
    assert remaining_paths == earlier_run.paths(ingest.TOP_SALES)
    assert len(store.superseded()) == 3 and store.version == 5
    assert store.read(ingest.TOP_SALES).count() > 0


def test_daily_batch_lookup_reads_small_fraction_of_stored_table(spark, location):
    feed_df = FEED.read(spark, get_data_folder("sf0.1"))
    received_date = F.col("received_at").cast("date")
    history_df = clean(feed_df.where(received_date < "2025-12-15"))
    batch_rows = rows(clean(feed_df.where(received_date == "2025-12-15")))
    # Add synthetic sales on the same dates so Parquet dictionary pages don't dominate file size.
    padded_df = spark.range(40).crossJoin(F.broadcast(history_df))
    padded_df = padded_df.withColumn(
        "cantidad", F.col("cantidad") + F.col("id") * 10**6
    )
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )

    def measure_bytes_read(action):
        bytes_before = statistics.getLong("bytesRead")
        return action(), statistics.getLong("bytesRead") - bytes_before

    # Ensure every read is counted, and keep read-ahead smaller than these files' column chunks.
    io_conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "512",
    }
    with publishing(spark, location) as draft, configured(spark, io_conf):
        stored_df = draft.append(SALES_BY_MONTH, padded_df)
        batch_df = make_sales_df(spark, batch_rows)
        new_sales, lookup_bytes = measure_bytes_read(
            lambda: rows(find_new_rows(draft, SALES_BY_MONTH, batch_df))
        )
        _, full_scan_bytes = measure_bytes_read(
            stored_df.write.format("noop").mode("append").save
        )
    assert set(new_sales) == set(batch_rows) - set(rows(history_df))
    assert lookup_bytes < 0.3 * full_scan_bytes

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cuadre.errors import (
    ConcurrentWriteError,
    MissingColumnError,
    MissingInputError,
    NoSharedFolderError,
)
from cuadre.plans.tables import SALES, SALES_BY_MONTH, read_sales, replace_sales
from cuadre.sources.formats import FORMATS
from cuadre.sources.literals import literal_frame
from cuadre.sources.scratch import materialize, releasing_scratch, scratch_location
from cuadre.sources.store import Store, Table, publishing, publishing_together
from tests.support import assert_rows_equal, rows, make_sale, make_sales_df

OLD = make_sale(producto="old")
NEW = make_sale("2025-02-15", producto="new")


@pytest.fixture
def stocked(spark, location):
    replace_sales(make_sales_df(spark, [OLD]), location)
    return location


def test_reading_missing_table_fails(spark, location):
    with pytest.raises(MissingInputError):
        read_sales(spark, location)


def test_draft_changes_are_isolated_until_commit(spark, stocked):
    snapshot_df = read_sales(spark, stocked)
    with publishing(spark, stocked) as draft:
        draft.append(SALES, make_sales_df(spark, [NEW]))
        assert_rows_equal(draft.read(SALES), [OLD, NEW])
        assert rows(read_sales(spark, stocked)) == [OLD]
    assert_rows_equal(read_sales(spark, stocked), [OLD, NEW])
    assert rows(snapshot_df) == [OLD]


def test_task_failure_leaves_no_orphaned_files(spark, stocked):
    paths_before = sorted(Path(stocked).rglob("*"))
    error_expr = F.raise_error("disk full").cast("string")
    failing_df = read_sales(spark, stocked).withColumn("region", error_expr)
    with pytest.raises(Exception, match="disk full"), publishing(
        spark, stocked
    ) as draft:
        draft.replace(SALES, make_sales_df(spark, [NEW]))
        draft.append(SALES, failing_df)
    assert sorted(Path(stocked).rglob("*")) == paths_before


def test_write_with_missing_schema_column_is_rejected(spark, stocked):
    with pytest.raises(MissingColumnError, match="cantidad"):
        replace_sales(make_sales_df(spark, [NEW]).drop("cantidad"), stocked)


def test_concurrent_writer_that_commits_second_fails(spark, stocked):
    with pytest.raises(ConcurrentWriteError), publishing(spark, stocked) as stale_draft:
        stale_draft.replace(SALES, make_sales_df(spark, []))
        replace_sales(make_sales_df(spark, [NEW]), stocked)
    assert rows(read_sales(spark, stocked)) == [NEW]


def test_first_location_is_rolled_back_if_second_fails(spark, stocked, tmp_path):
    other_location = str(tmp_path / "other")
    with pytest.raises(ConcurrentWriteError), publishing_together(
        spark, stocked, other_location
    ) as drafts:
        for draft in drafts:
            draft.replace(SALES, make_sales_df(spark, [NEW]))
        replace_sales(make_sales_df(spark, []), other_location)
    assert rows(read_sales(spark, stocked)) == [OLD]


def test_partitions_are_read_and_overwritten_independently(spark, location):
    undated = make_sale("ayer")
    newer = make_sale("2025-02-16")
    with publishing(spark, location) as draft:
        draft.replace(SALES_BY_MONTH, make_sales_df(spark, [OLD, NEW, undated]))
    february_paths = draft.paths(SALES_BY_MONTH, ["2025-02"])
    with publishing(spark, location) as draft:
        draft.replace(SALES_BY_MONTH, make_sales_df(spark, [newer]), ["2025-02"])

    store = Store(spark, location)
    assert store.partitions(SALES_BY_MONTH) == ["2025-01", "2025-02", "undated"]
    assert rows(store.read(SALES_BY_MONTH, ["undated"])) == [undated]
    assert_rows_equal(store.read(SALES), [OLD, newer, undated])
    assert store.superseded() == [
        f"{store.location}/_versions/0000000001.json",
        *february_paths,
    ]


def test_superseded_folders_are_listed_but_not_deleted(spark, stocked):
    (original_path,) = Store(spark, stocked).paths(SALES)
    replace_sales(make_sales_df(spark, [NEW]), stocked)
    assert Store(spark, stocked).superseded()[1:] == [original_path]
    assert rows(spark.read.parquet(original_path)) == [OLD]


@pytest.mark.parametrize("file_format", FORMATS)
def test_values_round_trip_in_every_format(spark, location, file_format):
    texts = [
        "",
        " ",
        None,
        "NA",
        "null",
        ' a,"b" ',
        "x\\",
        "a\r\nb",
        "\r",
        "#",
        "ñ\xa0",
        "\t",
    ]
    numbers = [Decimal("9" * 36 + ".99"), Decimal("0.00"), Decimal("-0.01"), None]
    input_rows = [(1, text, number) for text in texts for number in numbers]
    table = Table("values", "`año` int, text string, number decimal(38,2)", file_format)
    with publishing(spark, location) as draft:
        draft.replace(table, literal_frame(spark, input_rows, table.schema))
    assert_rows_equal(Store(spark, location).read(table), input_rows)


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    files = materialize(make_sales_df(spark, [OLD])).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_scratch_context_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(make_sales_df(spark, [OLD]))
    paths_before = set(checkpoint_dir.iterdir())
    with releasing_scratch():
        assert rows(materialize(existing_df)) == [OLD]
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert rows(existing_df) == [OLD]


def test_scratch_location_requires_shared_folder_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError):
        scratch_location(SimpleNamespace(sparkContext=context, conf={}), "rows")

"""Purging removes only the files that the same process has superseded."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from cuadre.plans.exports import latest_report_path, read_report
from cuadre.plans.purge import Refresher
from cuadre.plans.refresh import refresh
from cuadre.plans.tables import SALES, read_sales
from cuadre.sources.filesystem import OwnPath
from cuadre.sources.store import Store, publishing
from tests.support import (
    assert_rows_equal,
    killed_while_publishing,
    rows,
    make_sale,
    make_sales_df,
)


def make_single_sale_df(spark, quantity):
    return make_sales_df(spark, [make_sale(cantidad=quantity)])


def assert_current_version(spark, table, report, quantity):
    assert_rows_equal(read_sales(spark, table), [make_sale(cantidad=quantity)])
    assert_rows_equal(
        read_report(spark, report), [("Sur", 2025, 1, Decimal(10 * quantity))]
    )
    latest_df = spark.read.csv(latest_report_path(report), header=True)
    assert rows(latest_df) == [("Sur", "2025", "1", f"{10 * quantity}.00")]


def list_file_names(location):
    return sorted(path.name for path in Path(location).rglob("[!._]*.*"))


@pytest.mark.parametrize("suffix", ["", " too"], ids=["one location", "two locations"])
def test_purge_removes_all_superseded_paths_and_is_idempotent(spark, location, suffix):
    report = location + suffix
    refresher = Refresher(spark, location, report, keep=0)
    assert refresher.purge() == []
    for quantity in (1, 2, 3):
        refresher.refresh(make_single_sale_df(spark, quantity))
    superseded = {
        *Store(spark, location).superseded(),
        *Store(spark, report).superseded(),
    }
    assert refresher.purge() == sorted(superseded) != []
    assert (
        Store(spark, location).superseded() == Store(spark, report).superseded() == []
    )
    assert refresher.purge() == []
    assert_current_version(spark, location, report, 3)


def test_retained_version_stays_readable(spark, location):
    refresher = Refresher(spark, location, location, keep=1)
    version_dfs = []
    for quantity in (1, 2, 3):
        refresher.refresh(make_single_sale_df(spark, quantity))
        refresher.purge()
        version_dfs.append(read_sales(spark, location))
    assert_rows_equal(version_dfs[1], [make_sale(cantidad=2)])
    assert len(list(Path(location).glob("ventas-*"))) == 2
    with pytest.raises(ValueError, match="negative"):
        Refresher(spark, location, location, keep=-1)


def test_purge_preserves_files_from_other_runs_and_users(spark, location):
    refresh(make_single_sale_df(spark, 1), location, location)
    Path(location, "notes.txt").write_text("mine")
    external_files = [*list_file_names(location), "chart.txt"]
    refresher = Refresher(spark, location, location, keep=0)
    refresher.refresh(make_single_sale_df(spark, 2))
    Path(latest_report_path(location), "chart.txt").write_text("mine too")
    refresher.refresh(make_single_sale_df(spark, 3))
    assert refresher.purge()
    assert [
        name for name in list_file_names(location) if name in external_files
    ] == sorted(external_files)


def test_purge_preserves_rows_still_referenced_by_another_job(spark, location):
    refresher = Refresher(spark, location, location, keep=0)
    refresher.refresh(make_single_sale_df(spark, 1))
    with publishing(spark, location) as draft:
        draft.append(SALES, make_single_sale_df(spark, 2))
    refresher.purge()
    assert_rows_equal(
        read_sales(spark, location), [make_sale(cantidad=1), make_sale(cantidad=2)]
    )


def test_failed_refresh_and_interrupted_purge_preserve_last_good_state(spark, location):
    refresher = Refresher(spark, location, location, keep=0)
    refresher.refresh(make_single_sale_df(spark, 1))
    with killed_while_publishing():
        refresher.refresh(make_single_sale_df(spark, 2))
    orphaned_paths = Store(spark, location).superseded()
    with patch.object(OwnPath, "remove", side_effect=OSError), pytest.raises(OSError):
        refresher.purge()
    assert_current_version(spark, location, location, 1)
    assert refresher.purge() == orphaned_paths != []
    assert_current_version(spark, location, location, 1)

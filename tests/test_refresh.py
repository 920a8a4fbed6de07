"""Tests for the main refresh job, using synthetic input and hand-calculated results."""

from dataclasses import astuple
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cuadre.errors import (
    MalformedFileError,
    MissingColumnError,
    MissingInputError,
    NullValueError,
    TruncatedInputError,
)
from cuadre.plans import refresh as job
from cuadre.plans.exports import (
    control_totals,
    export_table,
    latest_report_path,
    publish_reports,
    read_report,
)
from cuadre.plans.tables import read_sales
from cuadre.session import configured
from cuadre.sources.drop_folder import REFUSED_FILES
from cuadre.sources.store import Store
from tests.support import (
    LARGE_DATA_CONF,
    HEADER,
    assert_rows_equal,
    rows,
    make_sale,
    make_sales_df,
)

DIRTY_CSV = f"""{HEADER}
2024-12-31,Norte,P1,2,10.50
2024-12-31,Norte,P1,2,10.5
2024-12-31,Norte,P1,3,10.50
2025-01-01,Norte,P2,1,99.99
2025-01-15,Sur,P1,4,0.25
2025-01-15,Sur,P1,4,0.25
2025-01-15,Sur,P1,4,0.25
2025-01-20,Sur,P2,-1,0.50
2025-02-01,,P1,1,5.00
2025-02-01,,P1,1,5.00
2025-02-02,NA,P1,1,5.00
2025-02-03,Sur,P1,,5.00
15/01/2025,Sur,P2,2,3.00
2025-02-10 08:30:00,sur,P2,1,7.00
"""
EXPECTED_REPORT = [
    ("Norte", 2024, 12, Decimal("52.50")),
    ("Norte", 2025, 1, Decimal("99.99")),
    ("Sur", None, None, Decimal("6.00")),
    ("Sur", 2025, 1, Decimal("0.50")),
    ("sur", 2025, 2, Decimal("7.00")),
]


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def report(tmp_path):
    return str(tmp_path / "report")


@pytest.fixture
def run(spark, tmp_path, table, report):
    def run_refresh(text, encoding="utf-8", **options):
        path = tmp_path / ("absent.csv" if text is None else "input.csv")
        if text is not None:
            path.write_text(text, encoding)
        return job.refresh_from_csv(spark, str(path), table, report, **options)

    return run_refresh


def test_refresh_is_idempotent(spark, run, table, report):
    for _ in range(2):
        result = run(DIRTY_CSV)
        assert astuple(result)[:5] == (14, 4, 3, 7, 5)
        assert result.seconds > 0
        assert read_sales(spark, table).count() == 7
        assert_rows_equal(read_report(spark, report), EXPECTED_REPORT)


def test_exported_files_have_headers_and_sorted_rows(spark, run, report):
    with configured(spark, LARGE_DATA_CONF):
        assert run(DIRTY_CSV).summary_rows == 5
    (folder,) = Store(spark, report).paths(export_table())
    files = sorted(Path(folder.removeprefix("file:")).glob("*.csv"))
    parts = [path.read_text(encoding="utf-8").splitlines() for path in files]
    assert {lines[0] for lines in parts} == {"region,año,mes,total_ventas"}
    assert [line for lines in parts for line in lines[1:]] == [
        "Norte,2024,12,52.50",
        "Norte,2025,1,99.99",
        "Sur,,,6.00",
        "Sur,2025,1,0.50",
        "sur,2025,2,7.00",
    ]


@pytest.mark.parametrize(
    ("text", "counts"),
    [(HEADER, (0, 0, 0, 0, 0)), (f"{HEADER}\nx\nx\n", (2, 1, 1, 0, 0))],
)
def test_input_without_sales_empties_table_and_report(
    spark, run, table, report, text, counts
):
    run(DIRTY_CSV)
    assert astuple(run(text))[:5] == counts
    assert rows(read_sales(spark, table)) == rows(read_report(spark, report)) == []


def test_rejected_inputs_preserve_last_good_state(spark, run, table, report):
    run(DIRTY_CSV)
    with pytest.raises(MissingInputError):
        run(None)
    with pytest.raises(MissingColumnError):
        run("fecha,region\n")
    with pytest.raises(MalformedFileError, match="UTF-8"):
        run(
            f"{HEADER}\n2025-01-01,Sur,Papá,1,10\n2025-01-01,Sur,Papé,1,10\n", "latin-1"
        )
    with pytest.raises(NullValueError, match=r"4 rows .* region \(3\), cantidad \(1\)"):
        run(DIRTY_CSV + "2026-01-01,Sur,P1,1,1\n", on_null="fail")
    assert read_sales(spark, table).count() == 7
    assert_rows_equal(read_report(spark, report), EXPECTED_REPORT)


def test_latest_report_path_contains_only_last_successful_report(spark, run, report):
    for quantity in (1, 2, 3):
        run(f"{HEADER}\n2025-01-01,Sur,P1,{quantity},10\n")
    with pytest.raises(MissingColumnError):
        run("fecha")
    latest_df = spark.read.csv(latest_report_path(report), header=True)
    assert rows(latest_df) == [("Sur", "2025", "1", "30.00")]


def test_elapsed_time_includes_opening_the_input(run, monkeypatch):
    opened_at, open_input = [], job.reading_sales_csv

    def record_time_and_open(*args):
        opened_at.append(datetime.now(UTC))
        return open_input(*args)

    monkeypatch.setattr(job, "reading_sales_csv", record_time_and_open)
    assert run(DIRTY_CSV).started_at <= opened_at[0]


def test_max_loss_percent_rejects_truncated_input(spark, run, table, report):
    run(DIRTY_CSV, max_loss_percent=40)
    with pytest.raises(TruncatedInputError, match=r"in Norte \(3 of 3\)$"):
        run(DIRTY_CSV.replace("Norte", "Este"), max_loss_percent=40)
    with pytest.raises(TruncatedInputError, match="Sur"):
        run(HEADER, max_loss_percent=40)
    assert_rows_equal(read_report(spark, report), EXPECTED_REPORT)
    assert run(DIRTY_CSV.replace("99.99", "NA"), max_loss_percent=40).clean == 6


def test_failed_export_preserves_previous_table_and_report(
    spark, run, table, report, monkeypatch
):
    def fail(*_):
        raise OSError("no space left")

    run(DIRTY_CSV)
    monkeypatch.setattr(job, "write_report", fail)
    with pytest.raises(OSError, match="no space"):
        run(HEADER)
    assert read_sales(spark, table).count() == 7
    assert_rows_equal(read_report(spark, report), EXPECTED_REPORT)


def test_stale_retry_is_audited_but_not_published(spark, table, report, location):
    first, second = date(2025, 3, 1), date(2025, 3, 2)
    for run_date, sales in [
        (first, [make_sale()]),
        (second, [make_sale(cantidad=2)]),
        (first, [make_sale()] * 3),
    ]:
        result = job.refresh(
            make_sales_df(spark, sales), table, report, morning=run_date
        )
        job.record_run(spark, location, run_date, result)

    assert rows(read_sales(spark, table)) == [make_sale(cantidad=2)]
    audit = sorted(rows(Store(spark, location).read(job.AUDIT)))
    assert [row[:6] for row in audit] == [
        (first, 3, 2, 0, 1, 1),
        (second, 1, 0, 0, 1, 1),
    ]
    assert audit[0][6:] == (result.started_at, result.seconds)


def test_folder_refresh_records_rejected_files(spark, tmp_path, table, report):
    folder = tmp_path / "drop"
    folder.mkdir()
    files = {
        "a.csv": DIRTY_CSV,
        "a again.csv": DIRTY_CSV,
        "b.csv": f"{HEADER}\n2025-01-01,Sur,P1,1,9,9",
    }
    for name, text in (files | {"c d.csv": "fecha;region"}).items():
        (folder / name).write_text(text)

    assert job.refresh_from_folder(spark, str(folder), table, report).loaded == 28
    assert_rows_equal(read_report(spark, report), EXPECTED_REPORT)
    rejected_df = Store(spark, table).read(REFUSED_FILES).drop("file_id")
    assert_rows_equal(
        rejected_df, [("b.csv", "long_record"), ("c d.csv", "missing_column")]
    )


def test_published_reports_include_all_columns(spark, run, table, report):
    run(DIRTY_CSV)
    publish_reports(read_sales(spark, table), report)
    store = Store(spark, report)
    products = [("P2", 4, 3, Decimal("112.49")), ("P1", 3, 9, Decimal("53.50"))]
    assert_rows_equal(store.read(export_table("product")), products)
    averages = [("Norte", 50.83), ("Sur", 6.5 / 3), ("sur", 7.0)]
    assert_rows_equal(store.read(export_table("region")), averages)
    top_sale = ("2025-01-01", "Norte", "P2", Decimal("99.99"))
    assert rows(store.read(export_table("top")))[0] == top_sale
    assert ("monthly", 5, 165.99) in rows(control_totals(spark, report))


def test_reading_missing_report_fails(spark, report):
    with pytest.raises(MissingInputError):
        read_report(spark, report)

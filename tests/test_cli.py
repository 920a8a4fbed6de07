import json
from pathlib import Path

import pytest

from cuadre.cli import main
from cuadre.plans.tables import read_sales
from tests.support import HEADER


@pytest.fixture
def cuadre(spark, capsys):
    """Run a CLI command in the test session, assert that it succeeds and return its stdout."""

    def run(*arguments):
        assert main([str(argument) for argument in arguments]) == 0
        return capsys.readouterr().out

    return run


@pytest.fixture
def csv_folder(tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    (folder / "a.csv").write_text(
        f"{HEADER}\n" + "2025-01-15,Sur,P1,3,4.11\n" * 2 + "x\n"
    )
    return folder


def test_refresh_report_and_query_end_to_end(cuadre, csv_folder, tmp_path):
    table_args = ("--table", tmp_path / "table")
    report_args = ("--report", tmp_path / "report")
    stdout = cuadre(
        "refresh",
        "--input",
        csv_folder,
        *table_args,
        *report_args,
        "--audit",
        table_args[1],
    )
    (export,) = Path(stdout.strip().removeprefix("file:")).glob("*.csv")
    assert (
        export.read_text(encoding="utf-8")
        == "region,año,mes,total_ventas\nSur,2025,1,12.33\n"
    )

    assert "12.33" in cuadre("show-report", *report_args)
    assert cuadre("pack", *table_args, *report_args).count("12.33") == 4
    assert (
        cuadre("superseded", "--table", report_args[1]).count("monthly_report_csv-")
        == 2
    )

    statement = "SELECT loaded, (SELECT count(*) FROM sales) AS kept FROM run_audit"
    output = tmp_path / "answer"
    cuadre(
        "sql",
        statement,
        *table_args,
        "--sales-as",
        "sales",
        "--output",
        output,
        "--format",
        "json",
    )
    assert json.loads(next(output.glob("*.json")).read_text()) == {
        "loaded": 3,
        "kept": 1,
    }


def test_rejected_input_returns_exit_code_one(spark, csv_folder, location, caplog):
    path_args = ["--input", str(csv_folder), "--table", location, "--report", location]
    assert main(["refresh", *path_args, "--on-null", "fail"]) == 1
    assert "1 rows hold a null" in caplog.text


@pytest.mark.parametrize(
    "command", ["watch", "load-folder", "merge months", "refresh-folder --report"]
)
def test_alternative_ingest_commands_load_csv(
    spark, cuadre, csv_folder, location, command
):
    report_args = [location] if "--report" in command else []
    cuadre(*command.split(), *report_args, "--input", csv_folder, "--table", location)
    assert "2025-01" in cuadre("compact", "--table", location)
    assert read_sales(spark, location).count() == 1


def test_batch_and_streaming_loads_match(spark, cuadre, awkward_folder, tmp_path):
    cuadre(
        "load",
        "--data",
        awkward_folder,
        "--table",
        tmp_path / "a",
        "--through",
        "2025-12-31",
    )
    cuadre("stream", "sales", "--data", awkward_folder, "--table", tmp_path / "b")
    batch_rows, stream_rows = (
        sorted(read_sales(spark, str(tmp_path / name)).collect()) for name in "ab"
    )
    assert batch_rows and batch_rows == stream_rows


def test_runs_predefined_query(cuadre, awkward_folder):
    assert "promedio_venta" in cuadre(
        "query", "region_average", "--data", awkward_folder
    )


def test_unexpected_error_logs_single_line(spark, location, caplog):
    assert main(["query", "region_average", "--data", location]) == 1
    (message,) = [
        record.getMessage() for record in caplog.records if record.name == "cuadre"
    ]
    assert (
        message.startswith("AnalysisException: [PATH_NOT_FOUND]")
        and "\n" not in message
    )

"""Tests for the CSV readers. All malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from cuadre.errors import MalformedFileError, MissingColumnError, MissingInputError
from cuadre.operators.cleaning import cleaning_metrics
from cuadre.operators.ingest import cast_records
from cuadre.schema import SALES_COLUMNS
from cuadre.session import configured
from cuadre.sources.csv_input import reading_sales_csv
from cuadre.sources.csv_parts import PART_SIZE_SETTING
from cuadre.sources.drop_folder import parse_files, open_folder
from cuadre.sources.inputs import DELIVERED_FILES
from cuadre.sources.literals import literal_frame
from tests.support import LARGE_DATA_CONF, HEADER, assert_rows_equal, rows, make_sale

SAMPLE_RECORD = ("2025-01-15", "Sur", "P1", "1", "10")
SAMPLE_LINE = ",".join(SAMPLE_RECORD)
LINEAGE_COLUMNS = ("file_id", "received_at")


def force_file_splitting(block_bytes=2**16, lines_per_batch=10_000):
    """Return Spark settings that treat every file as large enough to split."""
    return {
        PART_SIZE_SETTING: "0",
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_batch),
    }


def read_main_input(spark, location):
    with reading_sales_csv(spark, str(location)) as records_df:
        return rows(records_df)


def open_in_memory_files(spark, contents):
    files = [
        (file_id, f"{file_id}.csv", None, content)
        for file_id, content in enumerate(contents)
    ]
    return parse_files(literal_frame(spark, files, DELIVERED_FILES.schema))


@pytest.fixture(params=[{}, force_file_splitting()], ids=["whole files", "split files"])
def read(request, spark, tmp_path):
    def read_text(text, encoding="utf-8"):
        path = tmp_path / "ventas de enero.csv"
        path.write_bytes(text.encode(encoding))
        with configured(spark, request.param):
            return read_main_input(spark, path)

    return read_text


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n{SAMPLE_LINE}",
        f"\N{BYTE ORDER MARK}{HEADER}\r\n\r\n{SAMPLE_LINE}\r\n",
        f"\n{HEADER}\n\n{SAMPLE_LINE}\n\n",
        f"{HEADER}\n{SAMPLE_LINE}\r\n",
        f"{HEADER}\r\n{SAMPLE_LINE}\n",
        "precio_unitario,cantidad,producto,region,fecha\n10,1,P1,Sur,2025-01-15\n",
        f',{HEADER},nota.final\n0,{SAMPLE_LINE},"a,\nb"\n',
        f"{HEADER},region,Fecha\n{SAMPLE_LINE},Norte,ayer\n",
        '"fecha","region","producto","cantidad","precio_unitario"\n"2025-01-15",Sur,"P1","1","10"',
    ],
)
def test_layout_variants_parse_to_same_record(read, text):
    assert read(text) == [SAMPLE_RECORD]


def test_preserves_raw_field_values(read):
    text = f'{HEADER}\n#1, Sur ,"x ""y"", z\nc\\d\\",NA,""\n2025,Sur\n{HEADER}\n'
    expected = [
        ("#1", " Sur ", 'x "y", z\nc\\d\\', "NA", None),
        ("2025", "Sur", None, None, None),
        SALES_COLUMNS,
    ]
    assert_rows_equal(read(text), expected)


def test_long_field_is_not_truncated(read):
    name = 'a "b",\n' * 100_000
    escaped = name.replace('"', '""')
    assert read(f'{HEADER}\nf,r,"{escaped}",1,2\n') == [("f", "r", name, "1", "2")]


def test_header_only_file_returns_no_rows(read):
    assert read(HEADER) == []


@pytest.mark.parametrize("name", ["Silla", '"dos\nlíneas"'])
def test_record_with_extra_fields_raises(read, name):
    with pytest.raises(MalformedFileError, match="more fields than the header"):
        read(f"{HEADER}\n{SAMPLE_LINE}\n2025-01-15,Sur,{name}, roja,1,10\n")


def test_invalid_utf8_raises(read):
    with pytest.raises(
        MalformedFileError, match="ventas de enero.csv isn't valid UTF-8"
    ):
        read(f"{HEADER}\n2025-01-15,Sur,Papá,1,10\n", "latin-1")


def test_file_hidden_from_spark_raises(spark, tmp_path):
    for name in ("norte.csv", "_sur.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{SAMPLE_LINE}")
    with pytest.raises(MalformedFileError, match="_sur.csv"):
        read_main_input(spark, tmp_path)


@pytest.mark.parametrize("reader", [read_main_input, open_folder])
def test_missing_input_raises(spark, tmp_path, reader):
    with pytest.raises(MissingInputError):
        reader(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("text", ["", HEADER.title(), "fecha,region,producto,cantidad"])
def test_missing_column_raises(read, text):
    with pytest.raises(MissingColumnError, match="precio_unitario"):
        read(text)


@pytest.mark.parametrize("settings", [{}, force_file_splitting()])
def test_column_order_is_resolved_per_file(spark, tmp_path, settings):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{SAMPLE_LINE}\n")
    (tmp_path / "b.csv").write_text(
        f"{','.join(SALES_COLUMNS[::-1])}\n{','.join(SAMPLE_RECORD[::-1])}"
    )
    with configured(spark, settings):
        assert read_main_input(spark, tmp_path) == [SAMPLE_RECORD, SAMPLE_RECORD]


@pytest.mark.parametrize("settings", [{}, force_file_splitting()])
def test_reads_gzip_file_regardless_of_split_threshold(spark, tmp_path, settings):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{SAMPLE_LINE}".encode())
    )
    with configured(spark, settings):
        assert read_main_input(spark, tmp_path) == [SAMPLE_RECORD]


def test_null_markers_are_configurable(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n2025-01-15,NA,?,1,10\n")
    with reading_sales_csv(spark, str(tmp_path / "*.csv")) as records_df:
        assert rows(cast_records(records_df)) == [make_sale(region=None, producto="?")]
        assert rows(cast_records(records_df, ["?"])) == [
            make_sale(region="NA", producto=None)
        ]


def test_parsing_is_consistent_across_readers(spark, tmp_path):
    cases = {
        f'{HEADER}\r\nf,r,"a\r\nb",1,2\r\n': [("f", "r", "a\r\nb", "1", "2")],
        f'{HEADER}\nf,r,p,1,"10\r"\n': [("f", "r", "p", "1", "10\r")],
        f"{HEADER}\n \n{SAMPLE_LINE}\n": [(" ", None, None, None, None), SAMPLE_RECORD],
        f'{HEADER}\r{SAMPLE_LINE}\r"a\nb",r\r': [
            SAMPLE_RECORD,
            ("a\nb", "r", None, None, None),
        ],
        f'{HEADER}\nf,r,"open,1,2\n{SAMPLE_LINE}\n{SAMPLE_LINE}': [
            ("f", "r", '"open', "1", "2"),
            SAMPLE_RECORD,
            SAMPLE_RECORD,
        ],
        "\n" * 99 + f'{HEADER},"open\n{SAMPLE_LINE}': [SAMPLE_RECORD],
    }
    for index, text in enumerate(cases):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    expected = [record for records in cases.values() for record in records]
    from_memory = open_in_memory_files(spark, [text.encode() for text in cases])
    assert_rows_equal(from_memory.records.select(*SALES_COLUMNS), expected)

    for settings in (
        {},
        force_file_splitting(block_bytes=50),
        force_file_splitting(lines_per_batch=1),
    ):
        with configured(spark, settings):
            assert_rows_equal(read_main_input(spark, tmp_path), expected)
            from_disk = open_folder(spark, str(tmp_path))
            assert_rows_equal(from_disk.records.select(*SALES_COLUMNS), expected)
            assert_rows_equal(
                from_disk.verdicts.drop(*LINEAGE_COLUMNS),
                rows(from_memory.verdicts.drop(*LINEAGE_COLUMNS)),
            )
            assert rows(cleaning_metrics(cast_records(from_disk.records))) == [
                (10, 4, 3, 3, 2)
            ]


def test_only_partial_records_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n" + 'f,r,"a\nb",1,2\n' * 20)
    with configured(spark, force_file_splitting(50)), reading_sales_csv(
        spark, str(tmp_path)
    ) as records_df:
        plan = records_df._jdf.queryExecution().executedPlan().toString()
    (shuffle_subplan,) = plan.split("Exchange hashpartitioning")[1:]
    assert "NOT whole" in shuffle_subplan.partition("MapInArrow")[0]


def test_reports_validation_result_for_each_file(spark, tmp_path):
    missing_columns_csv = b"region,producto, cantidad,precio_unitario\n,,,,"
    cases = {
        f"{HEADER}\n{SAMPLE_LINE}\n\nx\n".encode(): ("ok", "", 2, 1, 0),
        HEADER.encode(): ("ok", "", 0, 0, 0),
        f"{HEADER}\n{SAMPLE_LINE},\n".encode(): ("long_record", "", 1, 0, 1),
        missing_columns_csv: ("missing_column", "fecha,cantidad", 1, 0, 1),
        f"{HEADER}\nÁrea".encode("latin-1"): ("bad_encoding", None, None, None, None),
        b"\xed\xa0\x80": ("bad_encoding", None, None, None, None),
        b"\xef\xbb\xbf\r\n": ("empty", None, None, None, None),
        b"": ("empty", None, None, None, None),
    }
    for index, content in enumerate(cases):
        (tmp_path / f"{index}.csv").write_bytes(content)
    validation_df = open_folder(spark, str(tmp_path)).verdicts.orderBy("file_name")
    assert rows(validation_df.drop("file_name", *LINEAGE_COLUMNS)) == list(
        cases.values()
    )


def test_random_csv_writer_output_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "\N{GRINNING FACE}",
        "\0",
    ]
    files, expected = [], []
    for file_id in range(200):
        header = rng.sample([*SALES_COLUMNS, "nota"], 6)
        records = [
            {
                name: "".join(rng.choices(fragments, k=rng.randrange(4)))
                for name in header
            }
            for _ in range(rng.randrange(10))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = rng.choice(["\n", "\r\n"])
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(records)
        files.append(buffer.getvalue().encode())
        expected += [
            (file_id, *(row[name] or None for name in SALES_COLUMNS)) for row in records
        ]
    assert_rows_equal(
        open_in_memory_files(spark, files).records.select("file_id", *SALES_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    "settings",
    [
        force_file_splitting(40),
        force_file_splitting(900, lines_per_batch=3) | LARGE_DATA_CONF,
    ],
)
def test_reassembles_records_across_block_boundaries(spark, tmp_path, settings):
    rng = random.Random(3)
    fragments = ["a", ",", '""', "\n", "\n\n", "\r\n", "x" * 50]

    def generate_field():
        quoted = '"{}"'.format("".join(rng.choices(fragments, k=rng.randrange(6))))
        return rng.choice([quoted, quoted, "", "plain", 'de 24"', 'a"b"c"'])

    expected = []
    for name, line_end in {"a.csv": "\n", "b.csv": "\r\n"}.items():
        body = line_end.join(
            ",".join(generate_field() for _ in range(5)) for _ in range(60)
        )
        (tmp_path / name).write_bytes(
            f"\N{BYTE ORDER MARK}{HEADER}{line_end}{body}".encode()
        )
        records = csv.reader(io.StringIO(body, newline=""))
        expected += [tuple(value or None for value in record) for record in records]
    with configured(spark, settings):
        assert_rows_equal(read_main_input(spark, tmp_path), expected)


@pytest.mark.parametrize("limit", ["0", "100"])
def test_file_splitting_does_not_affect_validation(
    spark, awkward_folder, tmp_path, limit
):
    for file in DELIVERED_FILES.read(spark, awkward_folder).collect():
        (tmp_path / f"sucursal [{file.file_id}] +5%.csv").write_bytes(file.content)
    (tmp_path / "bad at the end.csv").write_text(
        f"{HEADER}\n" + f"{SAMPLE_LINE}\n" * 999 + f"{SAMPLE_LINE},"
    )
    unsplit = open_folder(spark, str(tmp_path))
    rejection_reasons = {row[2] for row in rows(unsplit.refused)}
    assert rejection_reasons == {
        "bad_encoding",
        "empty",
        "missing_column",
        "long_record",
    }

    with configured(spark, force_file_splitting(5000) | {PART_SIZE_SETTING: limit}):
        split = open_folder(spark, str(tmp_path))
        assert_rows_equal(split.records, rows(unsplit.records))
        assert_rows_equal(split.verdicts, rows(unsplit.verdicts))

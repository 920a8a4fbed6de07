"""Parse and validate a drop folder of CSV exports whose layout and quality vary by sender.

Each file is accepted or rejected as a whole. All CSV input to the library is parsed by the
expressions here, regardless of its size or whether it is stored in a table or in files.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.csv_text import split_fields, split_records, unquote
from cuadre.operators.lookup import Lookup
from cuadre.schema import SALES_COLUMNS
from cuadre.sources.csv_parts import read_parts
from cuadre.sources.listing import list_hidden_files
from cuadre.sources.scratch import materialize
from cuadre.sources.store import Table

OK = "ok"
HIDDEN_NAME_DETAIL = "can't be read while its name begins with an underscore"
REFUSED_FILES = Table(
    "refused_files", "file_id string, file_name string, reason string"
)

_FILE_METADATA_COLUMNS = ("file_id", "file_name", "received_at")
_COUNT_COLUMNS = ("records", "short_records", "long_records")
# Rejection reasons in order of precedence. The first that applies is reported.
_ERROR_STATUSES = ("bad_encoding", "empty", "missing_column", "long_record")


@dataclass(frozen=True)
class ParsedFiles:
    """The ``records`` of valid files as strings, and one validation result per file in ``verdicts``.

    Both identify the file by ``file_id``, ``file_name`` and ``received_at``. A file's ``status`` is
    the first that applies of ``bad_encoding``, ``empty``, ``missing_column`` and ``long_record``,
    otherwise ``ok``. Its ``missing_columns`` and record counts are null if there is no header.
    """

    verdicts: DataFrame
    records: DataFrame

    @property
    def refused(self) -> DataFrame:
        """The rejected files, in the ``REFUSED_FILES`` schema."""
        return self.verdicts.where(F.col("status") != OK).select(
            F.col("file_id").cast("string"),
            "file_name",
            F.col("status").alias("reason"),
        )


def parse_files(files: DataFrame) -> ParsedFiles:
    """Parse and validate files stored one per row, with their bytes in ``content``."""
    return ParsedFiles(_select_file_statuses(files), explode_records(files))


def open_folder(
    spark: SparkSession, location: str, known: DataFrame | None = None
) -> ParsedFiles:
    """Parse and validate a file or folder, skipping files whose ``file_id`` is in ``known``.

    Spark can't read files whose names begin with ``_``, so they get the status ``hidden_name``.
    """
    parts = read_parts(spark, location, known)
    file_status = F.min_by(
        "status", F.array_position(F.lit([*_ERROR_STATUSES, OK]), F.col("status"))
    )
    details = {"missing_columns": F.max("missing_columns")} | {
        n: F.sum(n) for n in _COUNT_COLUMNS
    }
    is_readable = ~file_status.isin("bad_encoding", "empty")
    statuses = (
        _select_file_statuses(parts)
        .groupBy(*_FILE_METADATA_COLUMNS)
        .agg(
            file_status.alias("status"),
            *(
                F.when(is_readable, value).alias(name)
                for name, value in details.items()
            ),
        )
    )
    hidden = list_hidden_files(spark, location).withColumn(
        "status", F.lit("hidden_name")
    )
    hidden = hidden if known is None else hidden.join(known, "file_id", "left_anti")
    statuses = materialize(statuses.unionByName(hidden, allowMissingColumns=True))
    rejected = Lookup(
        statuses.where(F.col("status") != OK).select("file_id"), ["file_id"]
    )
    return ParsedFiles(statuses, explode_records(rejected.join(parts, "left_anti")))


def explode_records(files: DataFrame, on_rejected: Column | None = None) -> DataFrame:
    """Return one row per record. For a rejected file, ``on_rejected`` is evaluated instead."""
    records = F.when(F.col("status") == OK, F.col("records")).otherwise(on_rejected)
    fields = (
        F.get("fields", F.col("positions")[i].cast("int"))
        for i in range(len(SALES_COLUMNS))
    )
    return (
        _parse_and_validate(files)
        .select(
            *_FILE_METADATA_COLUMNS, "positions", F.explode(records).alias("fields")
        )
        .select(*_FILE_METADATA_COLUMNS, *map(unquote, fields))
        .toDF(*_FILE_METADATA_COLUMNS, *SALES_COLUMNS)
    )


def error_detail() -> Column:
    """Build the error message for a validation result, phrased to follow the file name."""
    status = F.col("status")
    long_record_msg = F.format_string(
        "has %d records with more fields than the header", "long_records"
    )
    return (
        F.when(status == "bad_encoding", "isn't valid UTF-8")
        .when(status == "empty", "has no header")
        .when(
            status == "missing_column", F.format_string("lacks %s", "missing_columns")
        )
        .when(status == "long_record", long_record_msg)
        .when(status == "hidden_name", HIDDEN_NAME_DETAIL)
    )


def _select_file_statuses(files: DataFrame) -> DataFrame:
    validated = _parse_and_validate(files).withColumn(
        "records", F.array_size("records").cast("bigint")
    )
    details = (
        F.when(F.isnotnull("header"), F.col(name)).alias(name)
        for name in ("missing_columns", *_COUNT_COLUMNS)
    )
    # The generator blocks predicate pushdown, which would otherwise parse each file many times.
    return validated.select(
        *_FILE_METADATA_COLUMNS, F.inline(F.array(F.struct("status", *details)))
    )


def _parse_and_validate(files: DataFrame) -> DataFrame:
    """Split each file into its header and data records, and assign a validation status."""
    text = F.col("content").cast("string")
    num_columns = F.array_size("header")
    positions = (F.array_position("header", name) - 1 for name in SALES_COLUMNS)
    missing = (
        F.when(F.col("positions")[i] < 0, name) for i, name in enumerate(SALES_COLUMNS)
    )
    error_conditions = (
        F.isnull("lines"),
        F.isnull("header"),
        F.col("missing_columns") != "",
        F.col("long_records") > 0,
    )
    return (
        files.withColumn(
            "lines",
            F.when(
                F.is_valid_utf8(text), F.transform(split_records(text), split_fields)
            ),
        )
        .withColumns(
            {
                "header": F.transform(F.get("lines", 0), unquote),
                "records": F.slice("lines", 2, F.array_size("lines")),
            }
        )
        .withColumns(
            {
                "positions": F.array(*positions),
                "short_records": _count_records(
                    lambda fields: F.array_size(fields) < num_columns
                ),
                "long_records": _count_records(
                    lambda fields: F.array_size(fields) > num_columns
                ),
            }
        )
        .withColumn("missing_columns", F.concat_ws(",", *missing))
        .withColumn(
            "status",
            F.coalesce(*map(F.when, error_conditions, _ERROR_STATUSES), F.lit(OK)),
        )
    )


def _count_records(condition: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter("records", condition)).cast("bigint")

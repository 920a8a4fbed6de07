"""Read and write CSV, JSON and Parquet so that values round-trip losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cuadre.session import TASK_BYTES

FORMATS = ("csv", "json", "parquet")

# Spark's CSV defaults escape quotes with a backslash and trim whitespace; spreadsheets do neither.
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    # A row group can't be split across tasks, so its size is the minimum input for a read task.
    "parquet": {"parquet.block.size": TASK_BYTES // 2},
}

# With a null marker that never occurs in the data, empty fields are null and "" is an empty string.
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def write_files(
    rows: DataFrame,
    location: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options
) -> None:
    """Write rows to a location that doesn't exist yet, one file per task."""
    writer = rows.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **options
    )
    writer.partitionBy(*partition_by).save(location)


def read_files(
    spark: SparkSession, locations: Sequence[str], file_format: str, schema: str
) -> DataFrame:
    """Read the output of :func:`write_files` with an explicit schema.

    Return an empty DataFrame if ``locations`` is empty.
    """
    if not locations:
        return spark.createDataFrame([], schema).where("false")
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(list(locations))

"""Fail-fast reader for the main input: UTF-8 CSV files of any size, each with a header."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.errors import MalformedFileError, MissingColumnError
from cuadre.schema import SALES_COLUMNS
from cuadre.sources.csv_parts import read_parts
from cuadre.sources.drop_folder import HIDDEN_NAME_DETAIL, error_detail, explode_records
from cuadre.sources.filesystem import Folder
from cuadre.sources.scratch import releasing_scratch

_REFUSED_FILE_PREFIX = "refused file "


@contextmanager
def reading_sales_csv(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    """Read the five sales columns as strings from a file, folder or glob pattern.

    Use the DataFrame only inside the ``with`` block. Columns are matched by exact name against each
    file's header, and extra columns are ignored. Short records are padded with nulls.

    Files are validated on read, without an extra pass. A file that
    :mod:`cuadre.sources.drop_folder` would reject fails the job that reads the rows, and the block
    raises :class:`MissingColumnError` or :class:`MalformedFileError`.
    """
    if hidden_names := Folder(spark, location).names("_*.[cC][sS][vV]"):
        raise MalformedFileError(f"{hidden_names[0]} {HIDDEN_NAME_DETAIL}")
    error_info = F.struct(
        "file_name", "status", "missing_columns", error_detail().alias("detail")
    )
    raise_expr = F.raise_error(
        F.concat(F.lit(_REFUSED_FILE_PREFIX), F.to_json(error_info))
    )
    with releasing_scratch():
        try:
            yield explode_records(read_parts(spark, location), raise_expr).select(
                *SALES_COLUMNS
            )
        except Exception as error:
            if not (
                error_match := re.search(
                    rf"{_REFUSED_FILE_PREFIX}(\{{.*\}})", str(error)
                )
            ):
                raise
            raise _build_file_error(**json.loads(error_match[1])) from None


def _build_file_error(
    file_name: str, status: str, detail: str, missing_columns: str
) -> Exception:
    if status in ("empty", "missing_column"):
        return MissingColumnError(
            missing_columns.split(",") if missing_columns else SALES_COLUMNS
        )
    return MalformedFileError(f"{file_name} {detail}")

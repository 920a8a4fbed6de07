"""Built-in queries over the delivered CSV files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.drop_folder import parse_files
from cuadre.sources.inputs import DELIVERED_FILES

_NON_ID_COLUMNS = ("file_name", "received_at")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid files as strings, mapping columns by each file's header."""
    return parse_files(DELIVERED_FILES.read(spark, data_dir)).records.drop(
        *_NON_ID_COLUMNS
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status: loadable, or invalid encoding, header or records."""
    return parse_files(DELIVERED_FILES.read(spark, data_dir)).verdicts.drop(
        *_NON_ID_COLUMNS
    )

"""Parquet input datasets that the built-in queries read from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cuadre.operators.cleaning import clean
from cuadre.operators.ingest import select_columns
from cuadre.schema import PRICE_TYPE, SALES_COLUMNS, SALES_SCHEMA

_MAX_FILE_AGE = "365000d"


def file_stream(
    spark: SparkSession, bytes_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time.

    By default, Spark skips files over a week older than the newest, so it can miss moved-in files.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_trigger)
        if bytes_per_trigger
        else reader
    )


@dataclass(frozen=True)
class Input:
    """A ``<name>.parquet`` file or directory and its expected schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns. A missing column raises instead of being filled with nulls."""
        expected_schema = StructType.fromDDL(self.schema)
        source_df = spark.read.parquet(f"{data_dir}/{self.name}.parquet")
        return select_columns(source_df, expected_schema.names).to(expected_schema)

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the input as a streaming DataFrame that picks up new files.

        A backlog is processed as one micro-batch unless ``bytes_per_trigger`` splits it. Splitting
        costs more overall, because each batch is compared with the rows stored by earlier ones.
        """
        reader = file_stream(spark, bytes_per_trigger)
        return reader.schema(self.schema).parquet(self.pattern(data_dir))

    def pattern(self, data_dir: str) -> str:
        """Return a glob matching the input, since streaming sources reject a single-file path."""
        return f"{data_dir}/{{{self.name}}}.parquet"


RAW_SALES = Input("ventas_raw", SALES_SCHEMA)
CSV_RECORDS = Input(
    "ventas_csv",
    ", ".join(["row_no bigint", *(f"{name} string" for name in SALES_COLUMNS)]),
)
DELIVERED_FILES = Input(
    "ventas_files",
    "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
)
SNAPSHOTS = Input("ventas_snapshots", f"snapshot_date date, {SALES_SCHEMA}")
FEED = Input(
    "ventas_feed", f"batch_id bigint, received_at timestamp_ntz, {SALES_SCHEMA}"
)
PRODUCT_LIMITS = Input(
    "product_limits",
    "producto string, valid_from date, cantidad_min bigint, cantidad_max bigint, "
    f"precio_min {PRICE_TYPE}, precio_max {PRICE_TYPE}",
)


def read_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales without duplicates or incomplete rows. Most reports start from this."""
    return clean(RAW_SALES.read(spark, data_dir))

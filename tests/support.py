"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.schema import PRICE_TYPE, REGIONS, SALES_SCHEMA
from cuadre.session import get_session
from cuadre.sources import inputs
from cuadre.sources.filesystem import Folder
from cuadre.sources.literals import literal_frame
from cuadre.sql import with_definitions

INPUTS = [value for value in vars(inputs).values() if isinstance(value, inputs.Input)]
HEADER = "fecha,region,producto,cantidad,precio_unitario"

# Force small inputs to use the execution plans intended for large datasets.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_local_session(folder: Path) -> SparkSession:
    spark = get_session(
        {
            # Allow two attempts per task so tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # The suite runs thousands of tiny jobs, so reuse generated code and cut task startup cost.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            # Use a time zone with DST transitions, which must not affect arrival timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_sale(
    fecha="2025-01-15", region="Sur", producto="P1", cantidad=1, precio="10"
) -> tuple:
    return (
        fecha,
        region,
        producto,
        cantidad,
        None if precio is None else Decimal(precio),
    )


def make_sales_df(spark: SparkSession, sales: Sequence[tuple]) -> DataFrame:
    return literal_frame(spark, sales, SALES_SCHEMA)


def generate_sales(
    spark: SparkSession, count: int, products: int, days: int
) -> DataFrame:
    """Generate distinct synthetic sales distributed across products and days from 2025-01-01."""

    def hash_bucket(num_buckets: int, seed: int) -> Column:
        return F.pmod(F.hash("id", F.lit(seed)), F.lit(num_buckets))

    return spark.range(0, count, 1, 2).select(
        F.date_add(F.lit("2025-01-01"), hash_bucket(days, 1))
        .cast("string")
        .alias("fecha"),
        F.lit(list(REGIONS))[hash_bucket(len(REGIONS), 2)].alias("region"),
        F.md5(hash_bucket(products, 3).cast("string")).alias("producto"),
        (hash_bucket(20, 4) + 1).cast("bigint").alias("cantidad"),
        (F.col("id") / 100).cast(PRICE_TYPE).alias("precio_unitario"),
    )


def write_parquet(path: Path, records: Sequence[tuple], schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), path)


def rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the data folder's inputs registered as views."""
    connection = duckdb.connect()
    for source in INPUTS:
        path = Path(folder) / f"{source.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {source.name} AS FROM '{files}'")
    return connection


def run_reference_sql(folder: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared SQL definitions and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_definitions(statement)).fetchall()


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Sequence[tuple], ordered=False
):
    """Assert that rows match, comparing floats with a 1e-9 tolerance and other values exactly."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or _rows_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, statement: str, folder: str, ordered=False
):
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall(), ordered)
        assert [dtype for _, dtype in result_df.dtypes] == [
            _to_spark_type(dtype) for dtype in expected.types
        ]


def _to_spark_type(duckdb_type) -> str:
    name = str(duckdb_type).lower()
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _rows_close(actual_row: tuple, expected_row: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        metrics.extend(tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))


@contextmanager
def killed_while_publishing(after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a write is committed, and expect the block to raise."""
    create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> bool:
        if after:
            create_text(folder, name, text)
        raise OSError("killed for the test")

    with patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="killed"
    ):
        yield

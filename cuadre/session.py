"""Spark session setup and configuration. The library itself works with any classic session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# On-disk input bytes per aggregation task. The in-memory size is about eight times larger.
TASK_BYTES = 2**24

_TASK_ROWS = 2**20
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("cuadre")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap task size for high-cardinality aggregations, which buffer all their input.

    By default, Spark gives each core an equal share of the input, up to 128 MB compressed. If
    ``row_count`` is given, the shuffle partition count is raised to fit. Stricter settings are kept.
    """
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        # Rows take about twice as many bytes in a shuffle as in Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
    }
    settings = {
        key: min(to_bytes(spark.conf.get(key)), limit) for key, limit in limits.items()
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), math.ceil(row_count / _TASK_ROWS)
    )
    return configured(spark, {key: str(value) for key, value in settings.items()})

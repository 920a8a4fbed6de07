"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cuadre.errors import NoSharedFolderError
from cuadre.session import configured
from cuadre.sources.filesystem import Folder, OwnPath

# Concurrent writers keep one file open per partition value, so tasks can skip sorting by it.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_scoped_paths: ContextVar[list[OwnPath] | None] = ContextVar(
    "made_in_block", default=None
)


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, removed when the application ends.

    Without that setting, a local session falls back to the temporary folder and a cluster fails.
    """
    folder = Folder(spark, _get_scratch_root(spark)).new_subfolder("cuadre")
    folder.remove_on_exit()
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(folder)
    return f"{folder.location}/{purpose}"


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch space allocated by a block or decorated job as soon as it exits.

    DataFrames backed by that space must not be used outside the block.
    """
    created_paths: list[OwnPath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_paths:
            folder.remove()


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint, but keeps column pruning and predicate pushdown.
    ``split_by`` names a low-cardinality partition column with non-empty values, which becomes the
    last column of the result. Filters on it read only the matching partitions.
    """
    location = scratch_location(df.sparkSession, "rows")
    with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS if split_by else {}):
        df.write.parquet(location, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"

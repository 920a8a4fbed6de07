"""File identification and incremental reads of files that a job hasn't processed.

A file is identified by its path, modification time and size, so new content under an existing name
counts as a new file, regardless of its age.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.lookup import Lookup
from cuadre.sources.filesystem import Folder
from cuadre.sources.literals import literal_frame

# Scans are pruned by file name hash bucket, which bounds the data collected to the driver.
_FILE_BUCKETS = 2**16
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def file_metadata_columns() -> list[Column]:
    """Return the ``file_id``, ``file_name`` and ``received_at`` columns for a row's source file."""
    metadata = F.col("_metadata")
    return _build_metadata_columns(
        _path(metadata.file_path), metadata.file_modification_time, metadata.file_size
    )


def file_id() -> Column:
    return file_metadata_columns()[0]


def extract_file_path(file_id_col: str) -> Column:
    """Extract the file path from a file ID column."""
    return F.regexp_replace(file_id_col, r"\|[^|]*\|[^|]*\z", "")


def scan_source_files(df: DataFrame) -> DataFrame | None:
    """Return a ``binaryFile`` scan of the source files, or None if ``df`` isn't a direct read."""
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    is_single_relation = (
        leaves.size() == 1 and leaves.head().nodeName() == "LogicalRelation"
    )
    if not is_single_relation or plan.metadataOutput().isEmpty():
        return None
    root_paths = leaves.head().relation().location().rootPaths().mkString("\n")
    escaped_paths = _GLOB_CHARACTER.sub(r"\\\g<0>", root_paths).split("\n")
    return df.sparkSession.read.format("binaryFile").load(escaped_paths)


def get_source_parquet_folder(df: DataFrame) -> str | None:
    """Return the unpartitioned Parquet folder that ``df`` is a plain, full scan of, or None."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.metadataOutput().isEmpty():
        return None
    relation = plan.relation()
    folder = relation.location().rootPaths().mkString("\n")
    is_unpartitioned_parquet = (
        relation.fileFormat().toString() == "Parquet"
        and relation.partitionSchema().isEmpty()
    )
    is_single_path = (
        relation.location().rootPaths().size() == 1
        and not _GLOB_CHARACTER.search(folder)
    )
    if not (
        is_unpartitioned_parquet
        and is_single_path
        and Folder(spark, folder).last_name("*.parquet")
    ):
        return None
    folder_df = spark.read.parquet(folder)
    is_full_scan = folder_df.schema == df.schema and count_files(
        folder_df
    ) == count_files(df)
    return folder if is_full_scan else None


class NewFiles:
    """The files in a ``binaryFile`` scan whose ``file_id`` isn't in ``known``."""

    def __init__(self, listing_df: DataFrame, known: DataFrame):
        file_buckets_df = listing_df.select(file_id(), _file_bucket().alias("_class"))
        self._files = Lookup(
            file_buckets_df.join(known, "file_id", "left_anti"), ["file_id"]
        )
        self._classes = self._files.facts.agg(F.collect_set("_class")).first()[0]

    def prune(self, scan_df: DataFrame) -> DataFrame:
        """Prune a scan of the same location to the new files and any sharing their hash buckets."""
        return scan_df.where(_file_bucket().isin(self._classes))

    def read(self, scan_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Read ``file_id`` and the given columns from the new files only."""
        return self._files.join(
            self.prune(scan_df).select(file_id(), *columns), "left_semi"
        )


def count_files(scan_df: DataFrame) -> int:
    return len(scan_df._jdf.inputFiles())


def list_empty_files(listing_df: DataFrame) -> DataFrame:
    """Return :func:`file_metadata_columns` for zero-byte files, which produce no rows in a scan."""
    spark = listing_df.sparkSession
    # Keep the file listing in the JVM, which already holds it to plan the scan.
    uris = spark._jsparkSession.createDataset(
        spark._jvm.scala.Predef.genericWrapArray(listing_df._jdf.inputFiles()).toSeq(),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    paths_df = DataFrame(uris.toDF(), spark).select(_path(F.col("value")).alias("path"))
    empty_files_df = paths_df.subtract(
        listing_df.select(_path(F.col("_metadata.file_path")))
    )
    return empty_files_df.select(
        *_build_metadata_columns(F.col("path"), F.lit(None).cast("timestamp"), F.lit(0))
    )


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`file_metadata_columns` for files that Spark ignores due to a ``_`` prefix.

    Excludes dot-prefixed files, which are uploads in progress, and the ``_SUCCESS`` marker.
    """
    matched_files = Folder(spark, folder).files("_*")
    hidden_files = [file for file in matched_files if not file[0].endswith("/_SUCCESS")]
    listing_df = literal_frame(
        spark, hidden_files, "path string, modified bigint, length bigint"
    )
    modified_at = F.timestamp_millis("modified")
    return listing_df.select(
        *_build_metadata_columns(F.col("path"), modified_at, F.col("length"))
    )


def _build_metadata_columns(
    path: Column, modified_at: Column, size: Column
) -> list[Column]:
    return [
        F.concat_ws("|", path, F.zeroifnull(F.unix_millis(modified_at)), size).alias(
            "file_id"
        ),
        F.substring_index(path, "/", -1).alias("file_name"),
        modified_at.cast("timestamp_ntz").alias("received_at"),
    ]


def _path(uri: Column) -> Column:
    # Spark formats local URIs with one slash or three, depending on the API.
    uri = F.replace(uri, F.lit(":///"), F.lit(":/"))
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _file_bucket() -> Column:
    return F.pmod(F.xxhash64("_metadata.file_name"), F.lit(_FILE_BUCKETS))

"""Find document boundaries and token counts in unindexed flat token files.

The files contain raw little-endian token ids, with a separator id after each document, and form a
single stream when sorted by path. Tasks scan blocks of the stream independently, and a prefix sum
over per-block summaries resolves documents that cross block or file boundaries.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.errors import LayoutError
from cuadre.llm.arrays import to_list_array
from cuadre.operators.ranking import with_running_totals
from cuadre.sources.scratch import materialize


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``path`` and byte ``length`` for files in a directory or glob, without opening them."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**21
) -> DataFrame:
    """Count the tokens of each document in the files given by ``path`` and ``length``.

    Returns one row per document: ``document`` is its zero-based index, ``start`` its token offset,
    and ``n_tokens`` its length including the separator, so an empty document has length 1. Ids
    after the last separator form a final document with ``terminated`` set to false.

    Duplicate file entries are counted once. Empty files and entries with a null path or length are
    skipped. A file that ends with a partial id fails the job.
    """
    blocks = materialize(
        _find_separators(files, separator, np.dtype(dtype), block_tokens)
    )
    sum_columns = {"tokens": F.col("n_tokens"), "ends": F.col("n_ends")}
    summaries = with_running_totals(
        blocks.drop("ends"), [], ["path", "offset"], sum_columns
    )
    is_last_block = F.col("running_tokens") == F.col("overall_tokens")
    block_offsets = materialize(
        summaries.withColumns(
            {
                "base": F.col("running_tokens") - F.col("n_tokens"),
                "first_document": F.col("running_ends") - F.col("n_ends"),
                "has_open_end": is_last_block & (F.col("last_end") < F.col("n_tokens")),
            }
        ).where((F.col("n_ends") > 0) | F.col("has_open_end"))
    )
    # The first document to end in a block starts after the last separator of an earlier block.
    first_doc_starts = block_offsets.where(F.col("n_ends") > 0).select(
        F.col("running_ends").alias("first_document"),
        (F.col("base") + F.col("last_end")).alias("first_start"),
    )
    joined = block_offsets.join(first_doc_starts, "first_document", "left").join(
        blocks.select("path", "offset", "ends"), ["path", "offset"]
    )

    unterminated_end = F.array_compact(
        F.array(F.when(F.col("has_open_end"), F.col("n_tokens")))
    )
    stops = F.transform(
        F.concat("ends", unterminated_end), lambda end: F.col("base") + end
    )
    boundaries = joined.withColumn(
        "cuts", F.array_prepend(stops, F.zeroifnull("first_start"))
    )
    n_docs = F.size("cuts") - 1
    spans = F.arrays_zip(
        F.slice("cuts", 1, n_docs).alias("start"),
        F.slice("cuts", 2, n_docs).alias("stop"),
    )
    return boundaries.select("first_document", "n_ends", F.posexplode(spans)).select(
        (F.col("first_document") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.stop") - F.col("col.start")).alias("n_tokens"),
        (F.col("pos") < F.col("n_ends")).alias("terminated"),
    )


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme, rest = re.fullmatch(r"(?:(\w+):)?(.*)", path, re.DOTALL).groups("file")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _find_separators(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return each block's size and ``ends``, the block-relative offsets after each separator."""
    block_bytes = block_tokens * dtype.itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = _read_ids(dtype=dtype, **block)
                ends = np.flatnonzero(ids == separator) + 1
                yield pa.record_batch(
                    {
                        "path": [block["path"]],
                        "offset": [block["offset"]],
                        "n_tokens": [len(ids)],
                        "n_ends": [len(ends)],
                        "last_end": [ends.max(initial=0)],
                        "ends": to_list_array(ends, [0, len(ends)]),
                    }
                )

    non_empty_files = (
        files.select("path", F.col("length").cast("bigint"))
        .dropna()
        .where("length > 0")
    )
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    size = F.least(F.col("length") - F.col("offset"), F.lit(block_bytes))
    blocks = non_empty_files.distinct().withColumn("offset", F.explode(offsets))
    # Rows are tiny but expensive to process, so pin the partition count to prevent AQE coalescing.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = blocks.select("path", "offset", size.alias("size")).repartition(
        n_partitions, "path", "offset"
    )
    return repartitioned.mapInArrow(
        scan_blocks,
        "path string, offset bigint, n_tokens bigint, n_ends bigint, last_end bigint, "
        "ends array<bigint>",
    )


def _read_ids(path: str, offset: int, size: int, dtype: np.dtype) -> np.ndarray:
    file_system, fs_path = resolve_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        data = file.read_at(size, offset)
    if len(data) != size or size % dtype.itemsize:
        raise LayoutError(
            f"{path} doesn't hold whole {dtype.itemsize}-byte ids up to its length"
        )
    return np.frombuffer(data, dtype)

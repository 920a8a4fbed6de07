"""Read and write a tokenized corpus as entropy-coded blocks that can be decoded in parallel.

::

    <location>/frequencies/   the frequency table shared by all blocks
    <location>/blocks/        the blocks; files and their rows are sorted by ``doc_id``

Each block holds whole documents totalling about a million token ids, encoded with
:mod:`cuadre.llm.rans`. It is stored as one row of ``BLOCK_SCHEMA``, where ``start`` is its global
token offset. Parquet is only a container format, used for atomic task commits on any file system.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.llm import rans
from cuadre.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flat,
    rebatch_by_bytes,
)
from cuadre.llm.tokens import Vocabulary, tokenize
from cuadre.operators.ranking import with_running_totals
from cuadre.session import configured
from cuadre.sources.literals import literal_frame
from cuadre.sources.scratch import materialize, releasing_scratch

BLOCK_SCHEMA = (
    "start bigint, stop bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "checkpoints array<struct<states: binary, word: bigint, n_tokens: bigint, crc32: bigint>>, "
    "stream binary"
)
_FREQUENCY_SCHEMA = "frequencies array<bigint>"
# Rows are large, so use small row groups to limit reader/writer memory and keep files splittable.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


@releasing_scratch()
def write_token_files(
    docs: DataFrame, location: str, vocabulary: Vocabulary, block_tokens: int = 2**20
) -> None:
    """Tokenize the documents and write them to ``location``, which must not already exist.

    An empty text is stored as just the end-of-document id. Duplicate rows are preserved, and rows
    with the same ``doc_id`` are ordered by their token ids. Texts are tokenized once, and their
    token ids are shuffled once.
    """
    spark, dtype = docs.sparkSession, vocabulary.dtype
    with configured(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        tokens = materialize(tokenize(docs, vocabulary))
    freq_table = rans.FrequencyTable.from_counts(
        _count_token_frequencies(tokens, dtype, vocabulary.size)
    )
    frequencies_df = literal_frame(
        spark, [(freq_table.frequencies.tolist(),)], _FREQUENCY_SCHEMA
    )
    frequencies_df.write.parquet(f"{location}/frequencies")
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = None
        for batch in rebatch_by_bytes(
            batches, "ids", block_tokens * np.dtype(dtype).itemsize
        ):
            start = batch["start"][0].as_py() if start is None else start
            if len(documents := batch.filter(pc.is_valid(batch["ids"]))):
                ids, offsets = flat(documents["ids"], dtype)
                stream, checkpoints = rans.encode(ids, freq_table)
                doc_ids = documents["doc_id"].to_numpy()
                stop = start + len(ids)
                block = [start, stop, doc_ids, np.diff(offsets), checkpoints, stream]
                yield pa.record_batch([[value] for value in block], schema=schema)
                start = stop

    blocks = _sort_with_start_offsets(tokens).mapInArrow(encode_blocks, BLOCK_SCHEMA)
    blocks.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{location}/blocks")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit integers).

    No shuffle is required. A corrupt block fails the read.
    """
    freq_table = _read_frequency_table(spark, location)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            ids = np.concatenate(
                [
                    ids
                    for _, ids in _decode_block_range(
                        block, freq_table, 0, block["stop"]
                    )
                ]
            )
            offsets = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"],
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": block["lengths"],
                    "ids": to_binary_array(ids, offsets),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_blocks(spark, location).mapInArrow(decode_blocks, schema)


def read_token_range(
    spark: SparkSession, location: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in the range ``[start, stop)`` as rows of ``start`` and ``ids``.

    Only blocks that overlap the range are read, and decoding begins at the nearest checkpoint.
    """
    freq_table = _read_frequency_table(spark, location)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for position, ids in _decode_block_range(block, freq_table, start, stop):
                yield pa.record_batch({"start": [position], "ids": [ids.tobytes()]})

    blocks = _read_blocks(spark, location).where(
        (F.col("stop") > start) & (F.col("start") < stop)
    )
    return blocks.mapInArrow(decode_range, "start bigint, ids binary")


def _count_token_frequencies(
    tokens: DataFrame, dtype: str, vocab_size: int
) -> np.ndarray:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", 2**20):
            counts += np.bincount(flat(batch["ids"], dtype)[0], minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition_tokens, "id bigint, count bigint"
    )
    totals = np.zeros(vocab_size, np.int64)
    # Safe to collect: at most one row per token id in the vocabulary.
    for token_id, total in partial_counts.groupBy("id").sum("count").collect():
        totals[token_id] = total
    return totals


def _sort_with_start_offsets(tokens: DataFrame) -> DataFrame:
    """Sort documents by ``doc_id``, preceding each id's rows with a marker row for its ``start``.

    Start offsets come from a prefix sum over the lengths only. Interleaving them with a union and
    sort avoids the second shuffle of all token ids that a join would require.
    """
    lengths = tokens.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
    starts = with_running_totals(
        lengths, [], ["doc_id"], {"tokens": F.col("n_tokens")}
    ).select("doc_id", (F.col("running_tokens") - F.col("n_tokens")).alias("start"))
    combined = tokens.select("doc_id", "ids").unionByName(
        materialize(starts), allowMissingColumns=True
    )
    return combined.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")


def _read_frequency_table(spark: SparkSession, location: str) -> rans.FrequencyTable:
    frequencies_df = spark.read.schema(_FREQUENCY_SCHEMA).parquet(
        f"{location}/frequencies"
    )
    return rans.FrequencyTable(frequencies_df.first()["frequencies"])


def _read_blocks(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{location}/blocks")


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _decode_block_range(
    block: dict, freq_table: rans.FrequencyTable, start: int, stop: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset and token ids of each checkpoint's overlap with ``[start, stop)``."""
    position = block["start"]
    for fields in block["checkpoints"]:
        checkpoint = rans.Checkpoint(**fields)
        overlap_start = max(start, position)
        overlap_stop = min(stop, position + checkpoint.n_tokens)
        if overlap_start < overlap_stop:
            ids = rans.decode(block["stream"], checkpoint, freq_table)
            yield overlap_start, ids[overlap_start - position : overlap_stop - position]
        position += checkpoint.n_tokens

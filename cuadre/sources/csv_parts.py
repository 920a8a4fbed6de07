"""Read CSV files as *parts*: rows that each hold a chunk of CSV text with its file's header.

A small file is a single part. Large or compressed files are split at record boundaries by the tasks
that scan them. All parts are parsed by the same expressions, so file size never affects the result.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.errors import MissingInputError
from cuadre.functions.csv_text import QUOTED_TEXT, split_records
from cuadre.operators.lookup import Lookup
from cuadre.sources import listing
from cuadre.sources.filesystem import Folder
from cuadre.sources.scratch import materialize_with_metric

PART_SIZE_SETTING = "spark.cuadre.maxWholeFileBytes"

# Up to this size, parsing a file in one task is faster than running the extra jobs to split it.
_DEFAULT_PART_SIZE = 2**24
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_QUOTE_STATE_SCHEMA = "file bigint, block bigint, ends array<boolean>, lead binary"
_FRAGMENT_SCHEMA = "file bigint, place array<bigint>, whole boolean, text binary"
# Matches through the next unquoted line feed. Quoting can begin only at the start of a field.
_TO_LINE_END = rf'(?:[^"\n]++|(?<=[^,\r\n])"|"{QUOTED_TEXT}")*+\n'
_FIRST_LINE = re.compile(rf"[\r\n]*+(?:{_TO_LINE_END}|.+)".encode(), re.DOTALL)
_WHOLE_LINES = re.compile(f"(?:{_TO_LINE_END})*+".encode())
_REST_OF_LINE = re.compile(f'{QUOTED_TEXT}"{_TO_LINE_END}'.encode())


def read_parts(
    spark: SparkSession, location: str, known: DataFrame | None = None
) -> DataFrame:
    """Read a file, folder or glob as ``file_id``, ``file_name``, ``received_at`` and ``content``.

    Every file has at least one part. Files whose ``file_id`` is in ``known`` are skipped.
    """
    if not Folder(spark, location).exists():
        raise MissingInputError(f"no input at {location}")
    # A file that contains only a byte-order mark has no lines to split.
    max_bytes = max(
        int(spark.conf.get(PART_SIZE_SETTING, str(_DEFAULT_PART_SIZE))), len(BOM_UTF8)
    )
    all_files = spark.read.format("binaryFile").load(str(location))
    metadata = F.col("_metadata")
    needs_split = (metadata.file_size > max_bytes) | metadata.file_name.rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    num_nonempty, num_to_split = all_files.agg(
        F.count("*"), F.count_if(needs_split)
    ).first()
    new_files = None if known is None else listing.NewFiles(all_files, known)

    def select_new_files(files: DataFrame, extra_col: Column | str) -> DataFrame:
        file_id, *metadata_cols = listing.file_metadata_columns()
        return (
            new_files.read(files, *metadata_cols, extra_col)
            if new_files
            else files.select(file_id, *metadata_cols, extra_col)
        )

    parts = select_new_files(all_files.where(~needs_split), "content")
    if num_to_split:
        lines = spark.read.text(str(location), lineSep="\n").where(needs_split)
        large_files = select_new_files(all_files.where(needs_split), _file_hash())
        parts = parts.unionByName(
            _split_large_files(
                new_files.prune(lines) if new_files else lines, large_files
            )
        )
    if num_nonempty < listing.count_files(all_files):
        empty_files = listing.list_empty_files(all_files).withColumn(
            "content", F.lit(b"")
        )
        parts = parts.unionByName(
            empty_files.join(known, "file_id", "left_anti")
            if new_files
            else empty_files
        )
    return parts


def _split_large_files(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Split large files into parts. Only records that cross a block boundary are shuffled."""
    lines = _assign_fixed_blocks(scan)
    blocks, has_fragments = materialize_with_metric(
        _resolve_quote_states(lines), F.bool_or("ends_inside")
    )
    # Safe to broadcast: at most one small row per block, less than Spark holds to plan the scan.
    quote_states = F.broadcast(
        blocks.where("starts_inside").select("file", "block", "starts_inside")
    )
    segments = lines.join(quote_states, ["file", "block"], "left").mapInArrow(
        _pieces, _FRAGMENT_SCHEMA
    )
    if has_fragments:
        # Concatenating a file's fragments in order reassembles complete records.
        sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
        merged_text = (
            F.array_join(sorted_texts.cast("array<string>"), "")
            .cast("binary")
            .alias("text")
        )
        fragments = segments.where("NOT whole").groupBy("file")
        reassembled = fragments.agg(F.min("place").alias("place"), merged_text)
        segments = segments.where("whole").drop("whole").unionByName(reassembled)

    header = F.get(split_records(F.min_by("lead", "block").cast("string")), 0)
    headers = blocks.where(F.isnotnull("lead")).groupBy("file")
    headers = headers.agg(F.min("block").alias("header_block"), header.alias("header"))
    position = F.col("place")
    header_position = F.array("header_block", F.lit(1))
    with_header = F.concat(F.concat("header", F.lit("\n")).cast("binary"), "text")
    content = F.coalesce(F.when(position > header_position, with_header), "text").alias(
        "content"
    )
    parts = Lookup(files.join(headers, "file", "left"), ["file"]).join(segments)
    return (
        parts.where(position >= header_position)
        .select(*files.columns, content)
        .drop("file")
    )


def _assign_fixed_blocks(scan: DataFrame) -> DataFrame:
    """Tag each ``line`` with its ``file`` and ``block``, planning the input splits only once.

    Spark sizes blocks by the number of cores, which may change between two scans.
    """
    lines_jdf = scan.select(
        _file_hash(),
        F.col("_metadata.file_block_start").alias("block"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )._jdf
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines_jdf.rdd(), lines_jdf.schema()), spark
    )


def _resolve_quote_states(lines: DataFrame) -> DataFrame:
    """Determine whether each block ``starts_inside`` and ``ends_inside`` a quoted field.

    A task can't know its block's initial quote state, so it reports the end state for both cases.
    Folding these transitions in order, one row per block, gives the actual states.
    """

    def fold_transitions(transitions: Column | str) -> Column:
        return F.aggregate(
            transitions,
            F.lit(False),
            lambda state, end_states: end_states[state.cast("int")],
        )

    block_states = lines.mapInArrow(_scan_quote_states, _QUOTE_STATE_SCHEMA)
    running_transitions = F.collect_list("ends").over(
        Window.partitionBy("file").orderBy("block")
    )
    return block_states.withColumn("steps", running_transitions).select(
        *block_states.columns,
        fold_transitions(F.slice("steps", 1, F.size("steps") - 1)).alias(
            "starts_inside"
        ),
        fold_transitions("steps").alias("ends_inside"),
    )


def _file_hash() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
        "file"
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each block's columns except ``line``, and its lines concatenated into large chunks."""

    def iter_chunks() -> Iterator[tuple[dict, bytes]]:
        for batch in filter(len, batches):
            block_keys = np.column_stack([batch["file"], batch["block"]])
            offsets = [
                0,
                *np.flatnonzero((block_keys[1:] != block_keys[:-1]).any(axis=1)) + 1,
            ]
            block_lines = pa.ListArray.from_arrays(
                [*offsets, len(batch)], batch["line"]
            )
            blocks = batch.drop_columns("line").take(offsets).to_pylist()
            yield from zip(
                blocks, pc.binary_join(block_lines, b"").to_pylist(), strict=True
            )

    return (
        (block, map(itemgetter(1), group))
        for block, group in groupby(iter_chunks(), itemgetter(0))
    )


def _find_record_bounds(chunk: bytes, starts_in_quotes: bool) -> tuple[int, int] | None:
    """Return the span of a chunk's complete records, or None if the chunk is entirely mid-record."""
    if not starts_in_quotes:
        return _WHOLE_LINES.match(chunk).span()
    tail_match = _REST_OF_LINE.match(chunk)
    return tail_match and _WHOLE_LINES.match(chunk, tail_match.end()).span()


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's possible end states (``ends``) and first line (``lead``).

    ``ends`` holds whether the block ends in quotes when it starts outside and inside them, in order.
    """
    for block, chunks in _iter_blocks(batches):
        end_states, first_line = [False, True], None
        for chunk in chunks:
            first_line = first_line or _FIRST_LINE.match(chunk)
            spans = {
                state: _find_record_bounds(chunk, state) for state in set(end_states)
            }
            end_states = [
                not spans[state] or spans[state][1] < len(chunk) for state in end_states
            ]
        summary = pa.RecordBatch.from_pylist([block | {"ends": end_states}])
        yield summary.append_column(
            "lead", pa.array([first_line and first_line[0]], pa.binary())
        )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split blocks into segments that hold either complete records or a record fragment.

    ``place`` is [block, sequence number], counting from the block's first non-blank segment.
    """
    for block, chunks in _iter_blocks(batches):
        seq_num = 0
        for is_complete, text in _split_at_record_bounds(
            chunks, bool(block["starts_inside"])
        ):
            seq_num += bool(seq_num or text.strip(b"\r\n"))
            segment = {
                "place": [block["block"], seq_num],
                "whole": is_complete,
                "text": text,
            }
            yield pa.RecordBatch.from_pylist([{"file": block["file"]} | segment])


def _split_at_record_bounds(
    chunks: Iterator[bytes], starts_in_quotes: bool
) -> Iterator[tuple[bool, bytes]]:
    """Yield (is_complete, text) for a block's complete records and any fragment at either end."""
    buffer = b""
    for chunk in chunks:
        if not (span := _find_record_bounds(chunk, starts_in_quotes or bool(buffer))):
            buffer += chunk
            continue
        start, end = span
        if starts_in_quotes:
            yield from ((False, buffer + chunk[:start]), (True, chunk[start:end]))
        else:
            yield True, buffer + chunk[:end]
        buffer, starts_in_quotes = chunk[end:], False
    if buffer:
        yield False, buffer

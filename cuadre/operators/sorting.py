"""Distributed sorting for partitions too large to sort efficiently in a single task."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TARGET = "_target"


def repartition_and_sort(
    df: DataFrame, num_partitions: int, partition_id: Column, key: str, num_runs: int
) -> DataFrame:
    """Repartition by ``partition_id`` and sort each partition by ``key``.

    Equivalent to ``repartitionById`` followed by ``sortWithinPartitions``, but uses less memory.
    The sort is split across ``num_runs`` tasks, which emit compressed Arrow blocks. The task for
    each output partition only orders its blocks and deserializes them one at a time.
    """
    sorted_df = (
        df.withColumn(_TARGET, partition_id)
        # The row hash lets a hot key span several sorted runs.
        .repartitionByRange(
            num_runs, _TARGET, key, F.hash(*df.columns)
        ).sortWithinPartitions(_TARGET, key)
    )
    key_type = df.schema[key].dataType.simpleString()
    schema = f"target int, first {key_type}, last {key_type}, block binary"
    return (
        sorted_df.mapInArrow(partial(_serialize_batches, key), schema)
        .repartitionById(num_partitions, "target")
        .sortWithinPartitions("first", "last")
        .mapInArrow(_deserialize_batches, df.schema)
    )


def _serialize_batches(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for partition_id in batch[_TARGET].unique():
            sub_batch = batch.filter(
                pc.equal(batch[_TARGET], partition_id)
            ).drop_columns(_TARGET)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, sub_batch.schema, options=options) as writer:
                writer.write_batch(sub_batch)
            bounds = {"first": sub_batch[key][:1], "last": sub_batch[key][-1:]}
            block = [sink.getvalue().to_pybytes()]
            yield pa.record_batch(
                {"target": pa.repeat(partition_id, 1), **bounds, "block": block}
            )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())

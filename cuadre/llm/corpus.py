"""Corpus table definitions and helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.lookup import Lookup
from cuadre.session import configured
from cuadre.sources.inputs import Input
from cuadre.sources.scratch import materialize

DOCUMENTS = Input(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Input("labels", "doc_id bigint, quality int")
BENCHMARK = Input("benchmark", "item_id bigint, text string")
PAGES = Input("pages", "page_id bigint, url string, html string")

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.block.size": str(2**25),
    # Parallel column reads offer little benefit when the text column holds nearly all the bytes.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and ``text``, dropping null ids and replacing null text with empty strings."""
    return docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias(id_column),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def select_utf8_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Like :func:`select_texts`, but replace invalid UTF-8 with U+FFFD for safe decoding."""
    return select_texts(docs, id_column).withColumn("text", F.make_valid_utf8("text"))


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session for small Parquet and Arrow batches, preserving explicit settings.

    Spark's defaults suit narrow rows. Full documents lead to large buffers, some of them off-heap.
    """
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_partition_count(total_bytes: int, partition_bytes: int) -> int:
    """Return the number of partitions of about ``partition_bytes`` needed, at least one."""
    return max(1, math.ceil(total_bytes / partition_bytes))


def repartition_by_index(df: DataFrame, index_col: str, num_groups: int) -> DataFrame:
    """Repartition by an integer in ``[0, num_groups)`` that identifies equally sized groups.

    Hash partitioning on so few keys would cause skew, giving some tasks twice as many as others.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(shuffle_partitions, num_groups), index_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys``, dropping null ids and preserving all columns.

    ``excluded_keys`` has one column: document ids, or values of a custom join ``key``. The texts
    aren't shuffled as long as its measured size is small enough to broadcast.
    """
    key = F.col("doc_id").cast("bigint") if key is None else key
    keyed = docs.where(F.isnotnull("doc_id")).select(
        F.struct("*").alias("row"), key.alias("key")
    )
    return (
        Lookup(excluded_keys.toDF("key"), ["key"])
        .join(keyed, "left_anti")
        .select("row.*")
    )

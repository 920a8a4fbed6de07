"""Exact deduplication of a growing folder of documents using stateful streaming.

State is stored in RocksDB and never expires, so duplicates are detected however late they arrive.
The state contains no text. For each digest it stores the number of copies and two documents, each
as an id and a *locator* (file and row): the first one seen (the *witness*) and the one with the
largest id (the *keeper*). When a document matches a known digest, its text and the witness's are
fetched by locator and compared in full, so a hash collision never merges different texts.

This module uses only the DataFrame API; no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.errors import MissingInputError
from cuadre.llm.corpus import exclude_documents
from cuadre.operators.lookup import Lookup
from cuadre.session import configured
from cuadre.sources.inputs import file_stream
from cuadre.sources.listing import get_source_parquet_folder
from cuadre.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_location,
)
from cuadre.sources.store import Draft, Store, Table
from cuadre.streaming import runner

_LOCATOR_SCHEMA = "struct<file: bigint, row: bigint>"
_ARRIVALS = Table(
    "arrivals", f"digest binary, doc_id bigint, locator {_LOCATOR_SCHEMA}"
)
# State history for each digest. The row with the highest `copies` is the latest.
_STATES = Table(
    "states",
    f"digest binary, copies bigint, keeper struct<doc_id: bigint, locator: {_LOCATOR_SCHEMA}>",
)
# Hash collisions: documents whose text differs from the first one seen with the same digest.
_COLLISIONS = Table(
    "collisions", f"digest binary, locator {_LOCATOR_SCHEMA}, text string"
)

_STATE_STORE = "spark.sql.streaming.stateStore"
# Defaults; the session configuration takes precedence.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "128",
    # Prevent each partition's store from preallocating megabytes of disk even when nearly empty.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Files are pruned by path hash modulo this value, which bounds the list collected to the driver.
_FILE_BUCKETS = 2**16


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def start_dedup_stream(
    spark: SparkSession,
    source: str,
    location: str,
    interval: str | None = None,
    bytes_per_trigger: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start deduplicating the Parquet files at ``source``, writing the results to ``location``.

    With an ``interval`` the query runs indefinitely. Otherwise it stops after processing the
    available files, and a later call resumes with any new ones. Source files must not be moved or
    modified, because locators reference them. Texts are compared byte for byte, and null is treated
    as an empty string.
    """
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    documents = _select_with_locator(
        file_stream(spark, bytes_per_trigger).schema(schema).parquet(source)
    )
    arrivals = documents.select(
        digest(F.col("text")).alias("digest"), "doc_id", "locator"
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    timestamped = arrivals.withColumn("since", F.current_timestamp())
    states = timestamped.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("since", "doc_id", "locator")).alias("witness"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        state_updates = batch.where(F.isnotnull("copies"))
        new_docs = batch.where(F.isnull("copies")).select("digest", "doc_id", "locator")
        first_seen = state_updates.where(F.col("copies") > 1).select(
            "digest", "witness.locator"
        )
        source_df = _select_with_locator(
            draft.spark.read.schema(schema).parquet(source)
        )
        draft.append(_ARRIVALS, new_docs)
        draft.append(_STATES, state_updates)
        draft.append(
            _COLLISIONS, _find_hash_collisions(new_docs, first_seen, source_df)
        )

    settings = {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_CONF.items()
    }
    with configured(spark, settings):
        return runner.start(
            states.unionByName(arrivals, allowMissingColumns=True),
            location,
            [_ARRIVALS, _STATES, _COLLISIONS],
            apply_batch,
            interval,
            output_mode="update",
        )


def read_dedup_results(spark: SparkSession, location: str) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each processed document.

    The result also includes ``digest`` and ``locator``. Among identical texts, the document with
    the largest id is kept. Duplicate rows all count towards ``group_size``, but only one is kept.
    """
    store = Store(spark, location)
    arrivals = store.read(_ARRIVALS)
    collisions = store.read(_COLLISIONS)
    latest = (
        store.read(_STATES).groupBy("digest").agg(F.max(F.struct("copies", "keeper")))
    )
    # Materialize the states so they join as a plain table and Spark can split skewed digests.
    states = materialize(latest.toDF("digest", "state").select("digest", "state.*"))
    results = arrivals.join(states, "digest")
    if not collisions.isEmpty():
        colliding = collisions.select("digest").distinct()
        resolved = _resolve_hash_collisions(
            arrivals.join(colliding, "digest", "left_semi"), collisions
        )
        results = results.join(colliding, "digest", "left_anti").unionByName(resolved)
    return results.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        "digest",
        "locator",
    )


def run_dedup_once(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the files currently at ``source`` and return :func:`read_dedup_results`."""
    location = scratch_location(spark, "copies")
    # There is only one micro-batch, so executors can unload the state store after committing.
    with configured(spark, {f"{_STATE_STORE}.unloadOnCommit": "true"}):
        start_dedup_stream(spark, source, location).awaitTermination()
    return read_dedup_results(spark, location)


def drop_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by text, preserving all columns.

    A DataFrame that reads an entire Parquet folder is streamed in place. Any other input is first
    staged as Parquet.
    """
    spark = docs.sparkSession
    if not (source := get_source_parquet_folder(docs)):
        source = scratch_location(spark, "documents")
        docs.where(F.isnotnull("doc_id")).write.parquet(source)
    duplicates = run_dedup_once(spark, source).where(~F.col("kept"))
    source_df = spark.read.parquet(source)
    return exclude_documents(
        source_df, duplicates.select("locator"), _locator(source_df)
    )


def _locator(source_df: DataFrame) -> Column:
    meta = source_df.metadataColumn("_metadata")
    return F.struct(
        F.xxhash64(meta["file_path"]).alias("file"), meta["row_index"].alias("row")
    )


def _select_with_locator(source_df: DataFrame) -> DataFrame:
    return source_df.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        _locator(source_df).alias("locator"),
    ).where(F.isnotnull("doc_id"))


def _find_hash_collisions(
    new_docs: DataFrame, first_seen: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return new documents whose text differs from the first one seen with the same digest.

    Only files with a digest match are read.
    """
    hits = new_docs.join(first_seen.toDF("digest", "witness"), "digest")
    hits = hits.where(F.col("locator") != F.col("witness")).select("digest", "locator")
    file_bucket = F.pmod(F.col("locator.file"), F.lit(_FILE_BUCKETS))
    lookup = Lookup(
        hits.withColumn("is_hit", F.lit(True)).union(
            first_seen.withColumn("is_hit", F.lit(False))
        ),
        ["locator"],
    )
    buckets, expected_count = lookup.facts.agg(
        F.collect_set(file_bucket), F.count("*")
    ).first()
    fetched = lookup.join(source_df.where(file_bucket.isin(buckets)))
    fetched, fetched_count = materialize_with_metric(fetched, F.count("*"))
    if fetched_count < expected_count:
        raise MissingInputError(
            "texts can't be compared, because a file seen earlier is gone"
        )
    originals = fetched.where(~F.col("is_hit")).select(
        "digest", F.col("text").alias("original")
    )
    pairs = fetched.where("is_hit").join(originals, "digest")
    return pairs.where(F.col("text").cast("binary") != F.col("original").cast("binary"))


def _resolve_hash_collisions(arrivals: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup documents with colliding digests by text. Null represents the first-seen text."""
    texts = arrivals.join(collisions, ["digest", "locator"], "left").withColumn(
        "text", F.struct("text")
    )
    groups = texts.groupBy("digest", "text").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    )
    return texts.join(materialize(groups), ["digest", "text"]).drop("text")

"""Exactly-once writes of streaming micro-batches to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.errors import LocationInUseError
from cuadre.sources.scratch import materialize, releasing_scratch
from cuadre.sources.store import Draft, Retention, Table, publishing

# Every batch appends folders; a partition is compacted once its folder count exceeds this limit.
MAX_FOLDERS = 256
# Number of batches for which a running query retains superseded versions for active readers.
KEPT_VERSIONS_SETTING = "spark.cuadre.keptStreamVersions"
_DEFAULT_KEPT_VERSIONS = 100


def start(
    stream: DataFrame,
    location: str,
    tables: Sequence[Table],
    apply_batch: Callable[[Draft, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Create any missing tables and start a query that commits each micro-batch atomically.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops after
    processing all available data. The checkpoint is stored under ``location``.

    Spark may replay the last batch after a restart. The batch ID is committed with the tables, so
    a batch that was already applied is skipped. In ``complete`` mode the batch is always applied,
    since it is idempotent and must run for Spark to update its state store. The state store is
    also why an ``update`` batch is always materialized, once, to scratch storage.
    """
    retained_versions = stream.sparkSession.conf.get(
        KEPT_VERSIONS_SETTING, str(_DEFAULT_KEPT_VERSIONS)
    )
    retention = Retention(stream.sparkSession, location, int(retained_versions))

    @releasing_scratch()
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_key = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        if output_mode == "update":
            batch_df = materialize(batch_df)
        with publishing(spark, location) as draft:
            if output_mode == "complete" or draft.notes.get("last_batch") != batch_key:
                apply_batch(draft, batch_df)
                for table in tables:
                    draft.compact(table, MAX_FOLDERS)
                if draft.has_changes:
                    draft.notes["last_batch"] = batch_key
        retention.watch(draft)
        retention.purge()

    with publishing(stream.sparkSession, location) as initial_draft:
        table_names = [table.name for table in tables]
        if (
            initial_draft.notes.setdefault("streamed_tables", table_names)
            != table_names
        ):
            raise LocationInUseError(
                f"another streaming job keeps its tables at {location}"
            )
        initial_draft.create(*tables)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def add_to_totals(
    draft: Draft, table: Table, changes_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert into a table of exact sums and counts: add to existing groups and insert new ones."""
    totals_df = draft.read(table)
    sum_exprs = (
        F.sum(name).alias(name) for name in totals_df.columns if name not in keys
    )
    draft.replace(
        table, totals_df.unionByName(changes_df).groupBy(*keys).agg(*sum_exprs)
    )

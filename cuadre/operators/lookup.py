"""Lookup joins that handle skewed join keys.

Per-product and per-batch lookup tables grow with the data, so they can't always be broadcast, and
a plain shuffle join would send all rows of a best-selling product to one task.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from cuadre.sources.literals import literal_frame
from cuadre.sources.scratch import materialize, materialize_with_metric

BROADCAST_LIMIT_SETTING = "spark.cuadre.maxBroadcastBytes"
# Per-field overhead in a hash table, excluding variable-length data.
FIELD_BYTES = 24

_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_BUCKETS = 2**16
_MIN_ROWS_PER_SALT = 1024


class Lookup:
    """A lookup table with a flat schema and few rows per key, materialized once for repeated joins.

    Its uncompressed size is measured during materialization. Tables up to 64 MB are broadcast,
    unless the session disables broadcast joins. Larger tables use a shuffle join, with hot keys
    salted in proportion to their row counts. Join keys are compared with null-safe equality.

    Detecting hot keys takes an extra pass over the input. To skip it, set ``rows_per_key`` to a
    lookup column holding the approximate number of input rows that each lookup row will match.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rows_per_key: str | None = None
    ):
        self._keys = tuple(keys)
        self._rows_per_key = rows_per_key
        self.facts, size_bytes = materialize_with_metric(
            df, F.sum(_estimate_row_bytes(df))
        )
        self.is_small = not size_bytes or fits_broadcast(df.sparkSession, size_bytes)
        if not size_bytes:
            # Marking this side as empty lets Spark optimize the join away.
            self.facts = self.facts.where("false")

    def join(
        self, df: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table on the join keys and an optional extra condition.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        keys, lookup_df = self._keys, self.facts
        if self.is_small:
            lookup_df = F.broadcast(lookup_df)
        else:
            if salt_counts := self._salts(df):
                keys, (df, lookup_df) = (*keys, "_salt"), self._salted(df, salt_counts)
            # Without the hint, Spark would choose a join strategy based on the compressed size.
            lookup_df = lookup_df.hint("merge")
        key_aliases = {key: f"_fact_{key}" for key in keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        if condition is not None:
            conditions.append(condition)
        joined = df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how)
        return joined.drop(*key_aliases.values(), "_salt")

    def join_for_reuse(self, df: DataFrame) -> DataFrame:
        """Run a left :meth:`join`, materializing the result for reuse if it requires a shuffle."""
        joined = self.join(df, "left")
        return joined if self.is_small else materialize(joined)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(_BUCKETS))

    def _salts(self, df: DataFrame) -> dict[int, int]:
        """Return the salt count for each skewed hash bucket of join keys.

        The bucket count is fixed, which bounds the data collected here and broadcast later. A
        bucket gets one salt per twice the average bucket size, so the lookup table grows by at most
        50% on average and no salted key holds more than about 1/32,768 of a large input.
        """
        if self._rows_per_key:
            bucket_counts = self.facts.groupBy(self._bucket()).sum(self._rows_per_key)
        else:
            bucket_counts = df.groupBy(self._bucket()).count()
        sizes = dict(bucket_counts.collect())
        limit = max(2 * sum(sizes.values()) / _BUCKETS, _MIN_ROWS_PER_SALT)
        return {
            bucket: math.ceil(size / limit)
            for bucket, size in sizes.items()
            if size > limit
        }

    def _salted(
        self, df: DataFrame, salt_counts: dict[int, int]
    ) -> tuple[DataFrame, DataFrame]:
        """Assign one salt to each input row and replicate lookup rows across their key's salts."""
        skewed = literal_frame(
            df.sparkSession, salt_counts.items(), "_bucket bigint, _salts int"
        )

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            bucketed = side.withColumn("_bucket", self._bucket())
            joined = bucketed.join(F.broadcast(skewed), "_bucket", "left").fillna(
                {"_salts": 1}
            )
            return joined.select(*side.columns, salt.alias("_salt"))

        # The partition ID spreads exact duplicates and, unlike a random salt, is stable on retry.
        row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.col("_salts"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return with_salt(df, row_salt), with_salt(self.facts, all_salts)


def _estimate_row_bytes(df: DataFrame) -> Column:
    lengths = (
        F.zeroifnull(F.octet_length(field.name))
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    )
    return reduce(add, lengths, F.lit(FIELD_BYTES * len(df.columns)).cast("bigint"))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcasting is enabled and the uncompressed size is within the limit."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )

"""As-of join that matches each row to the version of its key in effect on the row's date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.lookup import Lookup

_RECENT_VERSIONS = 32


class AsOfTable:
    """A versioned table with one row per ``key`` and ``valid_from`` date, prepared for as-of joins.

    A range join compares a row with every version of its key. To bound that cost, only the most
    recent versions are joined on the key alone. Older versions are binned by each month they cover,
    with at most 31 per month. A separate lookup holds the cutoff date for the few keys that have
    older versions. A single range join then compares each row with at most 32 versions.
    """

    def __init__(self, versions: DataFrame, key: str):
        self._values = [name for name in versions.columns if name != key]
        newest_first = Window.partitionBy(key).orderBy(F.desc("valid_from"))
        covered_months = F.sequence(_month("valid_from"), _month("_last_day"))
        binned = (
            versions.withColumn(
                "_last_day", F.date_sub(F.lag("valid_from").over(newest_first), 1)
            )
            .withColumn(
                "_is_older", F.row_number().over(newest_first) > _RECENT_VERSIONS
            )
            .withColumn(
                "_month", F.explode_outer(F.when(F.col("_is_older"), covered_months))
            )
        )
        self._versions = Lookup(binned.drop("_is_older"), [key, "_month"])
        older = self._versions.facts.where(F.isnotnull("_month")).groupBy(key)
        self._long_histories = Lookup(
            older.agg(F.max("_last_day").alias("_older_until")), [key]
        )

    def join(self, df: DataFrame, date_col: str) -> DataFrame:
        """Left join each row to the single version in effect on its ``date_col``, if any."""
        binned = self._long_histories.join_for_reuse(df).withColumn(
            "_month", F.when(F.col(date_col) <= F.col("_older_until"), _month(date_col))
        )
        in_effect = F.col(date_col).between(
            F.col("valid_from"), F.coalesce("_last_day", date_col)
        )
        return self._versions.join(binned, "left", in_effect).select(
            *df.columns, *self._values
        )


def _month(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)

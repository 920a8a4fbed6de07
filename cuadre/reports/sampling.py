"""Sample sales for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import with_calendar
from cuadre.operators.ranking import top_per_group
from cuadre.reports.summaries import REGION_MONTH
from cuadre.schema import SALES_COLUMNS


def stratified_sample(sales: DataFrame, size: int = 30, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` sales per region and month, each with its sampling ``weight``.

    The rows with the lowest hashes are selected, so the same input and seed give the same sample
    regardless of row order. A different seed gives an independent sample.
    """
    stratified = with_calendar(sales).withColumn("stratum", F.struct(*REGION_MONTH))
    sort_keys = [F.xxhash64(F.lit(seed), *SALES_COLUMNS), *SALES_COLUMNS]
    weight = F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    return (
        top_per_group(stratified, REGION_MONTH, sort_keys, size)
        .join(stratified.groupBy("stratum").agg(weight), "stratum")
        .select(*SALES_COLUMNS, "anio", "mes", "weight")
    )

"""Product clustering by sales seasonality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import filter_dated_sales
from cuadre.sources.scratch import materialize


def seasonal_segments(
    sales: DataFrame, num_segments: int = 4, min_sales: int = 24, restarts: int = 3
) -> DataFrame:
    """Return each product's ``segment`` and its ``distance`` from the segment centroid.

    A product's profile is the fraction of its dated sales in each of the twelve calendar months.
    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    shares = (
        F.count_if(F.col("mes") == month) / F.count("*") for month in range(1, 13)
    )
    profiles = materialize(
        filter_dated_sales(sales)
        .groupBy("producto")
        .agg(F.count("*").alias("transacciones"), F.array(*shares).alias("profile"))
        .where(F.col("transacciones") >= min_sales)
    ).withColumn("features", array_to_vector("profile"))

    assigned = _with_segments(profiles, num_segments, restarts)
    centroids = assigned.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of products.
    return assigned.join(F.broadcast(centroids), "segment").select(
        "producto", "transacciones", "segment", distance.alias("distance")
    )


def _with_segments(df: DataFrame, k: int, restarts: int) -> DataFrame:
    profiles = sorted(
        row.profile for row in df.select("profile").distinct().take(k + 1)
    )
    if len(profiles) <= k:
        position = F.array_position(
            F.lit(profiles).cast("array<array<double>>"), F.col("profile")
        )
        return df.withColumn("segment", position.cast("int") - 1)
    models = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, predictionCol="segment").fit(df)
        for seed in range(restarts)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(df)

"""Device clustering by temperature mean and standard deviation, e.g. freezers versus rooms."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.models.fitting import fit_in_parallel
from heatsieve.storage.scratch import materialize

_FEATURES = ["avg_temperature", "stddev_temperature"]


def compute_device_profiles(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute the mean and population standard deviation of each device with enough readings."""
    return (
        readings.groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("avg_temperature"),
            F.stddev_pop("temperature").alias("stddev_temperature"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add `cluster_id` by running k-means on both features, scaled to unit variance.

    K-means can converge to a poor local optimum, so it runs with several seeds and the model with
    the lowest training cost is used.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="measures").transform(
        profiles
    )
    scaler = StandardScaler(inputCol="measures", outputCol="features").fit(assembled)
    scaled = scaler.transform(assembled)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id"
        ).fit(scaled)

    models = fit_in_parallel(profiles.sparkSession, fit_kmeans, num_runs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "cluster_id")

"""Cluster devices by their normalised daily load profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wattshed.plans.detail import NO_COUNTER_OVERFLOW, Detail
from wattshed.session import cached, map_concurrently
from wattshed.storage.scratch import materialize

NUM_CLUSTERS = 5

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_PROFILES_PER_TASK = 10_000


def build_load_profiles(detail: Detail) -> DataFrame:
    """Return mean energy per local hour, normalised to sum to 1, for each device with data in all 24 hours."""
    aggregates = {"readings": "count(*)", "sum_kwh": "sum(energy_kwh)"}
    return (
        detail.summarise(
            {"utc_hour": "hour(timestamp)"}, ["timezone_offset_hours"], aggregates
        )
        .groupBy(
            "device_id",
            expr("pmod(utc_hour + timezone_offset_hours, 24) AS local_hour"),
        )
        .agg(expr("sum(sum_kwh * copies) / sum(readings * copies) AS mean_kwh"))
        .groupBy("device_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(local_hour, mean_kwh))).mean_kwh AS means"
            ),
            expr("sum(mean_kwh) AS total"),
        )
        .where("size(means) = 24")
        .selectExpr("device_id", "transform(means, mean -> mean / total) AS profile")
    )


def cluster_profiles(profiles_df: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each profile a k-means ``cluster``.

    Initialisation depends on partitioning and row order. To keep the result deterministic, rows are
    partitioned and sorted by device ID, and features are rounded to remove floating-point noise.
    """
    shapes_df = materialize(profiles_df).withColumn(
        "shape", expr("transform(profile, share -> round(share, 9))")
    )
    device_count, shape_count = shapes_df.selectExpr(
        "count(*)", "count(DISTINCT shape)"
    ).first()
    if min(clusters, shape_count) < 2:
        return shapes_df.drop("shape").withColumn("cluster", lit(0))
    features_df = shapes_df.withColumn("features", array_to_vector("shape"))
    num_partitions = math.ceil(device_count / _PROFILES_PER_TASK)

    # K-means fails if initialisation finds fewer than k distinct centroids; each init step finds at least one.
    kmeans_params = {
        "k": min(clusters, shape_count),
        "initSteps": clusters - 1,
        "maxIter": 100,
        "tol": 1e-7,
    }
    with cached(
        features_df.repartition(num_partitions, "device_id").sortWithinPartitions(
            "device_id"
        )
    ) as training_df:

        def fit_model(seed: int) -> KMeansModel:
            return KMeans(seed=seed, predictionCol="cluster", **kmeans_params).fit(
                training_df
            )

        models = map_concurrently(profiles_df.sparkSession, fit_model, _SEEDS)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / device_count, 12)
    )
    return best_model.transform(features_df).drop("shape", "features")


def device_load_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster devices by their hourly usage pattern, regardless of total consumption."""
    detail = Detail.from_sources(spark, data_dir).where(NO_COUNTER_OVERFLOW)
    return cluster_profiles(build_load_profiles(detail), clusters)

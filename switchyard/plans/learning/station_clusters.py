"""Cluster stations by their time-of-day traffic profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from switchyard.operators.ordering import number_rows
from switchyard.operators.skew import lookup_join
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize, materialize_with_metrics

_BAND_HOURS = 4
_PROFILES_PER_TASK = 250_000
_MIN_TASKS = 4
_MAX_FIT_ATTEMPTS = 20


def cluster_stations(
    spark: SparkSession, source: Source, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster stations with k-means on ``profile``, the fraction of stops in each four-hour band.

    No cluster is empty. Fewer clusters are returned only if there are too few distinct profiles.
    """
    stations = materialize(_build_station_profiles(open_dataset(spark, source)))
    profiles, metrics = materialize_with_metrics(
        stations.groupBy("profile").count(), total=count("*")
    )
    if metrics["total"] <= clusters:
        cluster_ids = number_rows(
            profiles.drop("count"), ["profile"], "prediction", after=-1
        )
        clustered = lookup_join(stations, cluster_ids, "profile")
    else:
        clustered = _fit_kmeans(profiles, metrics["total"], clusters, seed).transform(
            _with_features(stations)
        )
    return clustered.selectExpr(
        *stations.columns, "CAST(prediction AS int) AS cluster_id"
    )


def _build_station_profiles(dataset: Dataset) -> DataFrame:
    fractions_sql = ", ".join(
        f"count_if(hour(arrival_time) DIV {_BAND_HOURS} = {band}) / count(*)"
        for band in range(24 // _BAND_HOURS)
    )
    return (
        dataset["route_data"]
        .dropna(subset=["station_id", "arrival_time"])
        .distinct()
        .groupBy("station_id")
        .agg(
            count("*").alias("total_stops"), expr(f"array({fractions_sql}) AS profile")
        )
        .join(dataset["stations"].select("station_id"), "station_id")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("profile"))


def _fit_kmeans(
    profiles: DataFrame, num_profiles: int, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means on distinct profiles weighted by station count, retrying if a cluster is empty."""
    # Initialization depends on partitioning, so partition by the data alone for reproducibility.
    num_partitions = max(_MIN_TASKS, math.ceil(num_profiles / _PROFILES_PER_TASK))
    points = _with_features(
        profiles.repartition(num_partitions, "profile").sortWithinPartitions("profile")
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            maxIter=100,
            tol=1e-3,
            seed=seed + attempt,
        )
        model = kmeans.setInitSteps(2 + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"the profiles are too alike to form {num_clusters} clusters")

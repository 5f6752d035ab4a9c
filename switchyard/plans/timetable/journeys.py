"""Travel time statistics between pairs of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from switchyard.functions.times import seconds_between
from switchyard.operators.calls import build_legs, get_routes_with_valid_times
from switchyard.operators.medians import exact_medians
from switchyard.sources.dataset import Source, open_dataset

_ENDPOINT_COLUMNS = ["departure_station_id", "arrival_station_id"]


def origin_destination_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return route and train counts and the min, median and max duration per origin-destination pair."""
    routes = open_dataset(spark, source)["routes"].dropna(subset=_ENDPOINT_COLUMNS)
    durations = get_routes_with_valid_times(routes, *_ENDPOINT_COLUMNS).withColumn(
        "seconds", seconds_between("departure_time", "arrival_time")
    )
    train_counts = (
        routes.where("arrival_time > departure_time")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(count_distinct("train_id").alias("total_trains"))
    )
    return (
        exact_medians(durations, _ENDPOINT_COLUMNS, "seconds", keys_from=routes)
        .join(train_counts, _ENDPOINT_COLUMNS)
        .selectExpr(
            *_ENDPOINT_COLUMNS,
            "count AS total_routes",
            "total_trains",
            "min AS min_seconds",
            "median AS median_seconds",
            "max AS max_seconds",
        )
    )


def leg_running_times(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate scheduled running times between consecutive stops for each pair of stations."""
    dataset = open_dataset(spark, source)
    return (
        build_legs(dataset["routes"], dataset["route_data"])
        .groupBy("from_station_id", "to_station_id")
        .agg(
            expr("count(*) AS legs"),
            expr("CAST(min(seconds) AS double) AS min_seconds"),
            expr("CAST(sum(seconds) AS double) / count(*) AS mean_seconds"),
            expr("CAST(max(seconds) AS double) AS max_seconds"),
        )
    )

"""Single-source shortest paths by number of rides, running time and arrival time.

``origin`` defaults to the station with the most stops. Each job returns all stations, with null for
unreachable ones. Paths may have any length, and pass only through known stations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit

from switchyard.functions.times import moment
from switchyard.operators.calls import get_valid_calls, build_legs
from switchyard.operators.graph import shortest_path_costs
from switchyard.operators.skew import lookup_join
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize


def fewest_rides(
    spark: SparkSession, source: Source, origin: int | None = None
) -> DataFrame:
    """Return the minimum number of rides needed to reach each station, ignoring scheduled times."""
    dataset = open_dataset(spark, source)
    route_calls = (
        _get_station_calls(dataset).select("route_id", "position", "node").dropna()
    )

    def expand_frontier(calls: DataFrame, frontier: DataFrame) -> DataFrame:
        """Board each route at its first frontier call, since all frontier nodes have equal cost."""
        boardings = materialize(
            lookup_join(calls, frontier, "node", "inner")
            .groupBy("route_id")
            .agg(F.min("position").alias("boarded_at"), expr("min(cost) + 1 AS cost"))
        )
        onward_calls = lookup_join(calls, boardings, "route_id", "inner").where(
            "position > boarded_at"
        )
        return onward_calls.select("node", "cost")

    return _compute_shortest_paths(
        dataset, origin, lit(0), route_calls, expand_frontier
    ).toDF("station_id", "rides")


def shortest_running_time(
    spark: SparkSession, source: Source, origin: int | None = None
) -> DataFrame:
    """Return the minimum running time to each station, using each leg's fastest run and no waits."""
    dataset = open_dataset(spark, source)
    fastest_legs = materialize(
        build_legs(dataset["routes"], dataset["route_data"])
        .groupBy(
            col("from_station_id").alias("node"), col("to_station_id").alias("target")
        )
        .agg(F.min("seconds").alias("seconds"))
    )
    valid_edges = lookup_join(
        fastest_legs,
        dataset["stations"].selectExpr("station_id AS target"),
        "target",
        "semi",
    )

    def expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
        return lookup_join(edges, frontier, "node", "inner").selectExpr(
            "target AS node", "CAST(cost + seconds AS decimal(28, 6)) AS cost"
        )

    costs = _compute_shortest_paths(
        dataset, origin, lit(0).cast("decimal(28, 6)"), valid_edges, expand_frontier
    )
    return costs.selectExpr(
        "node AS station_id", "CAST(cost AS double) AS running_seconds"
    )


def earliest_arrival(
    spark: SparkSession,
    source: Source,
    origin: int | None = None,
    start: str = "2025-02-01",
) -> DataFrame:
    """Return the earliest arrival time at each station for a journey beginning at ``start``.

    Assumes unlimited waiting time and instantaneous transfers.
    """
    dataset = open_dataset(spark, source)
    upcoming_calls = _get_station_calls(dataset).where(
        greatest("arrival_time", "departure_time") >= moment(start)
    )

    def expand_frontier(calls: DataFrame, frontier: DataFrame) -> DataFrame:
        """Board each route as early as possible, which reaches every stop a later boarding would."""
        boardings = materialize(
            lookup_join(calls, frontier, "node", "inner")
            .where("departure_time >= cost")
            .groupBy("route_id")
            .agg(F.min("departure_time").alias("boarded_at"))
        )
        onward_calls = lookup_join(calls, boardings, "route_id", "inner").where(
            "arrival_time > boarded_at"
        )
        return onward_calls.selectExpr("node", "arrival_time AS cost")

    costs = _compute_shortest_paths(
        dataset, origin, moment(start), upcoming_calls.drop("position"), expand_frontier
    )
    return costs.toDF("station_id", "reached_at")


def _get_station_calls(dataset: Dataset) -> DataFrame:
    calls = get_valid_calls(
        dataset["stations"], dataset["routes"], dataset["route_data"]
    )
    return calls.withColumnRenamed("station_id", "node")


def _compute_shortest_paths(
    dataset: Dataset,
    origin: int | None,
    initial_cost: Column,
    edges: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    nodes = dataset["stations"].selectExpr("station_id AS node")
    if origin is None:
        stop_counts = (
            dataset["route_data"].groupBy(col("station_id").alias("node")).count()
        )
        start_node = (
            nodes.join(stop_counts, "node", "left")
            .orderBy(desc("count"), "node")
            .limit(1)
        )
    else:
        start_node = nodes.where(col("node") == origin)
    return nodes.join(
        shortest_path_costs(start_node.withColumn("cost", initial_cost), edges, expand),
        "node",
        "left",
    )

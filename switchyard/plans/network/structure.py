"""Connected components and centrality of the station graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from switchyard.operators.calls import get_valid_calls
from switchyard.operators.graph import connected_components, page_rank
from switchyard.operators.skew import lookup_join
from switchyard.sources.dataset import Source, open_dataset
from switchyard.sources.scratch import materialize


def network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's connected component in the graph formed by routes and their stops.

    A component is identified by its smallest station id.
    """
    dataset = open_dataset(spark, source)
    stations = dataset["stations"]
    calls = get_valid_calls(stations, dataset["routes"], dataset["route_data"])
    route_stations = materialize(calls.selectExpr("route_id", "station_id AS one"))
    # Linking a route's stations to a single hub gives the same connectivity as linking all pairs.
    hubs = route_stations.groupBy("route_id").agg(F.min("one").alias("other"))
    edges = lookup_join(route_stations, hubs, "route_id", "inner")
    components = connected_components(stations.selectExpr("station_id AS node"), edges)
    return components.toDF("station_id", "network_id", "network_size")


def station_importance(
    spark: SparkSession, source: Source, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each station's PageRank, treating each route as an edge from origin to destination."""
    dataset = open_dataset(spark, source)
    nodes = dataset["stations"].selectExpr("station_id AS node")
    endpoints = dataset["routes"].selectExpr(
        "route_id", "departure_station_id AS source", "arrival_station_id AS target"
    )
    edges = (
        endpoints.where("source != target")
        .groupBy("source", "target")
        .agg(count_distinct("route_id").alias("weight"))
    )
    for join_key in ("source", "target"):
        edges = lookup_join(
            edges, nodes.toDF(join_key), join_key, "inner", keys_from=endpoints
        )
    return page_rank(nodes, materialize(edges), damping, tolerance).toDF(
        "station_id", "score"
    )

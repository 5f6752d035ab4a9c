"""Timetable views shared by several jobs.

A *call* is a route's visit to a station: its departure station, any stop, or its arrival station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from switchyard.functions.times import exact_seconds
from switchyard.operators.frames import union_all
from switchyard.operators.skew import split_by_hot_keys, can_broadcast, lookup_join
from switchyard.operators.windows import RunningMax, NearestNonNull, ordered_groups

# Stop numbers are 32-bit, so these sentinel positions sort before and after every stop.
_START, _END = -(1 << 32), 1 << 32


def get_routes_with_valid_times(routes: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct routes that arrive after they depart, with their times and ``columns``."""
    valid_routes = routes.where("arrival_time > departure_time")
    return valid_routes.select(
        "route_id", "departure_time", "arrival_time", *columns
    ).distinct()


def join_stops_to_routes(
    stops: DataFrame, route_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate stops and join them to a lookup table with one row per ``route_id``."""
    *hot_splits, non_hot_stops = split_by_hot_keys(stops, ["route_id"])
    # Split a large lookup table on the same keys, or Spark may reshuffle the stops to match its partitioning.
    lookups = (
        [route_lookup]
        if can_broadcast(route_lookup)
        else split_by_hot_keys(route_lookup, ["route_id"], keys_from=stops)
    )
    hot_joins = [
        lookup_join(split.distinct(), lookups[0], "route_id", how, keys_from=stops)
        for split in hot_splits
    ]
    return union_all(
        [*hot_joins, non_hot_stops.distinct().join(lookups[-1], "route_id", how)]
    )


def timed_stops(stops: DataFrame) -> DataFrame:
    """Return the distinct stops that have a non-null station and depart after they arrive."""
    return stops.where(
        "station_id IS NOT NULL AND departure_time > arrival_time"
    ).distinct()


def departures(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return ``station_id``, ``route_id`` and ``departure_time`` for route origins and stops.

    The result is not deduplicated, so callers can filter before an expensive ``distinct``.
    """
    origins = routes.select("departure_station_id", "route_id", "departure_time")
    return (
        stops.select("station_id", "route_id", "departure_time").union(origins).dropna()
    )


def get_valid_calls(
    stations: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the calls whose route and station both exist, with their ``position`` in the route."""
    matched_stops = lookup_join(
        stops, routes.select("route_id").distinct(), "route_id", "semi"
    )
    calls = _get_terminal_calls(routes).unionByName(_get_stop_calls(matched_stops))
    return lookup_join(
        calls, stations.select("station_id"), "station_id", "semi", keys_from=stops
    )


def build_legs(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive calls: ``from_station_id``, ``to_station_id``, ``seconds``.

    Stops with no matching route, a null stop number, or conflicting rows for the same key are skipped.
    A leg must have both station IDs and a positive duration.
    """
    value_columns = ["station_id", "arrival_time", "departure_time"]
    is_consistent_sql = " AND ".join(
        f"(count({name}) = 0 OR count({name}) = count(*) AND min({name}) = max({name}))"
        for name in value_columns
    )
    calls = (
        _get_terminal_calls(routes)
        .unionByName(_get_stop_calls(stops))
        .where("position IS NOT NULL")
    )
    unambiguous_calls = union_all(
        split.groupBy("route_id", "position")
        .agg(
            expr(is_consistent_sql).alias("agreed"),
            *(F.min(name).alias(name) for name in value_columns),
        )
        .where("agreed")
        for split in split_by_hot_keys(calls, ["route_id"])
    )
    windowed = ordered_groups(
        unambiguous_calls, ["route_id"], ["position"], keys_from=calls
    ).before(
        previous=NearestNonNull("struct(station_id, departure_time)"),
        has_route=RunningMax(f"position = {_START}"),
    )
    return (
        windowed.rows.where("has_route AND arrival_time > previous.departure_time")
        .select(
            col("previous.station_id").alias("from_station_id"),
            col("station_id").alias("to_station_id"),
            exact_seconds("previous.departure_time", "arrival_time").alias("seconds"),
        )
        .dropna()
    )


def _get_terminal_calls(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(
        "route_id",
        f"""stack(2, {_START}, departure_station_id, NULL, departure_time,
                     {_END}, arrival_station_id, arrival_time, NULL)
            AS (position, station_id, arrival_time, departure_time)""",
    )


def _get_stop_calls(stops: DataFrame) -> DataFrame:
    return stops.selectExpr(
        "route_id",
        "CAST(stop_number AS bigint) AS position",
        "station_id",
        "arrival_time",
        "departure_time",
    )

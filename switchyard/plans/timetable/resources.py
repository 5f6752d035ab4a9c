"""Train and crew utilization reports over distinct routes that arrive after they depart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence

from switchyard.functions.times import exact_seconds, month_start, seconds_between
from switchyard.operators.calls import get_routes_with_valid_times
from switchyard.operators.skew import repartition_unless_skewed
from switchyard.operators.windows import (
    RunningMax,
    NearestNonNull,
    RunningSum,
    ordered_groups,
)
from switchyard.sources.dataset import Source, open_dataset


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return routes whose train or crew is double-booked, with the number of overlapping routes.

    Running counts avoid a self-join: a route overlaps every route that starts before it ends,
    except itself and those that have ended by the time it starts.
    """
    resource_keys = ["resource", "resource_id"]
    bookings = (
        open_dataset(spark, source)["routes"]
        .where("arrival_time > departure_time")
        .selectExpr(
            "stack(2, 'train', train_id, 'crew', crew_id) AS (resource, resource_id)",
            "route_id",
            "departure_time",
            "arrival_time",
        )
        .dropna()
    )
    # End events sort before start events at the same timestamp, so back-to-back routes don't overlap.
    boundaries_expr = "stack(2, departure_time, 1, arrival_time, 0) AS (time, starts)"
    events = (
        repartition_unless_skewed(bookings, resource_keys)
        .distinct()
        .selectExpr(*resource_keys, "route_id", boundaries_expr)
    )
    ordered_events = ordered_groups(
        events, resource_keys, ["time", "starts", "route_id"], keys_from=bookings
    )
    return (
        ordered_events.before(
            started=RunningSum("starts"), ended=RunningSum("1 - starts")
        )
        .rows.groupBy("resource", "route_id", "resource_id")
        .agg(expr("sum(IF(starts = 1, -ended, started)) - 1 AS clashes"))
        .where("clashes > 0")
    )


def train_turnarounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route with its train's previous route and the turnaround time between them.

    ``same_station`` indicates whether the route departs from where the previous one arrived.
    """
    routes = open_dataset(spark, source)["routes"].where("train_id IS NOT NULL")
    valid_routes = get_routes_with_valid_times(
        repartition_unless_skewed(routes, ["train_id"]),
        "train_id",
        "departure_station_id",
        "arrival_station_id",
    )
    windowed = ordered_groups(
        valid_routes, ["train_id"], ["departure_time", "route_id"], routes
    ).before(
        previous=NearestNonNull("struct(route_id, arrival_time, arrival_station_id)")
    )
    return windowed.rows.select(
        "route_id",
        "train_id",
        col("previous.route_id").alias("previous_route_id"),
        seconds_between("previous.arrival_time", "departure_time").alias(
            "wait_seconds"
        ),
        expr("departure_station_id = previous.arrival_station_id AS same_station"),
    )


def crew_monthly_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked and duty hours per crew and month. Duty hours count overlapping time once."""
    routes = open_dataset(spark, source)["routes"].where("crew_id IS NOT NULL")
    valid_routes = get_routes_with_valid_times(
        repartition_unless_skewed(routes, ["crew_id"]), "crew_id"
    )
    windowed = ordered_groups(
        valid_routes, ["crew_id"], ["departure_time", "route_id"], routes
    ).before(busy_until=RunningMax("arrival_time"))
    first_month, last_month = (
        month_start(expr(time_expr)).cast("timestamp_ntz")
        for time_expr in ("departure_time", "arrival_time - INTERVAL 1 MICROSECOND")
    )
    months = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    monthly_intervals = windowed.rows.withColumn("month", explode(months)).selectExpr(
        "crew_id",
        "CAST(month AS date) AS month_start",
        "greatest(departure_time, month) AS begins",
        "least(arrival_time, month + INTERVAL 1 MONTH) AS ends",
        "busy_until",
    )
    # Exclude time already covered by routes that started earlier.
    duty_seconds = exact_seconds(
        "greatest(begins, busy_until)", "greatest(ends, busy_until)"
    )
    return monthly_intervals.groupBy("crew_id", "month_start").agg(
        count("*").alias("total_routes"),
        (F.sum(exact_seconds("begins", "ends")).cast("double") / 3600).alias(
            "booked_hours"
        ),
        (F.sum(duty_seconds).cast("double") / 3600).alias("duty_hours"),
    )

"""Row-level projections that format stored values for display. None requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from switchyard.functions.draws import round_to_integer, word_at
from switchyard.functions.times import add_hours, exact_seconds, seconds_between
from switchyard.schema import STATIONS, UNKNOWN_ADDRESS
from switchyard.sources.dataset import Source, open_dataset

# Russian timetable abbreviations for Monday to Sunday.
WEEKDAYS = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")


def station_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build a ``label`` such as ``Омск (№10)`` to disambiguate station names; null if the name is null."""
    stations_df = open_dataset(spark, source)["stations"]
    return stations_df.selectExpr(
        "station_id", "concat(name, ' (№', station_id, ')') AS label"
    )


def station_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's address, replacing the unknown-address placeholder with null."""
    known_address = when(col("address") != UNKNOWN_ADDRESS, col("address"))
    return open_dataset(spark, source)["stations"].select(
        "station_id", known_address.alias("address")
    )


def station_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's tax ID, its length and whether that length is valid."""
    length = F.length("inn")
    is_valid_length = length.isin(*STATIONS.column("inn").tax_id_lengths)
    return open_dataset(spark, source)["stations"].select(
        "station_id",
        "inn",
        length.alias("inn_length"),
        is_valid_length.alias("allowed"),
    )


def journey_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route row's duration in whole ``hours`` and ``minutes``, rounded down."""
    minutes = floor(exact_seconds("departure_time", "arrival_time") / 60).cast("bigint")
    durations_df = open_dataset(spark, source)["routes"].select(
        "route_id", minutes.alias("total")
    )
    return durations_df.selectExpr(
        "route_id", "floor(total / 60) AS hours", "total - 60 * hours AS minutes"
    )


def standing_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stop row's dwell time, rounded to the nearest minute."""
    minutes = round_to_integer(seconds_between("arrival_time", "departure_time") / 60)
    stops_df = open_dataset(spark, source)["route_data"]
    return stops_df.select("route_id", "stop_number", minutes.alias("minutes"))


def departure_weekdays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the departure day of the week for each route row."""
    weekday = word_at(WEEKDAYS, F.weekday(col("departure_time").cast("date")) + 1)
    routes_df = open_dataset(spark, source)["routes"]
    return routes_df.select("route_id", "departure_time", weekday.alias("weekday"))


def shifted_stops(spark: SparkSession, source: Source, hours: float = 2.5) -> DataFrame:
    """Return all stops with their arrival and departure times shifted forward by ``hours``."""
    shifted_times = {
        name: add_hours(col(name), hours) for name in ("arrival_time", "departure_time")
    }
    return open_dataset(spark, source)["route_data"].withColumns(shifted_times)

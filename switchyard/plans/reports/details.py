"""Drill-down queries that list the rows behind the counts in the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.skew import lookup_join
from switchyard.plans.reports.counts import get_station_names, filter_stations_by_name
from switchyard.sources.dataset import Source, open_dataset


def find_stations(
    spark: SparkSession, source: Source, name_filter: str = "узл_вая"
) -> DataFrame:
    """Return the stations that match ``name_filter``. The default pattern matches junctions."""
    return filter_stations_by_name(open_dataset(spark, source), name_filter)


def list_station_trains(
    spark: SparkSession, source: Source, name_filter: str = ""
) -> DataFrame:
    """Left join named stations to their trains; a station with no trains gets one row with nulls."""
    dataset = open_dataset(spark, source)
    stations = get_station_names(dataset, name_filter)
    trains = dataset["trains"].selectExpr(
        "station_id", "train_id", "name AS train_name"
    )
    # A left join cannot split skewed partitions on its right side, so union an anti and an inner join.
    unmatched = stations.join(
        trains.select("station_id").distinct(), "station_id", "anti"
    )
    return unmatched.unionByName(
        lookup_join(trains, stations, "station_id", "inner"), allowMissingColumns=True
    )


def list_staff_postings(
    spark: SparkSession, source: Source, name_filter: str = ""
) -> DataFrame:
    """Return staff with station and position names, excluding unnamed stations and unmatched rows."""
    dataset = open_dataset(spark, source)
    staff = dataset["staff"]
    station_staff = lookup_join(
        staff, get_station_names(dataset, name_filter), "station_id", "inner"
    )
    postings = lookup_join(
        station_staff, dataset["positions"], "position_id", "inner", keys_from=staff
    )
    return postings.select("station_name", "position_name", "inn", "full_name")


def list_departures(
    spark: SparkSession, source: Source, name_filter: str = ""
) -> DataFrame:
    """Return the distinct routes departing from named stations, with the station name."""
    dataset = open_dataset(spark, source)
    departures = dataset["routes"].selectExpr(
        "departure_station_id AS station_id", "route_id", "departure_time"
    )
    joined = lookup_join(
        departures.distinct(),
        get_station_names(dataset, name_filter),
        "station_id",
        "inner",
        departures,
    )
    return joined.select("station_id", "station_name", "route_id", "departure_time")

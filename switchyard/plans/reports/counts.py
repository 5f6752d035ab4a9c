"""The three standard reports: train, staff and departure counts per station name.

Stations are grouped by exact name, so stations that share a name are aggregated together.
``name_filter`` is a case-insensitive substring match with ``%`` and ``_`` as wildcards. Stations with
a null name are always excluded. Rows are sorted by count, and ties share a ``count_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from switchyard.functions.text import matches_search, normalize_for_search
from switchyard.operators.frames import union_all
from switchyard.operators.ordering import is_descending, rank_by_count
from switchyard.operators.skew import lookup_join
from switchyard.session import map_in_parallel
from switchyard.sources.dataset import Dataset, Source, open_dataset


def filter_stations_by_name(dataset: Dataset, name_filter: str) -> DataFrame:
    """Return the stations whose name is non-null and matches ``name_filter``."""
    named_stations = dataset["stations"].where("name IS NOT NULL")
    if not name_filter:
        return named_stations
    return named_stations.where(
        matches_search(normalize_for_search(col("name")), name_filter)
    )


def get_station_names(dataset: Dataset, name_filter: str = "") -> DataFrame:
    return filter_stations_by_name(dataset, name_filter).selectExpr(
        "station_id", "name AS station_name"
    )


def report_trains_per_station(
    spark: SparkSession,
    source: Source,
    name_filter: str = "",
    direction: str = "descending",
) -> DataFrame:
    """Count trains per station name, including stations with no trains."""
    dataset = open_dataset(spark, source)
    train_counts = dataset["trains"].groupBy("station_id").count()
    totals = (
        get_station_names(dataset, name_filter)
        .join(train_counts, "station_id", "left")
        .groupBy("station_name")
        .agg(expr("coalesce(sum(count), 0) AS total_trains"))
    )
    return _order_by_count(totals, direction)


def report_staff_by_position(
    spark: SparkSession,
    source: Source,
    name_filter: str = "",
    direction: str = "descending",
) -> DataFrame:
    """Count distinct employees, identified by tax number, per station name and position."""
    dataset = open_dataset(spark, source)
    staff = dataset["staff"].select("inn", "station_id", "position_id")
    station_staff = lookup_join(
        staff, get_station_names(dataset, name_filter), "station_id", "inner"
    )
    totals = (
        lookup_join(
            station_staff, dataset["positions"], "position_id", "inner", keys_from=staff
        )
        .groupBy("station_name", "position_name")
        .agg(count_distinct("inn").alias("total_staff"))
    )
    return _order_by_count(totals, direction)


def report_departures(
    spark: SparkSession,
    source: Source,
    name_filter: str = "",
    direction: str = "descending",
) -> DataFrame:
    """Count distinct departing routes per station name, omitting stations with no departures."""
    dataset = open_dataset(spark, source)
    departure_counts = (
        dataset["routes"]
        .groupBy(col("departure_station_id").alias("station_id"))
        .agg(count_distinct("route_id").alias("routes"))
    )
    totals = (
        get_station_names(dataset, name_filter)
        .join(departure_counts, "station_id")
        .groupBy("station_name")
        .agg(F.sum("routes").alias("total_routes"))
    )
    return _order_by_count(totals, direction)


def report_quietest_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the departures report in ascending order, with the fewest departures first."""
    return report_departures(spark, source, direction="ascending")


def run_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name_filter: str = "",
    direction: str = "descending",
) -> DataFrame:
    """Publish all three reports with the same filter and sort direction, and return their union.

    Each report is written to its own directory, sorted by count. All three are replaced atomically.
    """
    is_descending(direction)
    dataset = open_dataset(spark, source)
    jobs = {
        "trains": report_trains_per_station,
        "staff": report_staff_by_position,
        "departures": report_departures,
    }
    reports = map_in_parallel(
        spark, lambda job: job(spark, dataset, name_filter, direction), jobs.values()
    )
    tables = {f"{name}_report": report for name, report in zip(jobs, reports)}
    published = Dataset(spark).replace(**tables).publish(output)

    def read_labelled_report(name: str) -> DataFrame:
        report = published[f"{name}_report"]
        return report.withColumnRenamed(report.columns[-2], "total").withColumn(
            "report", lit(name)
        )

    combined = union_all(map(read_labelled_report, jobs)).fillna("", ["position_name"])
    return combined.select(
        "report", "station_name", "position_name", "total", "count_rank"
    )


def run_reports_for_pattern(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Call ``run_reports`` with the example name filter ``Л_Р``, sorted by ascending count."""
    return run_reports(spark, source, output, name_filter="Л_Р", direction="ascending")


def _order_by_count(totals: DataFrame, direction: str) -> DataFrame:
    """Sort and rank a report by its count, which must be the last column."""
    return rank_by_count(
        totals, totals.columns[-1], "count_rank", is_descending(direction)
    )

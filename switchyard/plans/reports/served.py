"""Serve batches of filtered reports from a precomputed store bucketed by station.

The store holds all station, train and staff rows, co-bucketed by ``station_id`` and denormalized with
the station name. Reports can therefore filter during the scan without joining on station, and a skewed
station can be read by multiple tasks. The store is a snapshot: rebuild it after the source changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    explode,
    lit,
    when,
)

from switchyard.functions.text import matches_search, normalize_for_search
from switchyard.operators.frames import union_all
from switchyard.operators.skew import lookup_join
from switchyard.plans.browsing.searches import iter_search_batches
from switchyard.plans.reports.counts import get_station_names
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.layouts import Layout


def build_station_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the station store, replacing any previous version, and return row counts per table."""
    store = _build_store(open_dataset(spark, source), output, buckets)
    return union_all(
        store[f"{name}_by_station"].selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in ("stations", "trains", "staff")
    )


def answer_station_reports(
    spark: SparkSession, source: Source, store: Source
) -> DataFrame:
    """Return the train and staff reports for each station name search in ``search_requests``.

    Filtering and totals match the standard reports, but are computed from ``store``.
    """
    requests = open_dataset(spark, source)["search_requests"]
    name_requests = requests.where("table_name = 'stations' AND column_name = 'name'")
    batches = [
        [search.search_text for search in batch]
        for batch in iter_search_batches(name_requests)
    ]
    reports = union_all(
        _compute_search_reports(open_dataset(spark, store), patterns)
        for patterns in batches or [[]]
    )
    results = reports.join(name_requests, "search_text")
    return results.select(
        "request_id", "report", "station_name", "position_name", "total"
    )


def serve_station_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the station store and run the source's search requests against it."""
    dataset = open_dataset(spark, source)
    return answer_station_reports(
        spark, dataset, _build_store(dataset, output, buckets)
    )


def _build_store(dataset: Dataset, output: str | None, buckets: int | None) -> Dataset:
    station_names = get_station_names(dataset)
    trains = dataset["trains"]
    staff = dataset["staff"]
    station_staff = lookup_join(staff, station_names, "station_id")
    store = Dataset(dataset.spark).replace(
        Layout.in_buckets("station_id", buckets, dataset["stations"], trains, staff),
        stations_by_station=dataset["stations"].withColumnRenamed(
            "name", "station_name"
        ),
        trains_by_station=lookup_join(trains, station_names, "station_id"),
        staff_by_station=lookup_join(
            station_staff, dataset["positions"], "position_id", keys_from=staff
        ),
    )
    return store.publish(output)


def _compute_search_reports(store: Dataset, patterns: Sequence[str]) -> DataFrame:
    """Aggregate once over all matching station names, then explode the totals by matching pattern."""
    conditions = [
        matches_search(normalize_for_search(col("station_name")), pattern)
        for pattern in patterns
    ]
    stations, trains, staff = (
        store[f"{name}_by_station"].where(
            array_contains(array(lit(False), *conditions), True)
        )
        for name in ("stations", "trains", "staff")
    )
    train_flags = stations.selectExpr("station_name", "0 AS trains").union(
        trains.selectExpr("station_name", "1")
    )
    train_counts = train_flags.groupBy("station_name").agg(
        F.sum("trains").alias("total")
    )
    grouped_staff = staff.dropna(subset="position_name").groupBy(
        "station_name", "position_name"
    )
    totals = union_all(
        [
            train_counts.selectExpr("'trains' AS report", "'' AS position_name", "*"),
            grouped_staff.agg(count_distinct("inn").alias("total")).selectExpr(
                "'staff' AS report", "*"
            ),
        ]
    )
    matched_patterns = array(*map(when, conditions, patterns)).cast("array<string>")
    return totals.withColumn("search_text", explode(matched_patterns)).dropna(
        subset="search_text"
    )

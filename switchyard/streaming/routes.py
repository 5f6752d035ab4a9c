"""Streaming job for routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans.reports.counts import get_station_names
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.streaming.runtime import read_feed, run_stream


def report_departures_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the route count and latest departure per station name in ``departures_report``."""
    dataset = open_dataset(spark, source)
    routes = read_feed(dataset, "routes", feed, files_per_batch)
    departures = routes.selectExpr(
        "route_id", "departure_station_id AS station_id", "departure_time"
    )

    def aggregate_departures(df: DataFrame, group_key: str) -> DataFrame:
        return df.groupBy(group_key).agg(
            F.sum("total_routes").alias("total_routes"),
            F.max("latest_departure").alias("latest_departure"),
        )

    def update(current: Dataset, batch: DataFrame) -> Dataset:
        deltas = batch.selectExpr(
            "station_id", "1 AS total_routes", "departure_time AS latest_departure"
        )
        batch_totals = aggregate_departures(deltas, "station_id").join(
            get_station_names(dataset), "station_id"
        )
        combined = current.append(departures_report=batch_totals.drop("station_id"))[
            "departures_report"
        ]
        return current.replace(
            departures_report=aggregate_departures(combined, "station_name")
        )

    stream = departures.where("station_id IS NOT NULL")
    result = run_stream(
        "departures_report",
        stream,
        Dataset(spark),
        update,
        output,
        every,
        distinct=True,
    )
    return result["departures_report"]

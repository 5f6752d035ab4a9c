"""Streaming jobs for stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from switchyard.functions.times import exact_seconds, seconds_between
from switchyard.operators.skew import (
    lookup_join,
    lookup_join_all,
    rows_with_keys,
    rows_without_keys,
)
from switchyard.schema import STOPS, ColumnSpec
from switchyard.session import map_in_parallel
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.layouts import Layout
from switchyard.sources.scratch import materialize
from switchyard.streaming.runtime import empty_like, read_feed, run_stream

_STOP_VIOLATION_SQL = """CASE
    WHEN stop_number IS NULL OR station_id IS NULL THEN 'not_null'
    WHEN departure_time <= arrival_time THEN 'time_order'
    WHEN in_routes IS NULL THEN 'unknown_route'
    WHEN in_stations IS NULL THEN 'unknown_station' END"""

_CALL_KEYS = ["route_id", "stop_number", "station_id", "arrival_time"]


def stop_validation_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Split incoming stops into ``accepted_stops`` and ``rejected_stops``; return the rejected rows.

    Each row is validated independently. Its ``reason`` is the first failed check: ``not_null``,
    ``time_order``, ``unknown_route`` or ``unknown_station``.
    """
    dataset = open_dataset(spark, source)

    def update(current: Dataset, batch: DataFrame) -> Dataset:
        def build_key_lookup(column: ColumnSpec) -> DataFrame:
            """Filter the parent table to the batch's keys to avoid shuffling it in every batch."""
            parent_keys = dataset[column.parent].select(column.name)
            matched_keys = rows_with_keys(
                parent_keys, batch.select(column.name)
            ).distinct()
            return materialize(
                matched_keys.withColumn(f"in_{column.parent}", lit(True))
            )

        stops = lookup_join_all(
            batch, map_in_parallel(spark, build_key_lookup, STOPS.foreign_keys)
        )
        validated = stops.selectExpr(*STOPS.names, f"{_STOP_VIOLATION_SQL} AS reason")
        return current.append(
            accepted_stops=validated.where("reason IS NULL").drop("reason"),
            rejected_stops=validated.where("reason IS NOT NULL"),
        )

    stream = read_feed(dataset, "route_data", feed, files_per_batch)
    return run_stream("stop_validation", stream, Dataset(spark), update, output, every)[
        "rejected_stops"
    ]


def station_traffic_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the distinct stop count and dwell time per station and day in ``daily_traffic``.

    The table is partitioned by day, and each batch rewrites only the affected partitions.
    """
    stops = read_feed(open_dataset(spark, source), "route_data", feed, files_per_batch)
    stream = stops.dropna(subset=["station_id", "arrival_time"])

    def to_traffic_deltas(batch: DataFrame) -> DataFrame:
        return batch.select(
            "station_id",
            col("arrival_time").cast("date").alias("arrival_day"),
            expr("1 AS total_stops"),
            expr("IF(departure_time > arrival_time, 1, 0) AS timed_stops"),
            greatest(exact_seconds("arrival_time", "departure_time"), lit(0)).alias(
                "standing_seconds"
            ),
        )

    def update(current: Dataset, batch: DataFrame) -> Dataset:
        deltas = to_traffic_deltas(batch)
        return current.rewrite(
            "daily_traffic",
            deltas,
            lambda df: _aggregate_daily_totals(df.union(deltas)),
        )

    start = Dataset(spark).replace(
        Layout("arrival_day", "day"),
        daily_traffic=to_traffic_deltas(empty_like(stream)),
    )
    totals = run_stream(
        "daily_traffic", stream, start, update, output, every, distinct=True
    )["daily_traffic"]
    return totals.withColumn("standing_seconds", col("standing_seconds").cast("double"))


def _aggregate_daily_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("station_id", "arrival_day").agg(
        F.sum("total_stops").alias("total_stops"),
        F.sum("timed_stops").alias("timed_stops"),
        F.sum("standing_seconds").cast("decimal(28, 6)").alias("standing_seconds"),
    )


def match_stops_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    route_feed: str | None = None,
    stop_feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Append each distinct stop within its route's time range to ``matched_stops``, with the train ID.

    A stop may arrive before or after its route. A stream-stream join would keep every stop in state
    indefinitely and send all stops of a route to one task. Instead, only stops whose route has not
    arrived are buffered, and they are matched with a skew-aware join. Buffered stops and routes are
    bucketed by ``route_id``, and each batch touches only the buckets for its own routes.
    """
    dataset = open_dataset(spark, source)
    routes = read_feed(dataset, "routes", route_feed, files_per_batch).selectExpr(
        "route_id",
        "train_id",
        "departure_time AS begins",
        "arrival_time AS ends",
        "true AS is_route",
    )
    stops = read_feed(dataset, "route_data", stop_feed, files_per_batch).select(
        *_CALL_KEYS
    )
    stream = routes.unionByName(
        stops.where("arrival_time IS NOT NULL"), allowMissingColumns=True
    )

    def update(current: Dataset, batch: DataFrame) -> Dataset:
        batch_keys = batch.select("route_id")
        if current.tables["seen_routes"].paths or current.tables["waiting_stops"].paths:
            # Materialize the keys once, since every lookup in the stored tables reuses them.
            batch_keys = materialize(batch_keys.distinct())
        new_routes = batch.where("is_route").select(*routes.columns)
        new_stops = batch.where("is_route IS NULL").select(*_CALL_KEYS)
        known_routes = rows_with_keys(
            current.near("seen_routes", batch_keys), batch_keys
        ).union(new_routes)
        buffered_stops = current.near("waiting_stops", batch_keys)
        pending_stops = rows_with_keys(buffered_stops, batch_keys).union(new_stops)
        joined = materialize(
            lookup_join(
                pending_stops,
                known_routes,
                "route_id",
                keys_from=buffered_stops.union(new_stops),
            )
        )
        matched = joined.where("arrival_time BETWEEN begins AND ends").select(
            *_CALL_KEYS,
            "train_id",
            seconds_between("begins", "arrival_time").alias("seconds_from_start"),
        )
        unmatched = joined.where("is_route IS NULL").select(*_CALL_KEYS)
        return (
            current.append(matched_stops=matched, seen_routes=new_routes)
            .compact("seen_routes")
            .rewrite(
                "waiting_stops",
                batch_keys,
                lambda df: rows_without_keys(df, batch_keys).union(unmatched),
            )
        )

    layout = Layout.in_buckets(
        "route_id", buckets, *([dataset["routes"]] if "routes" in dataset else [])
    )
    start = Dataset(spark).replace(
        layout, seen_routes=empty_like(routes), waiting_stops=empty_like(stops)
    )
    return run_stream(
        "matched_stops", stream, start, update, output, every, distinct=True
    )["matched_stops"]

"""Station-level reports: peak occupancy, departure boards and transfer connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, row_number, unix_date

from switchyard.functions.times import moment
from switchyard.operators.calls import departures, join_stops_to_routes, timed_stops
from switchyard.operators.skew import repartition_unless_skewed, lookup_join
from switchyard.operators.windows import NearestNonNull, RunningSum, ordered_groups
from switchyard.sources.dataset import Source, open_dataset

# Sort order for events with the same timestamp: window start, departure, window end.
_OPENS, _DEPARTS, _CLOSES = range(3)

_CALL_KEYS = ["station_id", "route_id"]
_SWEEP_PARTITION_KEYS = ["station_id", "period"]
_MINUTES_PER_DAY = 24 * 60


def station_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's peak number of concurrent trains and when it is first reached.

    A departure and an arrival with the same timestamp do not count as overlapping.
    """
    stops = open_dataset(spark, source)["route_data"].where("station_id IS NOT NULL")
    occupancy_deltas = (
        timed_stops(stops)
        .selectExpr(
            "station_id",
            "stack(2, arrival_time, 1, departure_time, -1) AS (time, step)",
        )
        .groupBy("station_id", "time")
        .agg(F.sum("step").alias("net"), expr("count_if(step > 0) AS arrivals"))
    )
    windowed = ordered_groups(occupancy_deltas, ["station_id"], ["time"], stops).before(
        standing=RunningSum("net")
    )
    return (
        windowed.rows.where("arrivals > 0")
        .groupBy("station_id")
        .agg(
            F.sum("arrivals").alias("total_stops"),
            expr("min(struct(-(standing + net) AS negated, time)) AS peak"),
        )
        .selectExpr(
            "station_id",
            "total_stops",
            "-peak.negated AS peak_trains",
            "peak.time AS peak_time",
        )
    )


def station_departure_board(
    spark: SparkSession, source: Source, at: str = "2025-04-01 06:00", places: int = 10
) -> DataFrame:
    """Return each station's next ``places`` departures as of ``at``, with train and destination."""
    dataset = open_dataset(spark, source)
    stations = dataset["stations"]
    routes = dataset["routes"]
    upcoming = departures(routes, dataset["route_data"]).where(
        col("departure_time") >= moment(at)
    )
    route_details = routes.select(
        "route_id", "train_id", "arrival_station_id"
    ).dropDuplicates(["route_id"])
    # Spark applies the limit map-side, so a hub station's reducer only gets each map task's top rows.
    station_window = Window.partitionBy("station_id").orderBy(
        "departure_time", "route_id"
    )
    board = (
        join_stops_to_routes(upcoming, route_details)
        .withColumn("place", row_number().over(station_window))
        .where(col("place") <= places)
        .join(stations.select("station_id"), "station_id")
    )
    for lookup_df in (
        dataset["trains"].selectExpr("train_id", "name AS train_name"),
        stations.selectExpr("station_id AS arrival_station_id", "name AS destination"),
    ):
        board = lookup_join(board, lookup_df, lookup_df.columns[0], keys_from=routes)
    return board.select(
        "station_id", "place", "route_id", "departure_time", "train_name", "destination"
    )


def transfer_connections(
    spark: SparkSession, source: Source, min_minutes: int = 10, max_minutes: int = 60
) -> DataFrame:
    """Return the connection count and earliest connection for each arriving route.

    A connection is a departure of another route within the transfer window. Window boundaries are
    sorted together with the station's departures and counted in one sweep-line pass, which avoids a
    range join of arrivals to departures. Each station is partitioned into one-day periods (longer
    if the window requires it) to spread hub stations across many tasks.
    """
    if min_minutes > max_minutes:
        raise ValueError("min_minutes must not be above max_minutes")
    dataset = open_dataset(spark, source)
    departures_df = departures(dataset["routes"], dataset["route_data"])
    windows = _build_transfer_windows(dataset["routes"], min_minutes, max_minutes)
    period_days = 1 + (max_minutes - min_minutes) // _MINUTES_PER_DAY

    # The sweep and the lookup of each route's own departures reuse the same shuffle.
    distinct_departures = _filter_not_null(departures_df).distinct()
    markers = _build_window_events(
        windows, distinct_departures, period_days, keys_from=departures_df
    )
    events = markers.selectExpr("*", "true AS is_mark").union(
        _build_departure_events(distinct_departures, period_days).selectExpr(
            "*", "false AS is_mark"
        )
    )
    raw_events = _build_window_boundaries(windows, period_days).union(
        _build_departure_events(departures_df, period_days)
    )
    by_period = repartition_unless_skewed(
        events, _SWEEP_PARTITION_KEYS, keys_from=raw_events
    )
    windowed = ordered_groups(
        by_period,
        _SWEEP_PARTITION_KEYS,
        ["time", "kind", "route_id", "is_mark"],
        keys_from=raw_events,
    ).after(
        later=RunningSum("IF(is_mark, 0, 1)"),
        next=NearestNonNull("IF(is_mark, NULL, struct(time, route_id))"),
    )
    count_delta_expr = (
        f"CASE kind WHEN {_OPENS} THEN later WHEN {_CLOSES} THEN -later ELSE -1 END"
    )
    return (
        windowed.rows.where("is_mark")
        .groupBy("route_id", "station_id")
        .agg(
            expr(f"sum({count_delta_expr}) AS connections"),
            expr("min(IF(next.route_id != route_id, next, NULL)) AS onward"),
        )
        .selectExpr(
            "route_id",
            "station_id",
            "connections",
            "IF(connections > 0, onward.route_id, NULL) AS next_route_id",
            "IF(connections > 0, onward.time, NULL) AS next_departure",
        )
    )


def _build_transfer_windows(
    routes: DataFrame, min_minutes: int, max_minutes: int
) -> DataFrame:
    """Return each route's transfer window as ``opens`` and ``closes``. May contain duplicates."""
    return _filter_not_null(
        routes.selectExpr(
            "arrival_station_id AS station_id",
            "route_id",
            f"arrival_time + INTERVAL {min_minutes:d} MINUTES AS opens",
            f"arrival_time + INTERVAL {max_minutes:d} MINUTES AS closes",
        )
    )


def _build_window_events(
    windows: DataFrame, departures_df: DataFrame, period_days: int, keys_from: DataFrame
) -> DataFrame:
    """Build marker events for each route's window boundaries and its own departures in the window.

    A route's own departures are not connections, so each is subtracted from the count and the search
    for the earliest connection resumes after it. ``departures_df`` must be deduplicated.
    """
    # Unlike dropDuplicates, this avoids a hash table by reusing the sort that the join already needs.
    windows = (
        windows.groupBy(*_CALL_KEYS)
        .agg(expr("first(struct(opens, closes)) AS span"))
        .select(*_CALL_KEYS, "span.*")
    )
    own_departures = lookup_join(
        departures_df, windows, _CALL_KEYS, "inner", keys_from
    ).where("departure_time BETWEEN opens AND closes")
    return _build_window_boundaries(windows, period_days).union(
        _build_departure_events(own_departures, period_days)
    )


def _build_window_boundaries(windows: DataFrame, period_days: int) -> DataFrame:
    """Build the start and end events of each transfer window.

    A window that extends into the next period gets a second start event there, which sorts before
    all of that period's departures.
    """
    boundaries_expr = f"""stack(3, opens, {_OPENS}, first, opens, {_OPENS}, nullif(last, first), closes, {_CLOSES}, last)
        AS (time, kind, period)"""
    with_periods = windows.withColumns(
        {
            "first": _period_index("opens", period_days),
            "last": _period_index("closes", period_days),
        }
    )
    return with_periods.selectExpr(*_CALL_KEYS, boundaries_expr).where(
        "period IS NOT NULL"
    )


def _build_departure_events(departures_df: DataFrame, period_days: int) -> DataFrame:
    events = departures_df.selectExpr(
        *_CALL_KEYS, "departure_time AS time", f"{_DEPARTS} AS kind"
    )
    return events.withColumn("period", _period_index("time", period_days))


def _period_index(time_column: str, period_days: int) -> Column:
    return floor(unix_date(col(time_column).cast("date")) / period_days)


def _filter_not_null(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null.

    Unlike ``dropna``, this matches the filter Spark infers for a join, so joined and unjoined uses
    of the result share a shuffle.
    """
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in df.columns))

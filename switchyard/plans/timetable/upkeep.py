"""Publishing, copying, archiving and auditing the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from switchyard.functions.times import add_hours, moment, month_label
from switchyard.operators.calls import join_stops_to_routes
from switchyard.operators.frames import union_all
from switchyard.operators.ids import last_ids, record_last_ids
from switchyard.operators.ordering import number_rows
from switchyard.operators.rules import explode_foreign_keys
from switchyard.operators.skew import lookup_join
from switchyard.operators.windows import RunningMax, ordered_groups
from switchyard.schema import ROUTES, STOPS
from switchyard.sources.dataset import Dataset, Source, open_dataset, publish_table
from switchyard.sources.layouts import Layout
from switchyard.sources.scratch import materialize, materialize_with_metrics

_STOP_SORT_COLUMNS = ["stop_number", "arrival_time", "departure_time", "station_id"]
_STOP_ENTRY_FIELDS = [
    "stop_number",
    "station_id",
    "station_name",
    "arrival_time",
    "departure_time",
]


def route_timetable(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each route with IDs resolved to names and a sorted array of its distinct ``stops``.

    Null or unmatched IDs produce null names, so no route is dropped. A route's stops are collected
    into a single array, so they must fit in one row.
    """
    dataset = open_dataset(spark, source)
    routes = dataset["routes"]
    stops = dataset["route_data"]
    station_names = dataset["stations"].select("station_id", "name")

    matched_stops = join_stops_to_routes(stops, routes.select("route_id").distinct())
    named_stops = lookup_join(
        matched_stops,
        station_names.toDF("station_id", "station_name"),
        "station_id",
        keys_from=stops,
    )
    # sort_array puts nulls first, so precede each field with an IS NULL flag to sort them last.
    sort_fields = ", ".join(f"{name} IS NULL, {name}" for name in _STOP_SORT_COLUMNS)
    entry_fields = ", ".join(f"stop.{name} AS {name}" for name in _STOP_ENTRY_FIELDS)
    sorted_stops_expr = f"sort_array(collect_list(struct({sort_fields}, station_name)))"
    stop_lists = named_stops.groupBy("route_id").agg(
        expr(f"transform({sorted_stops_expr}, stop -> struct({entry_fields})) AS stops")
    )

    route_times = routes.select("route_id", *ROUTES.time_order).dropDuplicates(
        ["route_id"]
    )
    named_routes = _lookup_route_names(dataset)
    timetable = (
        route_times.join(named_routes, "route_id", "left")
        .join(stop_lists, "route_id", "left")
        .selectExpr(
            *named_routes.columns,
            *ROUTES.time_order,
            "coalesce(stops, array()) AS stops",
        )
    )
    return publish_table("timetable", timetable, output)


def _lookup_route_names(dataset: Dataset) -> DataFrame:
    """Resolve each route's five foreign keys to names in a single lookup join."""
    trains = lookup_join(dataset["trains"], dataset["train_types"], "train_type_id")
    lookup_df = union_all(
        [
            trains.selectExpr(
                "'trains' AS parent_table", "train_id AS id", "name", "type_name"
            ),
            dataset["crews"].selectExpr(
                "'crews' AS parent_table", "crew_id AS id", "crew_name AS name"
            ),
            dataset["stations"].selectExpr(
                "'stations' AS parent_table", "station_id AS id", "name"
            ),
        ]
    )
    output_columns = {
        "train_name": ("train_id", "name"),
        "type_name": ("train_id", "type_name"),
        "crew_name": ("crew_id", "name"),
        **{
            f"{role}_station": (f"{role}_station_id", "name")
            for role in ("owner", "departure", "arrival")
        },
    }
    resolved_keys = lookup_join(
        explode_foreign_keys(dataset["routes"], ROUTES, "route_id"),
        lookup_df,
        ["parent_table", "id"],
        "inner",
    )
    pivot_exprs = (
        f"max(IF(column_name = '{key}', {value}, NULL)) AS {name}"
        for name, (key, value) in output_columns.items()
    )
    return resolved_keys.groupBy("route_id").agg(*map(expr, pivot_exprs))


def copy_timetable(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    shift_hours: float = 4368.5,
) -> DataFrame:
    """Append a time-shifted copy of every route that arrives after it departs, including its stops.

    Returns the new routes. Their IDs are assigned in departure order, after the last route ID.
    """
    dataset = open_dataset(spark, source)
    shifted_times = {
        name: add_hours(col(name), shift_hours) for name in ROUTES.time_order
    }
    last_id = last_ids(dataset, [ROUTES])["routes"]
    source_routes = dataset["routes"].where("arrival_time > departure_time").distinct()
    numbered_routes = number_rows(
        source_routes.withColumnRenamed("route_id", "source_route_id"),
        by=["departure_time"],
        name="route_id",
        ties_by=["source_route_id"],
        after=last_id,
    )
    new_routes, metrics = materialize_with_metrics(
        numbered_routes.withColumns(shifted_times), added=count("*")
    )

    id_mapping = new_routes.selectExpr(
        "source_route_id AS route_id", "route_id AS new_id"
    )
    new_stops = (
        join_stops_to_routes(dataset["route_data"], id_mapping)
        .withColumns({"route_id": col("new_id"), **shifted_times})
        .select(*STOPS.names)
    )
    updated = dataset.append(
        routes=new_routes.select(*ROUTES.names), route_data=new_stops
    )
    published = record_last_ids(
        updated, {"routes": last_id + metrics["added"]}
    ).publish(output)

    stop_stats = (
        published.last_written("route_data")
        .groupBy("route_id")
        .agg(
            count("*").alias("stops_copied"),
            F.min("arrival_time").alias("first_stop_arrival"),
        )
    )
    return (
        new_routes.select(
            "route_id", "source_route_id", "departure_time", "arrival_time"
        )
        .join(stop_stats, "route_id", "left")
        .fillna(0, ["stops_copied"])
    )


def archive_old_routes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2025-04-01",
) -> DataFrame:
    """Move routes that arrived before ``cutoff``, and their stops, to an archive partitioned by month.

    The live tables, ``archived_routes`` and ``archived_stops`` are updated atomically, so a row is
    always either live or archived. Returns row counts per store and month from the published data.
    """
    dataset = open_dataset(spark, source)
    routes = dataset["routes"].distinct()
    arrival_month = month_label(col("arrival_time")).alias("arrival_month")
    should_archive = (col("arrival_time") < moment(cutoff)).eqNullSafe(True)
    archive_months = (
        dataset["routes"]
        .where(should_archive)
        .select("route_id", arrival_month)
        .distinct()
    )
    stops = materialize(
        join_stops_to_routes(dataset["route_data"], archive_months, "left")
    )
    published = (
        record_last_ids(dataset, last_ids(dataset, [ROUTES]))
        .replace(
            routes=routes.where(~should_archive),
            route_data=stops.where("arrival_month IS NULL").select(*STOPS.names),
        )
        .append(
            Layout("arrival_month", "value"),
            archived_routes=routes.where(should_archive).select("*", arrival_month),
            archived_stops=stops.where("arrival_month IS NOT NULL"),
        )
        .publish(output)
    )

    live_routes = published["routes"].select("route_id", arrival_month)
    live_stop_counts = published["route_data"].groupBy("route_id").count()
    row_counts = union_all(
        [
            published["archived_routes"].selectExpr(
                "'archive' AS store", "arrival_month", "1 AS routes"
            ),
            published["archived_stops"].selectExpr(
                "'archive' AS store", "arrival_month", "1 AS stops"
            ),
            live_routes.selectExpr("'live' AS store", "arrival_month", "1 AS routes"),
            live_stop_counts.join(live_routes, "route_id", "left").selectExpr(
                "'live' AS store", "arrival_month", "count AS stops"
            ),
        ]
    )
    return (
        row_counts.fillna({"arrival_month": "unknown", "routes": 0, "stops": 0})
        .groupBy("store", "arrival_month")
        .agg(F.sum("routes").alias("route_rows"), F.sum("stops").alias("stop_rows"))
    )


def stop_sequence_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count stop sequence anomalies per route. These are warnings, not constraint violations.

    ``missing_numbers`` are gaps in the numbering, ``outside_span`` stops fall before the route's
    departure or after its arrival, and ``out_of_order`` stops arrive before an earlier stop departs.
    """
    dataset = open_dataset(spark, source)
    stops = dataset["route_data"].where("stop_number IS NOT NULL")
    route_spans = dataset["routes"].selectExpr(
        "route_id", "departure_time AS begins", "arrival_time AS ends"
    )
    outside_span_expr = (
        "least(arrival_time, departure_time) < begins"
        " OR greatest(arrival_time, departure_time) > ends"
    )
    stops_with_spans = join_stops_to_routes(
        stops, route_spans.dropDuplicates(["route_id"])
    )
    # Within a stop number, arrivals sort first, so they are only compared with earlier stops' departures.
    events = stops_with_spans.selectExpr(
        "route_id",
        "stop_number",
        "station_id",
        f"stack(2, false, arrival_time, {outside_span_expr}, true, departure_time, false)"
        " AS (departs, time, outside)",
    )
    sort_columns = ["stop_number", "departs", "time", "station_id"]
    windowed = ordered_groups(
        events, ["route_id"], sort_columns, keys_from=stops
    ).before(
        last_departure=RunningMax("IF(departs, time, NULL)"),
        last_number=RunningMax("stop_number"),
    )
    distinct_count_expr = "count_if(stop_number > greatest(last_number, 0))"
    return (
        windowed.rows.groupBy("route_id")
        .agg(
            expr(
                f"greatest(max(stop_number), 0) - {distinct_count_expr} AS missing_numbers"
            ),
            expr("count_if(outside) AS outside_span"),
            expr("count_if(NOT departs AND time < last_departure) AS out_of_order"),
        )
        .where("greatest(missing_numbers, outside_span, out_of_order) > 0")
    )

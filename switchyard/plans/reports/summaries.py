"""Summary reports on stations, the fleet and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number

from switchyard.functions.times import month_start
from switchyard.operators.frames import create_literal_df, union_all
from switchyard.operators.skew import lookup_join
from switchyard.plans.reports.counts import get_station_names
from switchyard.sources.dataset import Source, open_dataset
from switchyard.sources.scratch import materialize_with_metrics

# Russian public holidays, keyed by (month, day).
HOLIDAYS = {
    (1, 1): "Новый год",
    (1, 7): "Рождество",
    (2, 23): "День защитника Отечества",
    (3, 8): "Международный женский день",
    (5, 1): "Праздник Весны и Труда",
    (5, 9): "День Победы",
    (6, 12): "День России",
    (11, 4): "День народного единства",
}

# Foreign keys to stations, as {table: {overview count column: foreign key column}}.
_STATION_REFERENCES = {
    "trains": {"train_rows": "station_id"},
    "staff": {"staff_rows": "station_id"},
    "route_data": {"stop_rows": "station_id"},
    "routes": {
        "owned_routes": "owner_station_id",
        "departing_routes": "departure_station_id",
        "arriving_routes": "arrival_station_id",
    },
}


def station_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct referencing rows per station and foreign key; flag unreferenced stations as deletable."""
    dataset = open_dataset(spark, source)

    def unpivot_references(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{label}', {column}"
            for label, column in _STATION_REFERENCES[table].items()
        )
        stack_sql = f"stack({len(_STATION_REFERENCES[table])}, {stack_args}) AS (use, station_id)"
        return dataset[table].distinct().selectExpr(stack_sql)

    count_columns = [
        label for references in _STATION_REFERENCES.values() for label in references
    ]
    counts = (
        union_all(map(unpivot_references, _STATION_REFERENCES))
        .groupBy("station_id")
        .agg(*(expr(f"count_if(use = '{name}') AS {name}") for name in count_columns))
    )
    return (
        dataset["stations"]
        .join(counts, "station_id", "left")
        .selectExpr(
            "station_id",
            "name",
            *count_columns,
            f"{count_columns[0]} IS NULL AS deletable",
        )
        .fillna(0, count_columns)
    )


def report_fleet_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count trains, idle trains and routes by station name and type, with subtotals and a grand total."""
    dataset = open_dataset(spark, source)
    trains = dataset["trains"]
    route_counts = (
        dataset["routes"]
        .groupBy("train_id")
        .agg(count_distinct("route_id").alias("runs"))
    )
    fleet_counts = (
        trains.join(route_counts, "train_id", "left")
        .groupBy("station_id", "train_type_id")
        .agg(
            expr("count(*) AS total_trains"),
            expr("count_if(runs IS NULL) AS idle_trains"),
            expr("coalesce(sum(runs), 0) AS total_routes"),
        )
    )
    with_type_names = lookup_join(
        fleet_counts, dataset["train_types"], "train_type_id", "inner", keys_from=trains
    )
    measures = fleet_counts.columns[2:]
    return (
        with_type_names.join(get_station_names(dataset), "station_id")
        .cube("station_name", "type_name")
        .agg(
            expr(
                "array('station_type', 'station', 'type', 'all')[grouping_id()] AS level"
            ),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("level", "station_name", "type_name", *measures)
        .fillna("")
    )


def top_stations_by_month(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each month's top station names by departures, with their share of the monthly total."""
    dataset = open_dataset(spark, source)
    monthly_counts = (
        dataset["routes"]
        .where("departure_time IS NOT NULL")
        .groupBy(
            month_start(col("departure_time")).alias("month_start"),
            col("departure_station_id").alias("station_id"),
        )
        .agg(count_distinct("route_id").alias("routes"))
        .join(get_station_names(dataset), "station_id")
        .groupBy("month_start", "station_name")
        .agg(F.sum("routes").alias("total_routes"))
    )
    # Spark applies the window group limit map-side, so only each task's top rows per month are shuffled.
    window = Window.partitionBy("month_start").orderBy(
        desc("total_routes"), "station_name"
    )
    top_stations = monthly_counts.withColumn("place", row_number().over(window)).where(
        col("place") <= places
    )
    totals = monthly_counts.groupBy("month_start").agg(
        F.sum("total_routes").alias("all_routes")
    )
    return top_stations.join(totals, "month_start").selectExpr(
        "month_start",
        "place",
        "station_name",
        "total_routes",
        "total_routes / all_routes AS share",
    )


def daily_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct routes per day from the first departure to the last, numbering days from 1.

    Counts are joined to a generated date spine, so days with no departures are included.
    """
    routes = open_dataset(spark, source)["routes"].where("departure_time IS NOT NULL")
    daily_counts, bounds = materialize_with_metrics(
        routes.groupBy(expr("unix_date(date(departure_time)) AS epoch_day")).agg(
            count_distinct("route_id").alias("routes")
        ),
        first=expr("coalesce(min(epoch_day), 0)"),
        last=expr("coalesce(max(epoch_day), -1)"),
    )
    day_numbers = spark.range(1, bounds["last"] - bounds["first"] + 2)
    date_spine = day_numbers.selectExpr(
        "id AS day_number", f"int(id - 1 + {bounds['first']}) AS epoch_day"
    )
    return date_spine.join(daily_counts, "epoch_day", "left").selectExpr(
        "day_number",
        "date_from_unix_date(epoch_day) AS day",
        "coalesce(routes, 0) AS total_routes",
    )


def holiday_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct routes departing on a public holiday, with the crew and holiday name."""
    holiday_rows = (
        {"month": month, "day": day, "holiday": name}
        for (month, day), name in HOLIDAYS.items()
    )
    holidays = create_literal_df(
        spark, holiday_rows, "month int, day int, holiday string"
    )
    join_condition = expr("month(departure_time) = month AND day(departure_time) = day")
    routes = open_dataset(spark, source)["routes"].join(holidays, join_condition)
    return routes.select("route_id", "crew_id", "departure_time", "holiday").distinct()

"""Partition tables so common lookups can use partition pruning. Later writes preserve the layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit

from switchyard.functions.times import day_label, moment
from switchyard.operators.frames import create_literal_df
from switchyard.sources.dataset import Source, Table, open_dataset
from switchyard.sources.layouts import Layout


def layout_by_station(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish trains and staff co-bucketed by ``station_id``, and return row counts per station."""
    dataset = open_dataset(spark, source)
    layout = Layout.in_buckets(
        "station_id", buckets, dataset["trains"], dataset["staff"]
    )
    published = dataset.replace(
        layout, trains=dataset["trains"], staff=dataset["staff"]
    ).publish(output)
    trains = published["trains"].selectExpr("station_id", "true AS is_train")
    return (
        trains.union(published["staff"].selectExpr("station_id", "false"))
        .dropna()
        .groupBy("station_id")
        .agg(
            expr("count_if(is_train) AS train_rows"),
            expr("count_if(NOT is_train) AS staff_rows"),
        )
    )


def layout_by_departure(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Publish deduplicated routes partitioned by departure ``day`` or ``month``; return a daily summary."""
    if period not in ("day", "month"):
        raise ValueError(f"the period must be day or month, not {period!r}")
    dataset = open_dataset(spark, source)
    partitioned = dataset.replace(
        Layout("departure_time", period), routes=dataset["routes"].distinct()
    )
    day = coalesce(day_label(col("departure_time")), lit("unknown"))
    return (
        partitioned.publish(output)["routes"]
        .groupBy(day.alias("departure_day"))
        .agg(
            count("*").alias("total_routes"),
            F.min("departure_time").alias("first_departure"),
            F.max("departure_time").alias("last_departure"),
        )
    )


def rows_of_station(
    spark: SparkSession, source: Source, table: str, station_id: int
) -> DataFrame:
    """Read one station's trains or staff, scanning only its bucket. Requires ``layout_by_station``."""
    partitioned_table = _open_partitioned_table(spark, source, table, "station_id")
    (bucket,) = partitioned_table.layout.folders_of(
        create_literal_df(spark, [{"station_id": station_id}], "station_id bigint")
    )
    return (
        partitioned_table.in_folders(lambda partition: partition == bucket)
        .read(spark)
        .where(col("station_id") == station_id)
    )


def routes_departing(
    spark: SparkSession, source: Source, start: str, end: str
) -> DataFrame:
    """Read the routes departing in the interval ``[start, end)``. Requires ``layout_by_departure``."""
    partitioned_table = _open_partitioned_table(
        spark, source, "routes", "departure_time"
    )
    bounds = moment(start), moment(end) - expr("INTERVAL 1 MICROSECOND")
    partition_bounds = partitioned_table.layout.folders_of(
        spark.range(1).select(explode(array(*bounds)).alias("departure_time"))
    )
    routes = partitioned_table.in_folders(
        lambda partition: min(partition_bounds) <= partition <= max(partition_bounds)
    ).read(spark)
    return routes.where(col("departure_time").between(*bounds))


def _open_partitioned_table(
    spark: SparkSession, source: Source, name: str, column: str
) -> Table:
    table = open_dataset(spark, source).tables.get(name, Table())
    if not table.layout or table.layout.column != column or table.pending is not None:
        raise ValueError(f"{name} has not been published in a layout by {column}")
    return table

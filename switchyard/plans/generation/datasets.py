"""Jobs that generate synthetic test data.

``size`` is a scale factor: each unit is 20 stations, 50 crews, 100 trains, 300 staff, 200 routes
and 100 stops. It defaults to the smallest size that yields at least as many stations as ``source``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from switchyard.operators import rules
from switchyard.operators.head_counts import apply_staff_movements
from switchyard.operators.ids import record_last_ids, get_table_stats
from switchyard.operators.ordering import number_rows
from switchyard.plans.generation.tables import (
    INITIALS,
    PATRONYMICS,
    ROWS_PER_UNIT,
    SURNAMES,
    DatasetGenerator,
    build_stations,
)
from switchyard.schema import SERIAL_TABLES
from switchyard.sources.dataset import Dataset, Source, open_dataset


def generate_dataset(
    spark: SparkSession,
    source: Source | None = None,
    output: str | None = None,
    size: int | None = None,
    seed: int = 0,
    start: str = "2025-01-01",
) -> DataFrame:
    """Generate all eight tables, validate the written files against every rule, and publish them.

    Returns each table's ``row_count``, ``last_id``, ``bad_rows`` and, for stations, ``head_count``.
    """
    generator = DatasetGenerator(spark, _resolve_size(spark, source, size), seed, start)
    dataset = Dataset(spark).replace(
        train_types=generator.train_types(),
        positions=generator.positions(),
        crews=generator.crews(),
        stations=generator.stations(),
        trains=generator.trains(),
        staff=generator.staff(),
        routes=generator.routes(),
        route_data=generator.stops(),
    )
    dataset = apply_staff_movements(
        dataset, dataset["staff"].selectExpr("station_id", "1 AS step")
    )
    last_ids = {spec.name: generator.row_count(spec.name) for spec in SERIAL_TABLES}
    staged = record_last_ids(dataset, last_ids).write(output)
    violations = rules.violations(staged)
    if not violations.isEmpty():
        raise rules.RulesBroken(
            f"generated data breaks a rule, such as {violations.first()}"
        )
    published = staged.commit()

    bad_row_counts = violations.groupBy("table_name").agg(
        count_distinct("row_key").alias("bad_rows")
    )
    total_head_count = published["stations"].agg(F.sum("staff_count")).scalar()
    return (
        get_table_stats(published)
        .join(bad_row_counts, "table_name", "left")
        .fillna(0, ["bad_rows"])
        .withColumn(
            "head_count", when(col("table_name") == "stations", total_head_count)
        )
    )


def gen_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Generate one test station per distinct station name, with ids assigned in name order."""
    places = (
        open_dataset(spark, source)["stations"]
        .selectExpr("name AS place")
        .dropna()
        .distinct()
    )
    return build_stations(number_rows(places, ["place"], "station_id"))


def gen_crews(
    spark: SparkSession, source: Source | None = None, size: int | None = None
) -> DataFrame:
    """Generate sequentially numbered test crews."""
    return DatasetGenerator(spark, _resolve_size(spark, source, size)).crews()


def gen_trains(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate test trains with random stations and types."""
    return DatasetGenerator(spark, _resolve_size(spark, source, size), seed).trains()


def gen_trains_with_type_names(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a denormalized table of test trains with their standard type names."""
    generator = DatasetGenerator(spark, _resolve_size(spark, source, size), seed)
    trains_with_types = generator.trains().join(
        generator.train_types(), "train_type_id"
    )
    return trains_with_types.select(
        "train_id", "station_id", "name", "train_type_id", "type_name"
    )


def gen_staff(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    seed: int = 0,
    surnames: Sequence[str] = SURNAMES,
    initials: Sequence[str] = INITIALS,
    patronymics: Sequence[str] = PATRONYMICS,
) -> DataFrame:
    """Generate test employees with random names, stations and positions; about 80% have a crew."""
    return DatasetGenerator(spark, _resolve_size(spark, source, size), seed).staff(
        [surnames, initials, patronymics]
    )


def gen_departure_slots(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    start: str = "2025-01-01",
) -> DataFrame:
    """Generate sequential test route ids with their hourly departure times."""
    slots = DatasetGenerator(
        spark, _resolve_size(spark, source, size), start=start
    ).departure_slots()
    return slots.toDF("route_id", "departure_time")


def gen_routes(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    seed: int = 0,
    start: str = "2025-01-01",
) -> DataFrame:
    """Generate five-hour test routes between random stations, departing hourly."""
    return DatasetGenerator(
        spark, _resolve_size(spark, source, size), seed, start
    ).routes()


def gen_stops(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    seed: int = 0,
    start: str = "2025-01-01",
) -> DataFrame:
    """Generate a 30-minute stop, two hours after departure, for the first half of the test routes."""
    return DatasetGenerator(
        spark, _resolve_size(spark, source, size), seed, start
    ).stops()


def gen_routes_with_stops(
    spark: SparkSession,
    source: Source | None = None,
    size: int | None = None,
    seed: int = 0,
    start: str = "2025-01-01",
) -> DataFrame:
    """Generate test routes with flattened stop columns, which are null for routes without a stop."""
    routes = DatasetGenerator(
        spark, _resolve_size(spark, source, size), seed, start
    ).routes_with_stops()
    route_columns = routes.columns[:-1]
    return routes.select(*route_columns, "stop.*").toDF(
        *route_columns,
        "stop_number",
        "stop_station_id",
        "stop_arrival",
        "stop_departure",
    )


def _resolve_size(spark: SparkSession, source: Source | None, size: int | None) -> int:
    if size is not None:
        return size
    if source is None:
        raise ValueError("give a size, or a source dataset to match in size")
    station_count = open_dataset(spark, source)["stations"].count()
    return max(1, math.ceil(station_count / ROWS_PER_UNIT["stations"]))

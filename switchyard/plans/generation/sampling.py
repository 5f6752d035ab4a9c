"""Dataset sampling that preserves referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from switchyard.functions.draws import RowRandomGenerator
from switchyard.operators.frames import union_all
from switchyard.operators.skew import rows_with_keys
from switchyard.schema import (
    CREWS,
    STATIONS,
    TRAIN_TYPES,
    TRAINS,
    get_referencing_columns,
)
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize


def sample_dataset(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Publish a random ``share`` of the routes with their stops and all referenced parent rows.

    Returns the sampled routes with their ``stop_rows`` counts, read from the published sample.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    dataset = open_dataset(spark, source)
    routes = materialize(
        dataset["routes"].where(_sampling_draw(seed) < share).distinct()
    )
    # Stops get the same random value as their route, so most are filtered at scan time, before any join.
    stops = dataset["route_data"].where(_sampling_draw(seed) < share).distinct()
    sample = {
        "routes": routes,
        "route_data": materialize(rows_with_keys(stops, routes.select("route_id"))),
    }
    for parent in (TRAINS, CREWS, TRAIN_TYPES, STATIONS):
        referenced_keys = union_all(
            sample[table].selectExpr(
                f"explode(array({', '.join(columns)})) AS {parent.key[0]}"
            )
            for table, columns in get_referencing_columns(parent.name).items()
            if table in sample
        )
        sample[parent.name] = rows_with_keys(dataset[parent.name], referenced_keys)

    published = Dataset(spark).replace(**sample).publish(output)
    stop_counts = (
        published["route_data"]
        .groupBy("route_id")
        .count()
        .toDF("route_id", "stop_rows")
    )
    return (
        published["routes"]
        .join(stop_counts, "route_id", "left")
        .fillna(0, ["stop_rows"])
    )


def route_draws(spark: SparkSession, source: Source, seed: int = 0) -> DataFrame:
    """Return each route's random ``draw`` from 0 to 1. A route is sampled if ``draw < share``."""
    routes = open_dataset(spark, source)["routes"].select("route_id").distinct()
    return routes.withColumn("draw", _sampling_draw(seed))


def _sampling_draw(seed: int) -> Column:
    return RowRandomGenerator(seed, "route_id").uniform("sample")

"""Impute journey and dwell times where the timetable's timestamps are missing or out of order.

Rows without a valid duration go in the ``fill`` split. Of the rest, rows with every fifth route id
are held out as ``test``, and the model is fitted on the remainder, ``train``. Each job saves its
model to ``output``; pass that directory as ``model`` later to score new rows without retraining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, when

from switchyard.functions.times import seconds_between
from switchyard.operators.calls import join_stops_to_routes
from switchyard.operators.median_model import MedianModel
from switchyard.plans.learning.features import holdout_split, get_routes_with_train_type
from switchyard.schema import STOPS
from switchyard.sources.dataset import Source, open_dataset
from switchyard.sources.scratch import materialize

_JOURNEY_LEVELS = (
    ("one_end", "other_end", "train_type_id"),
    ("one_end", "other_end"),
    ("train_id",),
    ("train_type_id", "stops"),
    ("stops",),
    (),
)
_DWELL_LEVELS = (
    ("station_id", "train_type_id"),
    ("train_id",),
    ("train_type_id",),
    ("station_id",),
    (),
)

# Fallback predictions for when there is no training data.
_DEFAULT_JOURNEY_SECONDS = 5 * 3600.0
_DEFAULT_DWELL_SECONDS = 5 * 60.0


def predict_route_duration(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each route's journey time from its endpoints, train and stop count."""
    dataset = open_dataset(spark, source)
    stop_counts = (
        dataset["route_data"]
        .groupBy("route_id")
        .agg(count_distinct("stop_number").alias("stops"))
    )
    routes = (
        get_routes_with_train_type(dataset)
        .join(stop_counts, "route_id", "left")
        .fillna(0, ["stops"])
        .selectExpr(
            "*",
            "IF(departure_station_id < arrival_station_id, departure_station_id, arrival_station_id)"
            " AS one_end",
            "IF(departure_station_id < arrival_station_id, arrival_station_id, departure_station_id)"
            " AS other_end",
        )
    )
    journey_seconds = seconds_between("departure_time", "arrival_time")
    predictions = _fit_and_predict(
        routes, journey_seconds, _JOURNEY_LEVELS, output, model
    )
    return predictions.fillna(_DEFAULT_JOURNEY_SECONDS, ["predicted_seconds"]).select(
        "route_id", "actual_seconds", "split", "predicted_seconds"
    )


def predict_stop_dwell(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each distinct stop's dwell time from its station and its route's train."""
    dataset = open_dataset(spark, source)
    route_trains = get_routes_with_train_type(dataset).select(
        "route_id", "train_id", "train_type_id"
    )
    stops = join_stops_to_routes(dataset["route_data"], route_trains, "left")
    dwell_seconds = seconds_between("arrival_time", "departure_time")
    predictions = _fit_and_predict(stops, dwell_seconds, _DWELL_LEVELS, output, model)
    return predictions.fillna(_DEFAULT_DWELL_SECONDS, ["predicted_seconds"]).select(
        *STOPS.names, "split", "predicted_seconds"
    )


def _fit_and_predict(
    df: DataFrame,
    seconds: Column,
    levels: Sequence[Sequence[str]],
    output: str | None,
    model_path: str | None,
) -> DataFrame:
    labelled = materialize(
        df.withColumn("actual_seconds", when(seconds > 0, seconds)).withColumn(
            "split", holdout_split("actual_seconds", "route_id")
        )
    )
    if model_path:
        model = MedianModel.load(df.sparkSession, model_path)
    else:
        training = labelled.where("split = 'train'")
        model = MedianModel.fit(training, "actual_seconds", levels).save(output)
    return model.predict(labelled, "predicted_seconds")

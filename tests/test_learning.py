"""Test that models beat a constant baseline on test data, never train on it, and can be reused."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from switchyard import open_dataset
from switchyard.plans.learning.anomalies import schedule_anomalies
from switchyard.plans.learning.durations import (
    predict_route_duration,
    predict_stop_dwell,
)
from switchyard.plans.learning.station_clusters import cluster_stations
from switchyard.plans.learning.train_types import classify_train_type
from tests.compare import assert_same_rows, query_duckdb, collect_dicts

MORNING = datetime(2025, 3, 1, 8)


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def test_route_duration_model_beats_baseline_without_leakage(
    spark, medium_export, output
):
    rows = collect_dicts(predict_route_duration(spark, medium_export, output))
    baseline = statistics.median(
        row["actual_seconds"] for row in filter_by_split(rows, "train")
    )
    test_rows = filter_by_split(rows, "test")
    error = statistics.median(
        abs(row["predicted_seconds"] - row["actual_seconds"]) for row in test_rows
    )
    assert error <= 0.2 * statistics.median(
        abs(baseline - row["actual_seconds"]) for row in test_rows
    )
    assert_same_rows(predict_route_duration(spark, medium_export, model=output), rows)

    dataset = open_dataset(spark, medium_export)
    delayed_arrival = expr(
        "IF(route_id % 5 = 0, arrival_time + INTERVAL 9 HOURS, arrival_time)"
    )
    perturbed = dataset.replace(
        routes=dataset["routes"]
        .withColumn("arrival_time", delayed_arrival)
        .repartition(5)
    )
    assert_same_rows(
        predict_route_duration(spark, perturbed).select(
            "route_id", "predicted_seconds"
        ),
        [(row["route_id"], row["predicted_seconds"]) for row in rows],
    )


def test_stop_dwell_model_beats_baseline(spark, medium_export):
    rows = collect_dicts(predict_stop_dwell(spark, medium_export))

    def get_dwell_seconds(row):
        return (row["departure_time"] - row["arrival_time"]).total_seconds()

    baseline = statistics.median(map(get_dwell_seconds, filter_by_split(rows, "train")))
    test_rows = filter_by_split(rows, "test")
    assert all(row["route_id"] % 5 == 0 for row in test_rows)
    error = statistics.fmean(
        abs(math.log(row["predicted_seconds"] / get_dwell_seconds(row)))
        for row in test_rows
    )
    assert error <= 0.5 * statistics.fmean(
        abs(math.log(baseline / get_dwell_seconds(row))) for row in test_rows
    )


@pytest.mark.parametrize(
    "job, table",
    [(predict_route_duration, "routes"), (predict_stop_dwell, "route_data")],
)
def test_every_row_gets_a_prediction_even_without_training_data(
    spark, awkward_export, export, job, table
):
    for folder in (awkward_export, export(routes=[(1,)], route_data=[(1,), (2,)])):
        rows = collect_dicts(job(spark, folder))
        assert len(rows) == len(query_duckdb(folder, f"SELECT DISTINCT * FROM {table}"))
        assert all(0 < row["predicted_seconds"] < math.inf for row in rows)


def test_train_type_classifier_beats_majority_baseline(spark, medium_export, output):
    rows = collect_dicts(classify_train_type(spark, medium_export, output))
    majority_class = statistics.mode(
        row["known_type_id"] for row in filter_by_split(rows, "train")
    )
    test_rows = filter_by_split(rows, "test")
    error_count = sum(
        row["predicted_type_id"] != row["known_type_id"] for row in test_rows
    )
    assert error_count <= 0.5 * sum(
        majority_class != row["known_type_id"] for row in test_rows
    )
    assert_same_rows(classify_train_type(spark, medium_export, model=output), rows)


@pytest.mark.parametrize("types", [[], [7], [7, 2**40]])
def test_trains_with_identical_features_get_a_known_type(spark, export, types):
    trains = [(n, 1, type_id) for n, type_id in enumerate([*types, None], start=1)]
    folder = export(
        train_types=[(type_id, str(type_id)) for type_id in types],
        trains=trains,
        routes=[(train[0], 1, train[0]) for train in trains],
    )
    predicted = [
        row["predicted_type_id"]
        for row in collect_dicts(classify_train_type(spark, folder))
    ]
    assert len(predicted) == len(trains) and set(predicted) <= set(types or [None])


def test_station_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_export
):
    rows = collect_dicts(cluster_stations(spark, medium_export))
    profiles = np.array([row["profile"] for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == set(range(6)) and np.allclose(profiles.sum(axis=1), 1)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    dataset = open_dataset(spark, medium_export)
    repartitioned = dataset.replace(route_data=dataset["route_data"].repartition(7))
    assert_same_rows(cluster_stations(spark, repartitioned), rows)


@pytest.mark.parametrize("distinct", [0, 2, 7])
def test_no_empty_clusters_with_few_distinct_profiles(spark, export, distinct):
    stops = [
        (1, stop_number, station, MORNING + timedelta(hours=4 * (stop_number > 0)))
        for station in range(2 * distinct)
        for stop_number in range(station // 2 + 1)
    ]
    rows = collect_dicts(
        cluster_stations(
            spark, export(stations=[(n,) for n in range(20)], route_data=stops)
        )
    )
    assert {row["cluster_id"] for row in rows} == set(range(min(distinct, 6)))
    assert (
        len({(row["station_id"] // 2, row["cluster_id"]) for row in rows}) == distinct
    )


def test_mistyped_times_are_ranked_first(spark, export):
    # A synthetic daily service with three anomalies: an arrival a month late, a stop on the wrong
    # day, and a stop that lasts ten hours too long.
    anomalies = {5: ("arrives", 30 * 24), 11: ("stop", -24), 17: ("stands", 10)}
    routes, stops = [], []
    for route_id in range(1, 41):
        anomaly_type, hours = anomalies.get(route_id, (None, 0))
        offsets = {
            name: timedelta(hours=hours * (name == anomaly_type))
            for name in ("arrives", "stop", "stands")
        }
        start = MORNING + timedelta(days=route_id)
        end = start + timedelta(minutes=900 + route_id % 7) + offsets["arrives"]
        stop_arrival = start + timedelta(minutes=100 + route_id % 3) + offsets["stop"]
        routes.append((route_id, 1, 1, 1, 2, start, end))
        stops.append(
            (
                route_id,
                1,
                3,
                stop_arrival,
                stop_arrival + timedelta(minutes=5) + offsets["stands"],
            )
        )
    ranked = collect_dicts(
        schedule_anomalies(
            spark, export(routes=routes, route_data=stops, trains=[(1, 1, 1)])
        )
    )
    assert len(ranked) == 40 and {row["route_id"] for row in ranked[:3]} == set(
        anomalies
    )
    assert ranked[2]["score"] > 20 * ranked[3]["score"]
    assert [row["anomaly_rank"] for row in ranked[:3]] == [1, 2, 3]

"""Tests for the shape, distributions and seed reproducibility of generated and sampled data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from switchyard import open_dataset
from switchyard.operators.rules import violations
from switchyard.plans.generation import datasets, sampling
from switchyard.plans.generation.tables import (
    INITIALS,
    PATRONYMICS,
    SURNAMES,
    TYPE_NAMES,
    DatasetGenerator,
)
from switchyard.plans.reports import counts, views
from switchyard.schema import ROUTES, STOPS, TRAINS
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    query_duckdb,
    collect_dicts,
    collect_tuples,
)


def assert_within_binomial_bounds(count: int, total: int, probability: float):
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def assert_uniformly_distributed(values: list[int], max_value: int):
    """Assert roughly uniform counts per value or quarter of the range, with both endpoints at half weight."""
    assert 1 <= min(values) and max(values) <= max_value
    num_buckets = max_value if max_value < 10 else 4
    bucket_counts = Counter((value - 1) * num_buckets // max_value for value in values)
    for bucket in range(num_buckets):
        bucket_values = [
            n
            for n in range(1, max_value + 1)
            if (n - 1) * num_buckets // max_value == bucket
        ]
        weight = sum(0.5 if n in (1, max_value) else 1 for n in bucket_values)
        assert_within_binomial_bounds(
            bucket_counts[bucket], len(values), weight / (max_value - 1)
        )


def test_generated_dataset_is_complete_and_consistent(spark, output):
    assert_same_rows(
        datasets.generate_dataset(spark, output=output, size=2),
        [
            ("train_types", 6, 6, 0, None),
            ("positions", 9, 9, 0, None),
            ("crews", 100, 100, 0, None),
            ("stations", 40, 40, 0, 600),
            ("trains", 200, 200, 0, None),
            ("staff", 600, None, 0, None),
            ("routes", 400, 400, 0, None),
            ("route_data", 200, None, 0, None),
        ],
    )
    assert views.view_known_address(spark, output).count() == 40
    assert (
        sum(
            row[2]
            for row in collect_tuples(counts.report_staff_by_position(spark, output))
        )
        == 600
    )
    assert open_dataset(spark, output).properties["last_ids"]["stations"] == 40


@pytest.mark.parametrize("stations, trains", [(0, 100), (20, 100), (21, 200)])
def test_size_is_inferred_from_source(spark, export, stations, trains):
    assert (
        datasets.gen_trains(
            spark, export(stations=[(n,) for n in range(stations)])
        ).count()
        == trains
    )


def test_trains(spark):
    trains = collect_dicts(datasets.gen_trains_with_type_names(spark, size=100))
    assert sorted(train["train_id"] for train in trains) == list(range(1, 10_001))
    assert all(train["name"] == f"Поезд №{100 + train['train_id']}" for train in trains)
    assert all(
        train["type_name"] == TYPE_NAMES[train["train_type_id"] - 1] for train in trains
    )
    assert_uniformly_distributed([train["train_type_id"] for train in trains], 6)
    assert_uniformly_distributed(
        [train["station_id"] for train in trains if train["train_type_id"] == 2], 2000
    )


def test_staff(spark):
    staff = collect_dicts(datasets.gen_staff(spark, size=40))
    assert [row["inn"] for row in staff] == [str(10**11 + n) for n in range(1, 12_001)]
    crew_ids = [row["crew_id"] for row in staff if row["crew_id"]]
    assert_within_binomial_bounds(len(crew_ids), len(staff), 0.8)
    assert_uniformly_distributed(crew_ids, 2000)
    assert_uniformly_distributed([row["position_id"] for row in staff], 9)
    assert_uniformly_distributed([row["station_id"] for row in staff], 800)
    name_counts = Counter(row["full_name"] for row in staff)
    assert set(name_counts) == {
        f"{a} {b} {c}" for a in SURNAMES for b in INITIALS for c in PATRONYMICS
    }
    for count in name_counts.values():
        assert_within_binomial_bounds(count, len(staff), 1 / len(name_counts))


def test_routes_with_stops(spark):
    generated_df = datasets.gen_routes_with_stops(spark, size=40)
    routes = collect_dicts(generated_df)
    assert sorted(route["route_id"] for route in routes) == list(range(1, 8001))
    for route in routes:
        departure = datetime(2025, 1, 1) + timedelta(hours=route["route_id"])
        assert (route["departure_time"], route["arrival_time"]) == (
            departure,
            departure + timedelta(hours=5),
        )
        expected_stop = (
            1,
            departure + timedelta(hours=2),
            departure + timedelta(hours=2.5),
        )
        actual_stop = (
            route["stop_number"],
            route["stop_arrival"],
            route["stop_departure"],
        )
        assert actual_stop == (
            expected_stop if route["route_id"] <= 4000 else (None, None, None)
        )
    for column in generated_df.columns:
        if column.endswith("station_id"):
            assert_uniformly_distributed(
                [route[column] for route in routes if route[column]], 800
            )
    assert_uniformly_distributed([route["train_id"] for route in routes], 4000)
    joined_df = datasets.gen_routes(spark, size=40).join(
        datasets.gen_stops(spark, size=40).toDF("route_id", *generated_df.columns[8:]),
        "route_id",
        "left",
    )
    assert_same_rows(routes, joined_df)


def test_departure_slots_wrap_around_after_a_century(spark):
    slots = DatasetGenerator(spark, 5000).departure_slots().where("id IN (1, 876001)")
    assert [slot for _, slot in collect_tuples(slots)] == [datetime(2025, 1, 1, 1)] * 2


def test_rows_depend_on_seed_but_not_on_partitioning(spark, monkeypatch):
    baseline = collect_tuples(DatasetGenerator(spark, 2, seed=4).staff())
    assert "Exchange" not in get_physical_plan(DatasetGenerator(spark, 2).staff())
    assert collect_tuples(DatasetGenerator(spark, 2, seed=5).staff()) != baseline
    monkeypatch.setattr(DatasetGenerator, "_tasks", lambda self, table: 7)
    assert collect_tuples(DatasetGenerator(spark, 2, seed=4).staff()) == baseline


def test_sample_contains_exactly_the_rows_related_to_sampled_routes(
    spark, medium_export, output
):
    sampled_routes = collect_dicts(
        sampling.sample_dataset(spark, medium_export, output, share=0.05, seed=2)
    )
    draws = dict(collect_tuples(sampling.route_draws(spark, medium_export, seed=2)))
    assert sorted(row["route_id"] for row in sampled_routes) == sorted(
        n for n in draws if draws[n] < 0.05
    )
    assert_within_binomial_bounds(len(sampled_routes), len(draws), 0.05)

    def get_related_rows(table, key, *sources):
        ids = {
            row[name]
            for rows in sources
            for row in rows
            for name in row
            if name.endswith(key)
        }
        return [
            row
            for row in query_duckdb(medium_export, f"SELECT DISTINCT * FROM {table}")
            if row[key] in ids
        ]

    stops = get_related_rows("route_data", "route_id", sampled_routes)
    trains = get_related_rows("trains", "train_id", sampled_routes)
    expected = {
        "routes": get_related_rows("routes", "route_id", sampled_routes),
        "route_data": stops,
        "trains": trains,
        "crews": get_related_rows("crews", "crew_id", sampled_routes),
        "train_types": get_related_rows("train_types", "train_type_id", trains),
        "stations": get_related_rows(
            "stations", "station_id", sampled_routes, stops, trains
        ),
    }
    sample = open_dataset(spark, output)
    for table, rows in expected.items():
        assert_same_rows(sample[table], rows)
    assert sum(row["stop_rows"] for row in sampled_routes) == len(stops)
    sample_violations, source_violations = (
        violations(d, [TRAINS, ROUTES, STOPS])
        for d in (sample, open_dataset(spark, medium_export))
    )
    assert (
        sample_violations.where("rule = 'foreign_key'")
        .subtract(source_violations)
        .isEmpty()
    )

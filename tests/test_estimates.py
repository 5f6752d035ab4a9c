"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from switchyard import TABLES, Dataset
from switchyard.plans.estimates import sketches
from switchyard.plans.quality.profiles import profile_columns
from tests.compare import query_duckdb, collect_tuples


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_export")


def test_column_profiles(spark, folder):
    profiles = {
        row[:2]: row[2:] for row in collect_tuples(profile_columns(spark, folder))
    }
    assert len(profiles) == 33
    for table, spec in TABLES.items():
        rows = query_duckdb(folder, f"FROM {table}")
        for name in spec.names:
            values = [row[name] for row in rows if row[name] is not None]
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            *exact_stats, approx_distinct = profiles[table, name]
            assert exact_stats == [len(rows), len(rows) - len(values), max_length]
            assert approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_approx_distinct_trains_per_station(spark, folder):
    trains = defaultdict(set)
    stops_query = "SELECT station_id, s.arrival_time, train_id FROM route_data s JOIN routes USING (route_id)"
    for station, time, train in (
        row.values() for row in query_duckdb(folder, stops_query)
    ):
        if None not in (station, time, train):
            trains[station, f"{time:%Y-%m}"].add(train)
            trains[station, "all"].add(train)
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(sketches.approx_trains_calling(spark, folder))
    }
    assert estimates == pytest.approx(
        {key: len(train_ids) for key, train_ids in trains.items()}, rel=0.05
    )


def test_dwell_quantiles(spark, folder):
    dwell_times = defaultdict(list)
    for stop in query_duckdb(
        folder, "SELECT DISTINCT * FROM route_data WHERE departure_time > arrival_time"
    ):
        dwell_times[stop["station_id"]].append(
            (stop["departure_time"] - stop["arrival_time"]).total_seconds()
        )
    actual = collect_tuples(sketches.approx_dwell_quantiles(spark, folder))
    assert {row[0] for row in actual} == set(dwell_times) - {None}
    for station, total, *quantiles in actual:
        values = sorted(dwell_times[station])
        assert total == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.01) * total
            assert bisect_right(values, value) >= (probability - 0.01) * total


def assert_frequency_estimates(actual, exact_counts):
    total = exact_counts.total()
    estimates = {station: estimate for station, estimate, _ in actual}
    assert all(total_stops == total for _, _, total_stops in actual)
    assert all(
        station in estimates
        for station, count in exact_counts.items()
        if count >= 0.005 * total
    )
    for station, estimate in estimates.items():
        assert (
            exact_counts[station] >= 0.003 * total
            and abs(estimate - exact_counts[station]) <= 0.001 * total
        )


def test_frequent_stations(spark, folder):
    stops = query_duckdb(folder, "FROM route_data WHERE station_id IS NOT NULL")
    actual = collect_tuples(sketches.frequent_stop_stations(spark, folder))
    assert_frequency_estimates(actual, Counter(stop["station_id"] for stop in stops))


def test_frequent_stations_when_cardinality_exceeds_sketch_capacity(spark):
    stops = spark.range(0, 200_000, 1, 5).selectExpr(
        "IF(id % 3 = 0, -CAST(sqrt(id DIV 3 % 10000) AS bigint), id) AS station_id"
    )
    actual = collect_tuples(
        sketches.frequent_stop_stations(spark, Dataset(spark).replace(route_data=stops))
    )
    assert actual
    assert_frequency_estimates(
        actual, Counter(station for (station,) in collect_tuples(stops))
    )

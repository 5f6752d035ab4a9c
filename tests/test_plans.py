"""Tests for physical plans: scans, shuffle counts, and broadcasts."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest

from switchyard import open_dataset
from switchyard.operators import skew
from switchyard.operators.calls import join_stops_to_routes
from switchyard.operators.loading import validate_table, deduplicate_and_check_rows
from switchyard.plans.browsing import keys, searches
from switchyard.plans.editing import updates
from switchyard.plans.generation import datasets
from switchyard.plans.learning import durations
from switchyard.plans.network import reach
from switchyard.plans.quality import checks
from switchyard.plans.reports import counts, summaries, views
from switchyard.plans.staffing import feed, head_counts
from switchyard.plans.timetable import journeys, platforms, resources, upkeep
from switchyard.schema import ROUTES, STOPS, TABLES
from switchyard.sources.scratch import materialize
from tests.awkward import write_tables
from tests.compare import capture_job_plans, assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def hub_export(spark, tmp_path_factory):
    """Write skewed tables whose rows all belong to one station, train, crew, route or employee."""
    times = [datetime(2025, 1, 1) + timedelta(hours=n) for n in range(61)]
    tables = {
        "routes": [(n, 1, 1, 1, 1, times[n], times[n + 1], 1) for n in range(60)],
        "route_data": [(1, n, 1, times[n], times[n + 1]) for n in range(60)],
        "staff_changes": [(n, times[n], "UPDATE", "0" * 12) for n in range(60)],
    }
    return write_tables(tmp_path_factory.mktemp("hub"), tables)


@pytest.fixture(scope="module")
def even_export(spark, tmp_path_factory):
    """Write 60 routes with four stops each and no hot keys."""
    times = [datetime(2025, 1, 1) + timedelta(hours=n) for n in range(10)]
    tables = {
        "stations": [(1, "А")],
        "routes": [(n, n, n, n, n + 1, times[0], times[9], n) for n in range(60)],
        "route_data": [
            (n, k, n, times[2 * k - 1], times[2 * k])
            for n in range(60)
            for k in range(1, 5)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("even"), tables)


@pytest.fixture(scope="module")
def hot_route_export(spark, tmp_path_factory):
    """Write 60 routes with four stops each, plus 60 duplicates of the first route's first stop."""
    times = [datetime(2025, 1, 1) + timedelta(hours=n) for n in range(10)]
    stops = [
        (n, k, n, times[2 * k - 1], times[2 * k])
        for n in range(60)
        for k in range(1, 5)
    ]
    tables = {
        "stations": [(1, "А")],
        "routes": [(n, n, n, n, n + 1, times[0], times[9], n) for n in range(60)],
        "route_data": stops + stops[:1] * 60,
    }
    return write_tables(tmp_path_factory.mktemp("hot_route"), tables)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (views.view_known_address, 0),
        (checks.check_not_null, 0),
        (checks.check_time_order, 0),
        (resources.train_turnarounds, 1),
        (resources.double_bookings, 1),
        (resources.crew_monthly_hours, 1),
        (journeys.leg_running_times, 2),
        (upkeep.stop_sequence_audit, 2),
    ],
)
def test_operations_on_the_same_key_share_a_shuffle(spark, small_export, job, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(job(spark, small_export))))
        == shuffles
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_export):
    assert "Not(EqualTo(address" in get_physical_plan(
        views.view_known_address(spark, small_export)
    )
    stats_plan = get_physical_plan(views.view_station_train_stats(spark, small_export))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", stats_plan)) == [
        "station_id:bigint",
        "station_id:bigint,name:string",
    ]


@pytest.mark.parametrize(
    "job", [platforms.station_departure_board, summaries.top_stations_by_month]
)
def test_top_n_limit_is_applied_before_the_shuffle(spark, small_export, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(job(spark, small_export))
    )


@pytest.mark.parametrize(
    "job",
    [
        resources.train_turnarounds,
        resources.double_bookings,
        resources.crew_monthly_hours,
        journeys.leg_running_times,
        upkeep.stop_sequence_audit,
        platforms.station_peak_occupancy,
        platforms.transfer_connections,
        head_counts.route_crew_strength,
        feed.staff_feed_audit,
    ],
)
def test_hot_key_windows_are_partitioned_by_slice(spark, hub_export, as_if_large, job):
    plan = get_physical_plan(job(spark, hub_export))
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice" in window for window in windows)
    assert all(
        "[_slice" in join or "_hot" in join
        for join in re.findall(r"BroadcastHashJoin .*", plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        journeys.leg_running_times,
        checks.check_primary_key,
        reach.shortest_running_time,
        upkeep.archive_old_routes,
        upkeep.copy_timetable,
        upkeep.stop_sequence_audit,
        durations.predict_stop_dwell,
    ],
)
def test_partition_count_scales_with_stop_count(
    spark, even_export, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(skew, "_CLUSTERED_TASK_ROWS", 10)
    plans = "".join(capture_job_plans(lambda: job(spark, even_export)))
    partition_counts = re.findall(
        r"hashpartitioning\(route_id[^)]*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert max(map(int, partition_counts), default=0) >= 24


@pytest.mark.parametrize(
    "job",
    [
        checks.check_primary_key,
        reach.shortest_running_time,
        upkeep.copy_timetable,
    ],
)
def test_hot_route_does_not_reduce_partition_count_for_other_routes(
    spark, hot_route_export, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(skew, "_CLUSTERED_TASK_ROWS", 10)
    plans = "".join(capture_job_plans(lambda: job(spark, hot_route_export)))
    partition_counts = re.findall(
        r"hashpartitioning\(route_id#\w+(?:, stop_number#\w+)?, (\d+)\), REPARTITION_BY_NUM",
        plans,
    )
    assert max(map(int, partition_counts), default=0) >= 24


def test_routes_and_stops_are_copartitioned(
    spark, even_export, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "_CLUSTERED_TASK_ROWS", 10)
    dataset = open_dataset(spark, even_export)
    plan = get_physical_plan(
        join_stops_to_routes(
            dataset["route_data"], dataset["routes"].select("route_id").distinct()
        )
    )
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert len(partition_counts) == 2 and partition_counts[0] == partition_counts[1]


def test_millions_of_duplicates_are_aggregated_before_any_shuffle(spark, hub_export):
    stop_df = open_dataset(spark, hub_export)["route_data"].where("stop_number = 1")
    explode_expr = "explode(sequence(1, 2000))"
    duplicates_df = materialize(
        stop_df.selectExpr("*", f"{explode_expr} AS m")
        .selectExpr("*", f"{explode_expr} AS n")
        .drop("m", "n")
    )
    plan_lines = (
        get_physical_plan(
            join_stops_to_routes(duplicates_df, spark.range(2).toDF("route_id"))
        )
        .split("FileScan")[0]
        .splitlines()
    )
    first_shuffle = max(
        index for index, line in enumerate(plan_lines) if "Exchange" in line
    )
    assert "HashAggregate" in plan_lines[first_shuffle + 1]


def test_foreign_key_check_scans_routes_three_times(spark, small_export):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plans = capture_job_plans(lambda: checks.check_foreign_keys(spark, small_export))
    assert "".join(plans).count("/routes.parquet") == 3


def test_loading_does_not_shuffle_full_rows_per_foreign_key(
    spark, hub_export, as_if_large
):
    dataset = open_dataset(spark, hub_export)
    parents = {name: dataset[name] for name in TABLES}
    plans = capture_job_plans(
        lambda: validate_table(
            deduplicate_and_check_rows(dataset["routes"], ROUTES), ROUTES, parents.get
        ).loaded
    )
    joins = re.findall(r"SortMergeJoin .*", "".join(plans))
    assert joins and not any(
        key.name in join for key in ROUTES.foreign_keys for join in joins
    )


def test_loading_detects_duplicate_rows_and_keys_in_one_shuffle(
    spark, even_export, as_if_large
):
    dataset = open_dataset(spark, even_export)
    parents = {name: dataset[name] for name in TABLES}
    plans = capture_job_plans(
        lambda: validate_table(
            deduplicate_and_check_rows(dataset["route_data"], STOPS), STOPS, parents.get
        ).rejected
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(route_id#\w+, stop_number", "".join(plans)
            )
        )
        == 1
    )


def test_route_updates_match_typed_keys_and_deduplicate_once(spark, small_export):
    plans = capture_job_plans(lambda: updates.update_routes(spark, small_export))
    combined_plans = "".join(plans)
    assert re.search(r"Join \[kind#\w+, bigint_value", combined_plans)
    route_scan_fragments = re.findall(
        r".*\n.*FileScan parquet \[route_id#\w+, *owner_station_id", combined_plans
    )
    assert route_scan_fragments and not any(
        "concat(" in fragment for fragment in route_scan_fragments
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning.*owner_station_id", combined_plans))
        == 1
    )
    assert not re.search(r"Aggregate\(.*owner_station_id", plans[-1])


def test_searches_scan_each_table_once_and_match_before_grouping(spark, awkward_export):
    search_plan, _ = capture_job_plans(
        lambda: searches.filter_text_search(spark, awkward_export)
    )
    assert search_plan.count("FileScan") <= len(TABLES)
    assert search_plan.rindex("Aggregate") < search_plan.index("RLIKE")


def test_fetch_rows_applies_bloom_filter_before_the_shuffle(
    spark, even_export, as_if_large
):
    fetched_df = keys.fetch_rows(
        spark, even_export, "routes", spark.range(58, 62).toDF("route_id")
    )
    fragments_above_scans = re.split(r"FileScan.*", get_physical_plan(fetched_df))[:-1]
    assert fragments_above_scans and all(
        "_word" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    )
    assert_same_rows(
        fetched_df.select("route_id", "found"),
        [(58, True), (59, True), (60, False), (61, False)],
    )


def test_report_is_ranked_without_materialization(spark, small_export):
    assert (
        len(
            capture_job_plans(
                lambda: counts.report_trains_per_station(spark, small_export)
            )
        )
        == 1
    )


def test_routes_and_their_stops_are_generated_without_a_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        datasets.gen_routes_with_stops(spark, size=10**7)
    )


def test_hub_connections_are_found_in_one_pass_without_materialization(
    spark, export, as_if_large
):
    days = [datetime(2025, 1, 1, 12) + timedelta(days=n) for n in range(60)]
    folder = export(
        routes=[
            (n, 1, 1, 2, 1, day - timedelta(hours=1), day) for n, day in enumerate(days)
        ],
        route_data=[
            (n + 1, 1, 1, None, day + timedelta(minutes=30))
            for n, day in enumerate(days)
        ],
    )
    assert (
        len(capture_job_plans(lambda: platforms.transfer_connections(spark, folder)))
        == 1
    )
    connections_df = platforms.transfer_connections(spark, folder)
    assert [row.connections for row in connections_df.collect()] == [1] * 60
    # One scan each for route departures, route arrivals, and stops.
    assert (
        get_physical_plan(connections_df).partition("Initial Plan")[0].count("FileScan")
        == 3
    )

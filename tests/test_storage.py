"""Tests for dataset publishing, loading, storage layouts and copying."""

from __future__ import annotations

import shutil
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from switchyard import TABLES, Dataset, open_dataset
from switchyard.operators.rules import RulesBroken
from switchyard.plans.estimates.sketches import approx_trains_calling
from switchyard.plans.learning.durations import predict_stop_dwell
from switchyard.plans.learning.train_types import classify_train_type
from switchyard.plans.quality.checks import validate_dataset
from switchyard.plans.reports.counts import run_reports
from switchyard.plans.staffing.feed import staff_history
from switchyard.plans.staffing.head_counts import report_staff_refresh
from switchyard.plans.storage import layouts, refresh
from switchyard.plans.timetable.upkeep import (
    archive_old_routes,
    copy_timetable,
    route_timetable,
)
from switchyard.sources.dataset import MissingTable
from switchyard.sources.scratch import materialize, get_shared_root, short_lived_scratch
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.conftest import treated_as_large


def test_failed_write_preserves_previous_version(spark, output):
    initial = Dataset(spark).replace(a=spark.range(1), b=spark.range(2)).publish(output)
    failing_df = spark.range(3).selectExpr("IF(id < 2, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        initial.replace(a=spark.range(5), b=failing_df).publish(output)
    assert open_dataset(spark, output)["a"].count() == 1

    initial.replace(a=spark.range(5)).append(b=spark.range(3)).publish(output)
    current = open_dataset(spark, output)
    assert (current["a"].count(), current["b"].count(), initial["a"].count()) == (
        5,
        5,
        1,
    )


def test_publish_from_stale_version_is_rejected(spark, output):
    initial = Dataset(spark).replace(a=spark.range(1)).publish(output)
    initial.append(a=spark.range(1)).publish(output)
    with pytest.raises(FileExistsError):
        initial.append(a=spark.range(7)).publish(output)
    assert open_dataset(spark, output)["a"].count() == 2


def test_publishing_derived_tables_preserves_existing_tables(spark, export):
    folder = export(
        stations=[(1, "А")], staff_changes=[(1, datetime(2025, 1, 1), "INSERT", "1")]
    )
    table_by_job = {
        route_timetable: "timetable",
        staff_history: "staff_history",
        report_staff_refresh: "position_counts",
        approx_trains_calling: "train_sketches",
        validate_dataset: "scorecard",
        run_reports: "trains_report",
        predict_stop_dwell: "medians",
        classify_train_type: "stations",
    }
    for job in table_by_job:
        job(spark, folder, folder)
    dataset = open_dataset(spark, folder)
    assert {*TABLES, *table_by_job.values(), "staff_changes"} <= set(dataset.tables)
    assert (
        dataset["stations"].count() == dataset["staff_history"].count() == 1
        and dataset.properties["passed"]
    )


def test_published_dataset_is_relocatable(spark, tmp_path):
    Dataset(spark).replace(a=spark.range(4)).publish(str(tmp_path / "here"))
    shutil.copytree(tmp_path / "here", tmp_path / "over there")
    copied_df = open_dataset(spark, str(tmp_path / "over there"))["a"]
    assert copied_df.count() == 4 and all(
        "there" in file for file in copied_df.inputFiles()
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTable, match="routes"):
        open_dataset(spark, str(tmp_path))["routes"]


def test_scratch_tables_use_shared_root_and_scoped_cleanup(spark):
    unscoped_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_shared_root(spark)).path) and file.exists()
        )
    assert not file.exists() and unscoped_df.count() == 3


def test_reload_satisfies_constraints_and_reconciles_row_counts(
    spark, small_export, output
):
    summary = collect_dicts(refresh.reload_dataset(spark, small_export, output))
    loaded = open_dataset(spark, output)
    assert validate_dataset(spark, loaded, strict=True).count() == 55
    rejected_counts_df = (
        loaded["rejected_rows"].groupBy("table_name", "reason").sum("row_count")
    )
    reasons = ("copies", "invalid", "orphans", "conflicts")
    assert_same_rows(
        rejected_counts_df,
        [(r["table_name"], k, r[k]) for r in summary for k in reasons if r[k]],
    )
    assert (
        spark.sql("SELECT sum(staff_count) FROM stations").first()[0]
        == loaded["staff"].count()
    )
    assert spark.table("v_known_address_stations").count() > 0
    assert spark.table("v_station_train_stats").count() > 0
    assert loaded.properties["last_ids"]["routes"] == max(
        r["route_id"] for r in collect_dicts(loaded["routes"])
    )

    rerun_summary_df = refresh.reload_dataset(spark, output, output)
    assert all(
        row["loaded"] == row["rows_read"] for row in collect_dicts(rerun_summary_df)
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_reload_distinguishes_exact_duplicates_from_key_conflicts(
    spark, export, output, hot_keys
):
    stops = [
        *[(1, 1, 1)] * 30,
        *[(1, 2, 1), (1, 2, 1), (1, 2, 2)],
        *[(1, 3, 1), (1, 3, 9), (1, 3, 9), (1, 3, None)],
        *[(1, None, 1)] * 30,
        *[(1, None, 2), (None,), (None,)],
    ]
    folder = export(
        train_types=[(1, "скорый")],
        crews=[(1, "А"), (1, "Б"), (2, "В"), (2, "В"), (3, "В"), (None, "Г")],
        stations=[(1, "А"), (2, "Б")],
        trains=[(1, 1, 1, "А")],
        routes=[(1, 1, 1, 1, 2, datetime(2025, 1, 1), datetime(2025, 1, 2))],
        route_data=stops,
    )
    with treated_as_large(spark) if hot_keys else nullcontext():
        summary = {
            row[0]: row[1:]
            for row in collect_tuples(refresh.reload_dataset(spark, folder, output))
        }
    assert (summary["crews"], summary["staff"]) == ((6, 1, 1, 0, 3, 1), (0,) * 6)
    assert summary["route_data"] == (70, 61, 4, 1, 2, 2)
    published = open_dataset(spark, output)
    assert_same_rows(
        published["route_data"], [(1, 1, 1, None, None), (1, 3, 1, None, None)]
    )
    rejected_df = published["rejected_rows"].where("stop_number IN (2, 3)")
    assert_same_rows(
        rejected_df.select("stop_number", "station_id", "reason", "row_count"),
        [
            *[(2, 1, "copies", 1), (2, 1, "conflicts", 1), (2, 2, "conflicts", 1)],
            *[(3, 9, "copies", 1), (3, 9, "orphans", 1), (3, None, "invalid", 1)],
        ],
    )


def test_strict_validation_raises_after_publishing_violations(spark, export, output):
    with pytest.raises(RulesBroken):
        validate_dataset(spark, export(crews=[(7, None)]), output, strict=True)
    published = open_dataset(spark, output)
    assert published.properties["passed"] is False
    assert collect_tuples(published["violations"]) == [
        ("crews", "not_null", "crew_name", "7", 1)
    ]


def test_copy_dataset_writes_same_rows_to_new_files(spark, awkward_export, output):
    refresh.copy_dataset(spark, awkward_export, output)
    original = open_dataset(spark, awkward_export)
    copy = open_dataset(spark, output)
    for name in TABLES:
        assert all(output in file for file in copy[name].inputFiles())
        assert_same_rows(copy[name], original[name])


def count_files_read(df) -> int:
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_station_lookup_prunes_to_one_bucket(spark, awkward_export, output):
    layouts.layout_by_station(spark, awkward_export, output, buckets=8)
    original_df = open_dataset(spark, awkward_export)["staff"]
    bucketed = open_dataset(spark, output)
    assert_same_rows(bucketed["staff"], original_df)
    result_df = layouts.rows_of_station(spark, output, "staff", 1)
    assert_same_rows(result_df, original_df.where("station_id = 1"))
    assert count_files_read(result_df) == 1 < count_files_read(bucketed["staff"])

    appended = bucketed.append(staff=original_df).publish(output)
    for dataset, num_files in (
        (appended, 2),
        (appended.compact("staff", most_parts=2).publish(output), 1),
    ):
        doubled_df = layouts.rows_of_station(spark, dataset, "staff", 1)
        assert (doubled_df.count(), count_files_read(doubled_df)) == (
            2 * result_df.count(),
            num_files,
        )


@pytest.mark.parametrize(
    "period, start", [("month", "2025-03-01"), ("day", "2025-03-31 23:10")]
)
def test_time_range_query_prunes_partitions(
    spark, awkward_export, output, period, start
):
    layouts.layout_by_departure(spark, awkward_export, output, period)
    result_df = layouts.routes_departing(spark, output, start, "2025-04-01")
    routes_df = open_dataset(spark, awkward_export)["routes"].distinct()
    assert_same_rows(
        result_df,
        routes_df.where(
            f"departure_time >= '{start}' AND departure_time < '2025-04-01'"
        ),
    )
    assert count_files_read(result_df) == 1


def test_reports_are_overwritten_on_rerun_and_sorted_by_count(
    spark, small_export, output
):
    run_reports(spark, small_export, output, name_filter="нет такой станции")
    run_reports(spark, small_export, output)
    report_df = open_dataset(spark, output)["trains_report"]
    totals = [
        row[1]
        for file in sorted(report_df.inputFiles())
        for row in collect_tuples(spark.read.parquet(file))
    ]
    assert totals and totals == sorted(totals, reverse=True)
    with pytest.raises(ValueError, match="direction"):
        run_reports(spark, small_export, output, direction="up")


def test_repeated_archiving_does_not_lose_or_duplicate_rows(
    spark, awkward_export, output
):
    archive_old_routes(spark, awkward_export, output, cutoff="2025-03-01")
    summary_df = archive_old_routes(spark, output, output)
    assert_same_rows(summary_df, archive_old_routes(spark, awkward_export))
    before = open_dataset(spark, awkward_export)
    after = open_dataset(spark, output)
    for live_table, archive_table in (
        ("routes", "archived_routes"),
        ("route_data", "archived_stops"),
    ):
        combined_df = after[live_table].union(
            after[archive_table].drop("arrival_month")
        )
        assert_same_rows(combined_df, before[live_table].distinct())


def test_copy_timetable_appends_shifted_rows_and_preserves_other_columns(
    spark, export, output
):
    def at_hour(hour):
        return datetime(2025, 3, 9, hour)

    route = (7, 1, 2, 3, 4, at_hour(0), at_hour(5), None)
    stop = (7, 1, 9, at_hour(1), None)
    copy_timetable(
        spark, export(routes=[route], route_data=[stop]), output, shift_hours=2
    )
    copied = open_dataset(spark, output)
    assert_same_rows(
        copied["routes"], [route, (8, 1, 2, 3, 4, at_hour(2), at_hour(7), None)]
    )
    assert_same_rows(copied["route_data"], [stop, (8, 1, 9, at_hour(3), None)])


@pytest.fixture
def jvm_with_clock_changes(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)

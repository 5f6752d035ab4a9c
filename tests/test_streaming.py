"""Streams give the batch result however their rows are ordered, cut, repeated or interrupted."""

from __future__ import annotations

import random
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from switchyard import TABLES, Dataset, open_dataset
from switchyard.plans.equivalent_sql import load_equivalent_sql
from switchyard.sources.layouts import Layout
from switchyard.streaming import routes, runtime, staff, stations, stops
from tests.awkward import write_file
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    query_duckdb,
    collect_tuples,
    watching_writes,
)

FEEDS = {
    staff.staff_count_stream: {"feed": "staff_changes"},
    staff.staff_merge_stream: {"feed": "staff_changes"},
    stations.station_forms_stream: {"feed": "station_forms"},
    routes.report_departures_stream: {"feed": "routes"},
    stops.stop_validation_stream: {"feed": "route_data"},
    stops.station_traffic_stream: {"feed": "route_data"},
    stops.match_stops_stream: {"route_feed": "routes", "stop_feed": "route_data"},
}
NUM_CHUNKS = 3


def write_feed_chunks(source: str, table: str, folder: Path, portions) -> str:
    """Put some of the portions of a table into a folder, forms in order and all else shuffled."""
    rows = query_duckdb(source, f"FROM {table} ORDER BY ALL")
    if table != "station_forms":
        random.Random(3).shuffle(rows)
    folder.mkdir(parents=True, exist_ok=True)
    size = len(rows) // NUM_CHUNKS + 1
    for number in portions:
        write_file(folder / f"{number}.parquet", table, rows[number * size :][:size])
    return str(folder)


@pytest.fixture(scope="module")
def interrupted(spark, awkward_export, tmp_path_factory):
    """Runs each stream in portions, failing once before and once after a batch is published."""
    root = tmp_path_factory.mktemp("streams")
    commit, failures = Dataset.commit, {}

    def flaky_commit(dataset):
        moment = failures.pop(Path(dataset.folder).parent.name, None)
        if moment == "before":
            raise OSError("stopped before publishing")
        commit(dataset)
        if moment == "after":
            raise OSError("stopped after publishing")
        return dataset

    def run_through(job):
        def run(*portions):
            folder = root / job.__name__
            feeds = {
                option: write_feed_chunks(
                    awkward_export, table, folder / table, portions
                )
                for option, table in FEEDS[job].items()
            }
            return job(
                spark,
                awkward_export,
                str(folder / "output"),
                files_per_batch=1,
                **feeds,
            )

        for portion, moment in enumerate(("after", "before")):
            failures[job.__name__] = moment
            with pytest.raises(StreamingQueryException, match=f"stopped {moment}"):
                run(portion)
        run(2)
        return run(), open_dataset(spark, str(root / job.__name__ / "output"))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(FEEDS)) as pool:
        patch.setattr(Dataset, "commit", flaky_commit)
        return {job: pool.submit(run_through, job) for job in FEEDS}


@pytest.mark.parametrize("job", FEEDS)
def test_restarts_lose_and_repeat_nothing(interrupted, awkward_export, job):
    result, published = interrupted[job].result()
    assert_matches_sql(result, awkward_export, load_equivalent_sql(job))
    assert published.version == NUM_CHUNKS


def test_accepted_and_rejected_stops_make_up_the_input(
    spark, interrupted, awkward_export
):
    rejected, published = interrupted[stops.stop_validation_stream].result()
    both = published["accepted_stops"].union(rejected.drop("reason"))
    assert_same_rows(both, open_dataset(spark, awkward_export)["route_data"])


def test_every_form_is_accounted_for_and_no_id_is_used_twice(
    spark, interrupted, awkward_export
):
    _, published = interrupted[stations.station_forms_stream].result()
    accepted, rejected = (
        published[name].select("form_id")
        for name in ("accepted_forms", "rejected_forms")
    )
    assert_same_rows(
        accepted.union(rejected),
        query_duckdb(awkward_export, "SELECT form_id FROM station_forms"),
    )
    for table, key in (("stations", "station_id"), ("trains", "train_id")):
        assert (
            published[table].select(key).distinct().count() == published[table].count()
        )


def run_micro_batches(
    spark, job, source: str, table: str, batches, folder: Path, **options
) -> list[Dataset]:
    """The stored dataset after each batch."""
    (folder / "feed").mkdir()
    versions = []
    for number, rows in enumerate(batches):
        write_file(folder / "feed" / f"{number}.parquet", table, rows)
        job(spark, source, str(folder / "output"), str(folder / "feed"), **options)
        versions.append(open_dataset(spark, str(folder / "output")))
    return versions


def test_the_stored_staff_are_current_after_every_batch(spark, export, tmp_path):
    def change(number, op, inn, station=None):
        return number, datetime(2025, 1, number), op, inn, *[None] * 4, station

    others = [(f"other {number}", 9) for number in range(20)]
    batches = [
        [change(5, "DELETE", "a"), change(6, "UPDATE", "b", 2)],
        [change(4, "UPDATE", "a", 3)],
    ]
    source = export(staff=[("a", 1), ("b", 1), *others])
    versions = run_micro_batches(
        spark, staff.staff_merge_stream, source, "staff_changes", batches, tmp_path
    )
    for stored in versions:
        assert_same_rows(
            stored["staff"].select("inn", "station_id"), [("b", 2), *others]
        )
    first, second = (set(stored.tables["staff"].paths) for stored in versions)
    assert len(first) == 4 and len(first - second) == 1


def test_the_stored_traffic_is_current_and_only_touched_days_are_rewritten(
    spark, export, tmp_path
):
    def stop(route, day):
        return route, 1, 7, datetime(2025, 1, day)

    batches = [[stop(1, 1), stop(1, 2)], [stop(1, 1), stop(2, 2), stop(2, 2)]]
    first, second = run_micro_batches(
        spark, stops.station_traffic_stream, export(), "route_data", batches, tmp_path
    )
    for stored, later_stops in ((first, 1), (second, 2)):
        days = stored["daily_traffic"].select("arrival_day", "total_stops")
        assert_same_rows(days, [(date(2025, 1, 1), 1), (date(2025, 1, 2), later_stops)])
    (kept,) = set(first.tables["daily_traffic"].paths) & set(
        second.tables["daily_traffic"].paths
    )
    assert kept.endswith("2025-01-01")


def match_batch(spark, source: str, folder: Path, number: int, **tables):
    """Deliver one more file of routes and one of stops, and match them."""
    for table in ("routes", "route_data"):
        (folder / table).mkdir(exist_ok=True)
        write_file(folder / table / f"{number}.parquet", table, tables.get(table, []))
    feeds = (str(folder / name) for name in ("output", "routes", "route_data"))
    return stops.match_stops_stream(spark, source, *feeds)


def test_matching_searches_only_stored_tables_and_by_distinct_ids(
    spark, export, tmp_path, as_if_large, monkeypatch
):
    searched = []
    plans = []
    folders_of = Layout.folders_of

    def watched(layout, ids):
        searched.append(sorted(collect_tuples(ids)))
        return folders_of(layout, ids)

    def match(number):
        calls = [(number + 1, stop, 1, noon) for stop in range(3)]
        return match_batch(
            spark,
            source,
            tmp_path,
            number,
            routes=[(number, 1, 1, 1, 1, noon, noon)],
            route_data=calls,
        )

    monkeypatch.setattr(Layout, "folders_of", watched)
    source, noon = export(), datetime(2025, 1, 1, 12)
    with watching_writes(lambda frame: plans.append(get_physical_plan(frame))):
        match(0)
    assert not searched and not re.search("LeftSemi|LeftAnti", "".join(plans))
    assert match(1).count() == 3
    assert searched and all(ids == [(1,), (2,)] for ids in searched)


def test_matching_copes_with_nulls_copies_and_empty_batches(
    spark, export, tmp_path, as_if_large
):
    begins, noon, ends = (datetime(2025, 1, 1, hour) for hour in (11, 12, 13))
    route = (1, 1, 7, 1, 1, begins, ends)
    untimed = (2, 1, 8, 1, 1, None, ends)
    crowd = [(1, number, 5, noon) for number in range(30)]
    early = [
        *crowd,
        *[(1, None, None, begins)] * 2,
        (1, 40, 5, None),
        (2, 1, 5, noon),
        (None, 1, 5, noon),
    ]
    batches = [
        {},
        {"route_data": early},
        {"routes": [route, route, untimed, (None, 1, 9, 1, 1, begins, ends)]},
        {"routes": [route], "route_data": [*early, (1, 41, 5, ends), (3, 1, 5, noon)]},
    ]
    source = export()
    matched = [
        match_batch(spark, source, tmp_path, number, **tables)
        for number, tables in enumerate(batches)
    ]
    assert matched[0].isEmpty() and matched[1].isEmpty()
    expected = [
        *((*stop, 7, 3600.0) for stop in crowd),
        (1, None, None, begins, 7, 0.0),
        (1, 41, 5, ends, 7, 7200.0),
    ]
    assert_same_rows(matched[-1], expected)
    waiting = open_dataset(spark, str(tmp_path / "output"))["waiting_stops"]
    assert_same_rows(waiting, [(None, 1, 5, noon), (3, 1, 5, noon)])


def test_a_stream_removes_its_own_files_once_they_are_long_replaced(
    spark, export, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "RETAINED_VERSIONS", 1)
    (tmp_path / "feed").mkdir()
    for number in range(3):
        hire = {"change_id": number, "op": "INSERT", "new_station_id": 1}
        write_file(tmp_path / "feed" / f"{number}.parquet", "staff_changes", [hire])
    source = export(stations=[(1, "А", None, None, 0)])
    output = tmp_path / "output"
    counts = staff.staff_count_stream(
        spark, source, str(output), str(tmp_path / "feed"), files_per_batch=1
    )
    assert_same_rows(counts, [(1, 3)])
    assert len(list(output.glob("v*/staff_counts.parquet/by_bucket=*"))) == 2


def test_all_streams_can_share_their_sources_folder(spark, export, tmp_path):
    leaves = {
        "change_id": 1,
        "changed_at": datetime(2025, 1, 1),
        "op": "DELETE",
        "inn": "a",
        "old_station_id": 1,
    }
    folder = export(stations=[(1, "А", None, None, 5)], staff_changes=[leaves])
    for job in FEEDS:
        job(spark, folder, folder)
    assert set(TABLES) <= set(open_dataset(spark, folder).tables)
    assert_same_rows(staff.staff_count_stream(spark, folder, folder), [(1, 4)])

    copy = shutil.copytree(
        folder, tmp_path / "copy", ignore=shutil.ignore_patterns("_versions")
    )
    with pytest.raises(ValueError, match="lost the tables"):
        staff.staff_count_stream(spark, folder, str(copy))


def test_a_table_that_was_appended_to_streams_whole(spark, export, output, tmp_path):
    def route(number):
        return open_dataset(spark, export(routes=[(number, 1, 1, 1)]))["routes"]

    grown = open_dataset(spark, export(stations=[(1, "А")], routes=[(1, 1, 1, 1)]))
    for total in (2, 3):
        grown = grown.append(routes=route(total)).publish(output)
        report = routes.report_departures_stream(
            spark, output, str(tmp_path / "report")
        )
        assert_same_rows(report, [("А", total, None)])


def test_a_feed_without_files_gives_the_starting_counts(spark, export, tmp_path):
    folder = export(stations=[(1, "А", None, None, 4)])
    assert_same_rows(
        staff.staff_count_stream(spark, folder, feed=str(tmp_path)), [(1, 4)]
    )


def test_a_stream_can_keep_running_but_not_resume_without_its_checkpoint(
    spark, export, tmp_path
):
    source = export()
    feed = tmp_path / "feed"
    output = tmp_path / "output"
    feed.mkdir()
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stops.stop_validation_stream,
            spark,
            source,
            str(output),
            str(feed),
            every="1 second",
        )
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        (active,) = spark.streams.active
        try:
            write_file(tmp_path / "stops.parquet", "route_data", [(1,)])
            (feed / "stops.parquet").hardlink_to(tmp_path / "stops.parquet")
            while active.isActive and not open_dataset(spark, str(output)).version:
                active.processAllAvailable()
        finally:
            active.stop()
    assert_same_rows(running.result(), [(1, None, None, None, None, "not_null")])

    copy = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(ValueError, match="cannot be resumed"):
        stops.stop_validation_stream(spark, source, str(copy), str(feed))

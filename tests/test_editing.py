"""The bulk editing jobs give what applying the edits one at a time gives, tables included."""

from __future__ import annotations

from collections import Counter
from unittest.mock import DEFAULT, patch

import pytest

from switchyard import TABLES, open_dataset
from switchyard.operators.edits import replay
from switchyard.operators.ids import MAX_ID
from switchyard.plans.editing import deletes, duplicates, inserts, updates
from tests.compare import assert_same_rows, collect_dicts, watching_writes
from tests.one_at_a_time import Database

JOBS = {
    inserts.insert_rows: Database.insert_each,
    inserts.validate_batch: Database.insert_batches,
    updates.update_rows: Database.update_each,
    updates.edit_staff_with_counts: Database.edit_staff,
    updates.replay_form_edits: Database.replay,
    deletes.delete_by_key: Database.delete_each,
}


def assert_tables_match(spark, output, database):
    published = open_dataset(spark, output)
    for name in TABLES:
        distinct = {tuple(row.values()) for row in collect_dicts(published[name])}
        assert_same_rows(distinct, database.rows[name])


@pytest.fixture(scope="module")
def checked(spark, run_checks, tmp_path_factory):
    outputs = tmp_path_factory.mktemp("edited")

    def check(job, folder):
        database = Database(folder)
        output = str(outputs / job.__name__)
        assert_same_rows(job(spark, folder, output), JOBS[job](database))
        assert_tables_match(spark, output, database)

    return run_checks(check, JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_outcomes_and_tables(checked, job):
    checked[job].result()


def test_route_updates_are_tallied_per_route(spark, awkward_export, output):
    database = Database(awkward_export)
    keys = {edit.edit_id: edit.key for edit in database.edits("update")}
    tally = Counter(
        (keys[edit_id], outcome == "updated")
        for edit_id, _, outcome in database.update_each(["routes"])
    )
    expected = [
        (
            *route.values(),
            tally[(route["route_id"],), True],
            tally[(route["route_id"],), False],
        )
        for route in database.rows["routes"]
    ]
    assert_same_rows(updates.update_routes(spark, awkward_export, output), expected)
    assert_tables_match(spark, output, database)


ROUTE = {
    **dict.fromkeys(TABLES["routes"].names[:5], "1"),
    "departure_time": "2025-01-01",
    "arrival_time": "2025-01-02",
}


def build_edit_log(edits) -> list[dict]:
    return [
        {"edit_id": number, "op": op, "table_name": table, **fields}
        for number, (op, table, fields) in enumerate(edits)
    ]


def assert_replay_matches_reference(spark, export, output, edits):
    folder = export(
        stations=[(1, "А")], trains=[(1,)], form_edits=build_edit_log(edits)
    )
    database = Database(folder)
    assert_same_rows(
        updates.replay_form_edits(spark, folder, output), database.replay()
    )
    assert_tables_match(spark, output, database)


def test_a_route_that_comes_and_goes_again_and_again_takes_few_passes(
    spark, export, output
):
    cycle = [
        ("insert", "routes", ROUTE),
        (
            "insert",
            "route_data",
            {"route_id": "1", "stop_number": "1", "station_id": "1"},
        ),
        ("delete", "stations", {"station_id": "1"}),
        ("delete", "routes", {"route_id": "1"}),
    ]
    at_most_four = [DEFAULT] * 4 + [AssertionError("too many passes")]
    with patch.object(replay, "play", wraps=replay.play, side_effect=at_most_four):
        assert_replay_matches_reference(spark, export, output, cycle * 200 + cycle[:2])


def test_edits_that_each_overturn_the_next_come_out_right_and_leave_the_rest_alone(
    spark, export, output
):
    # Every route just misses its station, but would have kept it alive. This takes a pass per cycle.
    cycle = [
        ("delete", "stations", {"station_id": "1"}),
        ("insert", "routes", ROUTE),
        ("insert", "stations", {"station_id": "1", "name": "Б"}),
    ]
    unrelated = [
        ("insert", "crews", {"crew_name": f"Бригада {number // 2}"})
        for number in range(200)
    ]
    answer, ledger_sizes = replay._answers, []

    def measured(ledger, tokens):
        ledger_sizes.append(ledger.count())
        return answer(ledger, tokens)

    with patch.object(replay, "_answers", measured):
        assert_replay_matches_reference(spark, export, output, cycle * 4 + unrelated)
    assert ledger_sizes[0] > 400 and max(ledger_sizes[2:]) < 100


def test_a_replay_counts_the_rows_that_refer_to_a_station_without_storing_them(
    spark, export
):
    stops = [(1, number, 1) for number in range(500)]
    edits = build_edit_log([("delete", "stations", {"station_id": "1"})])
    folder = export(stations=[(1, "А")], route_data=stops, form_edits=edits)
    written = []
    with watching_writes(written.append):
        outcomes = updates.replay_form_edits(spark, folder).select("outcome")
    assert_same_rows(outcomes, [("refused",)])
    assert max(rows.count() for rows in written if rows.columns[0] == "token") < 10


def test_a_station_is_free_just_when_its_last_reference_goes_whatever_the_copies(
    spark, export, output
):
    removals = [
        ("delete", "routes", {"route_id": "1"}),
        ("delete", "route_data", {"route_id": "2", "stop_number": "1"}),
        ("delete", "routes", {"route_id": "2"}),
    ]
    attempt = ("delete", "stations", {"station_id": "1"})
    folder = export(
        stations=[(1, "А"), (2, "Б")],
        routes=[(1, 1, None, 1, 1)] * 2 + [(2, 2, None, 2, 2)],
        route_data=[(2, 1, 1)] * 3 + [(2, 2, 1)] * 2 + [(2, None, 1)],
        form_edits=build_edit_log(
            [edit for removal in removals for edit in (removal, attempt)]
        ),
    )
    database = Database(folder)
    assert_same_rows(
        updates.replay_form_edits(spark, folder, output), database.replay()
    )
    assert_tables_match(spark, output, database)


def test_an_id_that_was_merged_away_is_never_handed_out_again(spark, export, output):
    twins = [(1, "А", "0000000001"), (2, "Б", "0000000001")]
    folder = export(
        stations=twins,
        form_edits=build_edit_log([("insert", "stations", {"name": "В"})]),
    )
    duplicates.merge_duplicate_stations(spark, folder, output)
    merged = open_dataset(spark, output).with_files(
        form_edits=f"{folder}/form_edits.parquet"
    )
    assert_same_rows(
        inserts.insert_stations(spark, merged).select("station_id", "name"),
        [(1, "А"), (3, "В")],
    )


def test_inserts_that_can_get_no_id_are_set_aside(spark, export, output):
    edits = [
        ("insert", "crews", {"batch_id": 1, "crew_id": str(MAX_ID), "crew_name": "А"}),
        ("insert", "crews", {"batch_id": 2, "crew_name": "Б"}),
        ("insert", "positions", {"batch_id": 2, "position_name": "В"}),
    ]
    folder = export(form_edits=build_edit_log(edits))
    outcomes = inserts.insert_rows(spark, folder, output).select("outcome", "new_id")
    assert_same_rows(outcomes, [("inserted", MAX_ID), ("no_id", None), ("inserted", 1)])
    published = open_dataset(spark, output)
    assert_same_rows(
        published["rejected_edits"].select("edit_id", "reason"), [(1, "no_id")]
    )
    assert_same_rows(published["crews"], [(MAX_ID, "А")])
    assert_same_rows(
        inserts.validate_batch(spark, folder), [(1, 1, 0, True), (2, 2, 1, False)]
    )

"""End-to-end job and CLI tests on a four-station railway small enough to verify by hand.

This is the project's golden fixture: ids and counts are fixed, and names are fictitious.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from switchyard import open_dataset
from switchyard.cli import main
from switchyard.plans.browsing.browser import browse_table
from switchyard.plans.editing import deletes, inserts, previews, updates
from switchyard.plans.reports import counts, views
from switchyard.plans.staffing import feed, head_counts
from switchyard.schema import FEED_SCHEMAS, UNKNOWN_ADDRESS
from switchyard.sources.dataset import MissingTable
from tests.compare import assert_same_rows, query_duckdb, collect_tuples

LEAVES = datetime(2026, 5, 1, 10)
ARRIVES = datetime(2026, 5, 1, 22)

# All names and tax numbers are made up.
RAILWAY = {
    "stations": [
        (1, "Север", "0000000001", "д. 1", 9),
        (2, "Юг", "0000000002", "д. 2", 2),
        (3, "Восток", "0000000003", "", 1),
        (4, "Южный порт", "0000000004", UNKNOWN_ADDRESS, 0),
    ],
    "train_types": [(n, f"тип {n}") for n in range(1, 5)],
    "positions": [(n, f"должность {n}") for n in range(1, 6)],
    "crews": [(n, f"звено {n}") for n in range(1, 4)],
    "trains": [
        (n, station, n % 4 + 1, f"поезд {n}")
        for n, station in enumerate([1, 2, 3, 2, 1, 1, 2, 4], 1)
    ],
    "staff": [
        (f"{n:012d}", station, f"человек {n}", position, crew)
        for n, (station, position, crew) in enumerate(
            [(1, 1, 1), (1, 3, 1), (1, 5, None), (2, 1, 2), (2, 4, 2), (3, 1, 3)]
            + [(1, 2, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1), (1, 5, None), (1, 1, None)],
            start=1,
        )
    ],
    "routes": [
        (n, origin, train, origin, destination, LEAVES, ARRIVES, origin)
        for n, (train, origin, destination) in enumerate(
            [
                (1, 1, 2),
                (3, 3, 4),
                (5, 1, 3),
                (6, 1, 4),
                (1, 1, 2),
                (2, 2, 4),
                (7, 2, 3),
            ],
            start=1,
        )
    ],
    "route_data": [(1, 1, 4), (2, 1, 1), (3, 1, 4), (4, 1, 1)],
}


@pytest.fixture
def railway(export):
    """Return a factory that exports the railway with an ``(op, table, fields)`` edit log and any extra tables."""

    def build(*edits, **tables):
        edit_log = [
            {"edit_id": n, "batch_id": 1, "op": op, "table_name": table, **fields}
            for n, (op, table, fields) in enumerate(edits, start=1)
        ]
        return export(**{**RAILWAY, "form_edits": edit_log, **tables})

    return build


def open_dataset_with_feeds(spark, dataset_path, export):
    """Open a published dataset and attach the feed files from an export."""
    feeds = {name: f"{export}/{name}.parquet" for name in FEED_SCHEMAS}
    return open_dataset(spark, dataset_path).with_files(**feeds)


def outcomes(result_df):
    return [
        outcome
        for (outcome,) in collect_tuples(result_df.orderBy("edit_id").select("outcome"))
    ]


def read_head_counts(spark, folder):
    return [
        row[4]
        for row in sorted(collect_tuples(open_dataset(spark, folder)["stations"]))
    ]


def test_reports(spark, railway):
    folder = railway()
    departures = collect_tuples(counts.report_departures(spark, folder))
    assert departures == [("Север", 4, 1), ("Юг", 2, 2), ("Восток", 1, 3)]
    trains_df = counts.report_trains_per_station(
        spark, folder, name_filter="ю", direction="ascending"
    )
    assert collect_tuples(trains_df) == [("Южный порт", 1, 1), ("Юг", 3, 2)]
    base_query = "SELECT station_id, total_trains FROM v_known_address_stations"
    joined_df = views.run_sql(
        spark,
        folder,
        f"{base_query} LEFT JOIN v_station_train_stats ON name = station_name",
    )
    assert_same_rows(joined_df, [(1, 3), (2, 3), (3, None)])


def test_browsing(spark, export):
    folder = export(trains=[(1, 2), (2, None), (10, 10), (21, 10)])

    def get_station_ranks(**options):
        result_df = browse_table(
            spark, folder, "trains", sort_column="station_id", **options
        )
        return collect_tuples(result_df.select("station_id", "sort_rank"))

    assert get_station_ranks() == [(2, 1), (10, 2), (10, 2), (None, 4)]
    assert get_station_ranks(direction="descending") == [
        (None, 1),
        (10, 2),
        (10, 2),
        (2, 4),
    ]
    assert get_station_ranks(search_text="2") == [(10, 1), (None, 2)]
    assert len(get_station_ranks(search_column="station_id", search_text="%")) == 3
    with pytest.raises(ValueError, match="no column"):
        get_station_ranks(search_column="colour")
    with pytest.raises(ValueError, match="no table"):
        browse_table(spark, folder, "depots")


def test_deletes_restricted_by_foreign_keys_are_rejected(spark, railway, output):
    folder = railway(
        ("delete", "routes", {"route_id": "1"}),
        ("delete", "trains", {"train_id": "4"}),
        ("delete", "stations", {"station_id": "4"}),
        ("delete", "crews", {"crew_id": "3"}),
    )
    result_df = deletes.delete_by_key(spark, folder, output).orderBy("edit_id")
    assert [row[2:] for row in collect_tuples(result_df)] == [("deleted", 0)] * 2 + [
        ("refused", 6),
        ("refused", 2),
    ]
    after = open_dataset(spark, output)
    assert (after["routes"].count(), after["route_data"].count()) == (6, 3)
    rejected_df = after["rejected_edits"].select("edit_id", "station_id", "reason")
    assert_same_rows(rejected_df, [(3, "4", "refused"), (4, None, "refused")])


def test_replay_reflects_earlier_edits_to_other_rows(spark, railway, output):
    new_hire = {
        "inn": "000000000099",
        "station_id": "50",
        "full_name": "новичок",
        "position_id": "1",
    }
    cases = {
        ("insert", "staff", 1): (new_hire, "foreign_key"),
        ("insert", "stations", 1): (
            {"station_id": "50", "name": "Запад", "inn": "0000000003"},
            "duplicate",
        ),
        ("update", "stations", 1): (
            {"station_id": "3", "inn": "0000000033"},
            "updated",
        ),
        ("insert", "stations", 2): (
            {"station_id": "50", "name": "Запад", "inn": "0000000003"},
            "inserted",
        ),
        ("insert", "staff", 2): (new_hire, "inserted"),
        ("delete", "crews", 1): ({"crew_id": "3"}, "refused"),
        ("delete", "routes", 1): ({"route_id": "2"}, "deleted"),
        ("update", "route_data", 1): (
            {"route_id": "2", "stop_number": "1", "station_id": "2"},
            "not_found",
        ),
        ("update", "staff", 1): (
            {"inn": "000000000006", "crew_id": "1", "station_id": "4"},
            "updated",
        ),
        ("delete", "crews", 2): ({"crew_id": "3"}, "deleted"),
    }
    folder = railway(
        *((op, table, fields) for (op, table, _), (fields, _) in cases.items())
    )
    assert outcomes(updates.replay_form_edits(spark, folder, output)) == [
        outcome for _, outcome in cases.values()
    ]
    assert read_head_counts(spark, output) == [9, 2, 0, 1, 1]


def test_form_inserts_station_and_trains_idempotently(spark, railway, output):
    entries = [
        {"train_type_id": 1, "name": "а"},
        None,
        {"train_type_id": 2, "name": "б"},
    ]
    forms = [
        (1, LEAVES, "Запад", "0000000005", "", [{"train_type_id": 77, "name": "в"}]),
        (2, LEAVES, "Запад", "0000000005", "", entries),
    ]
    folder = railway(station_forms=forms)
    expected = [(1, "unknown_train_type", None, None, None), (2, "accepted", 5, 9, 10)]
    assert_same_rows(previews.preview_station_forms(spark, folder), expected)
    assert inserts.insert_station_with_trains(spark, folder, output).count() == 2
    assert (
        inserts.insert_station_with_trains(
            spark, open_dataset_with_feeds(spark, output, folder), output
        ).count()
        == 0
    )
    after = open_dataset(spark, output)
    assert_same_rows(
        after["stations"].where("station_id > 4"), [(5, "Запад", "0000000005", "", 0)]
    )
    assert_same_rows(
        after["trains"].where("train_id > 8"), [(9, 5, 1, "а"), (10, 5, 2, "б")]
    )
    assert collect_tuples(after["dropped_entries"]) == [
        (2, 2, None, None, "empty_entry")
    ]


def test_id_is_not_reused_after_delete(spark, railway, output):
    folder = railway(
        ("insert", "crews", {"crew_name": "ночное"}),
        ("delete", "crews", {"crew_id": "4"}),
    )
    assert inserts.insert_rows(spark, folder, output).first().new_id == 4
    assert outcomes(
        deletes.delete_by_key(
            spark, open_dataset_with_feeds(spark, output, folder), output
        )
    ) == ["deleted"]
    assert (
        inserts.insert_rows(
            spark, open_dataset_with_feeds(spark, output, folder), output
        )
        .first()
        .new_id
        == 5
    )


def test_truncating_crews_cascades_to_dependent_tables(spark, railway, output):
    assert_same_rows(
        deletes.truncate_cascade(spark, railway(), output, tables=["crews"]),
        [
            ("train_types", False, 4, 4, 5),
            ("positions", False, 5, 5, 6),
            ("crews", True, 3, 0, 1),
            ("stations", False, 4, 4, 5),
            ("trains", False, 8, 8, 9),
            ("staff", True, 12, 0, None),
            ("routes", True, 7, 0, 1),
            ("route_data", True, 4, 0, None),
        ],
    )
    assert read_head_counts(spark, output) == [0, 0, 0, 0]


def test_count_drift_persists_after_incremental_update_until_rebuild(
    spark, railway, output
):
    insert_event = {
        "change_id": 1,
        "changed_at": LEAVES,
        "op": "INSERT",
        "inn": "9" * 12,
        "new_station_id": 2,
    }
    folder = railway(
        stations=[(2, "Юг", None, None, 7)], staff_changes=[insert_event, insert_event]
    )
    head_counts.staff_count_delta(spark, folder, output)
    assert read_head_counts(spark, output) == [8]
    with pytest.raises(MissingTable, match="staff_changes"):
        head_counts.staff_count_delta(spark, output, output)
    feed.staff_merge_changes(
        spark, open_dataset_with_feeds(spark, output, folder), output
    )
    assert collect_tuples(head_counts.staff_count_rebuild(spark, output, output)) == [
        (2, 8, 3, 5, True)
    ]
    assert collect_tuples(head_counts.staff_count_rebuild(spark, output)) == [
        (2, 3, 3, 0, False)
    ]


def test_position_counts_can_be_refreshed_incrementally(
    spark, awkward_export, export, output
):
    staff = query_duckdb(awkward_export, "FROM staff")
    early, late = (
        query_duckdb(awkward_export, f"FROM staff_changes WHERE change_id {op} 70")
        for op in ("<", ">=")
    )
    head_counts.report_staff_refresh(
        spark, export(staff=staff, staff_changes=late), output
    )
    incremental_df = head_counts.report_staff_refresh(
        spark, export(staff_changes=early), output, counts=output
    )
    single_run_df = head_counts.report_staff_refresh(spark, awkward_export)
    assert_same_rows(
        *(
            df.where("count_after != 0").drop("count_before")
            for df in (incremental_df, single_run_df)
        )
    )


def test_cli(spark, railway, output, capsys):
    folder = railway()
    assert main(["report_departures", folder, "--name-filter", "ЮГ"]) == 0
    stdout = capsys.readouterr().out
    assert "Юг" in stdout and "Север" not in stdout

    table_override = f"stations={railway(stations=[(2, 'Полдень')])}/stations.parquet"
    assert main(["report_departures", folder, "--read", table_override]) == 0
    assert "Полдень" in capsys.readouterr().out

    assert (
        main(["gen_staff", "--size", "1", "--surnames", "А", "Б", "--save", output])
        == 0
    )
    assert spark.read.parquet(output).where("full_name RLIKE '^[АБ] '").count() == 300

    assert main(["browse_table", folder, "--table", "depots"]) == 1
    assert "no table 'depots'" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "staff_count_stream" in capsys.readouterr().out

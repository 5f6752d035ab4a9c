"""Tests for dictionary ordering, key lookups, serving reports from a store, and version diffs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from switchyard import TABLES, open_dataset
from switchyard.plans.browsing.browser import (
    browse_dictionary_order,
    browse_table,
    sort_by_column,
)
from switchyard.plans.browsing.keys import fetch_rows, rows_with_pending_edits
from switchyard.plans.equivalent_sql import load_equivalent_sql
from switchyard.plans.reports import served
from switchyard.plans.storage.versions import diff_table_versions
from switchyard.sources.layouts import Layout
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
)
from tests.one_at_a_time import Database

IN_DICTIONARY_ORDER = ["ель", "Ёмкость", "ёрш", "Жук", "жуки", "Яр", None]


@pytest.mark.parametrize("direction, step", [("ascending", 1), ("descending", -1)])
def test_any_text_column_sorts_in_dictionary_order(spark, export, direction, step):
    folder = export(crews=list(enumerate(sorted(IN_DICTIONARY_ORDER, key=str))))
    for sorted_df in (
        browse_table(
            spark,
            folder,
            "crews",
            None,
            "",
            "crew_name",
            direction,
            dictionary_order=True,
        ),
        sort_by_column(
            spark, folder, "crews", "crew_name", direction, dictionary_order=True
        ),
        browse_dictionary_order(spark, folder, "crews", "crew_name", direction),
    ):
        assert [row[-2:] for row in collect_tuples(sorted_df)] == list(
            zip(IN_DICTIONARY_ORDER[::step], range(1, 8))
        )


@pytest.mark.parametrize(
    "table, column", [("depots", None), ("crews", "name"), ("crews", "crew_id")]
)
def test_dictionary_order_requires_a_text_column(spark, empty_export, table, column):
    with pytest.raises(ValueError, match=column or table):
        browse_dictionary_order(spark, empty_export, table, column)


def test_fetch_rows_looks_up_provided_keys(spark, export):
    folder = export(
        route_data=[(1, 1, 7), (1, 1, 7), (1, 1, 8), (1, 2, 7), (2, None, 7)]
    )
    keys_df = spark.createDataFrame(
        [(1, "1"), (1, "1"), (3, "1"), (None, "2")], "stop_number int, route_id string"
    )
    assert_same_rows(
        fetch_rows(spark, folder, "route_data", keys_df).drop(
            "arrival_time", "departure_time"
        ),
        [(True, 2, 1, 1, 7), (True, 2, 1, 1, 8), (False, 1, 1, 3, None)],
    )
    for table, error_pattern in (("depots", "no table"), ("staff", "inn")):
        with pytest.raises(ValueError, match=error_pattern):
            fetch_rows(spark, folder, table, keys_df)


def test_every_key_with_pending_edits_is_fetched(spark, awkward_export):
    database = Database(awkward_export)
    fetched_df = rows_with_pending_edits(spark, awkward_export)
    edits = [*database.edits("update"), *database.edits("delete")]
    expected = []
    for (table, key), requests in Counter(
        (edit.table, edit.key) for edit in edits if edit.key
    ).items():
        key_columns = TABLES[table].key
        matches = [
            row
            for row in database.rows[table]
            if tuple(map(row.get, key_columns)) == key
        ]
        base_row = dict.fromkeys(fetched_df.columns) | {
            "table_name": table,
            "found": bool(matches),
            "requests": requests,
        }
        expected += [base_row | row for row in matches or [dict(zip(key_columns, key))]]
    assert_same_rows(fetched_df, expected)


def test_new_session_serves_reports_without_joining_on_station_id(
    spark, small_export, output
):
    served.build_station_store(spark, small_export, output)
    store = open_dataset(spark, output)
    source = open_dataset(spark, small_export)
    assert_same_rows(
        store["staff_by_station"].select(*TABLES["staff"].names), source["staff"]
    )
    reports_df = served.answer_station_reports(spark.newSession(), small_export, output)
    assert not re.search(r"(Join|Exchange) .*station_id", get_physical_plan(reports_df))
    assert_matches_sql(
        reports_df, small_export, load_equivalent_sql(served.serve_station_reports)
    )
    large_layout = Layout.in_buckets("id", None, spark.range(10**6))
    assert large_layout.buckets > 4 * store.tables["staff_by_station"].layout.buckets


def test_version_diff_reports_updates_only_for_unambiguous_keys(spark, export, output):
    old_version = export(
        route_data=[
            (1, 1, 7),
            (1, 1, 7),
            (1, 2, 7),
            (1, 2, 8),
            (1, 3, 7),
            (1, 3, 8),
            (1, None, 7),
        ]
    )
    new_version = export(
        route_data=[(1, 1, 7), (1, 2, 7), (1, 2, None), (1, 3, 9), (1, None, 8)]
    )
    diff_table_versions(spark, old_version, new_version, "route_data", output)
    diff_df = open_dataset(spark, output)["route_data_diff"]
    assert_same_rows(
        diff_df.select(
            "op", "stop_number", "old_station_id", "new_station_id", "changed_columns"
        ),
        [
            ("UPDATE", 2, 8, None, ["station_id"]),
            *(
                ("DELETE", stop_number, station, None, [])
                for stop_number, station in ((3, 7), (3, 8), (None, 7))
            ),
            *(
                ("INSERT", stop_number, None, station, [])
                for stop_number, station in ((3, 9), (None, 8))
            ),
        ],
    )

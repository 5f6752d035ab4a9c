"""Boundary-case tests for the timetable and staffing jobs, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from switchyard.plans.equivalent_sql import load_equivalent_sql
from switchyard.plans.staffing.feed import staff_feed_audit, staff_history
from switchyard.plans.timetable.platforms import (
    station_peak_occupancy,
    transfer_connections,
)
from switchyard.plans.timetable.resources import crew_monthly_hours, double_bookings
from switchyard.plans.timetable.upkeep import stop_sequence_audit
from tests.compare import assert_matches_sql, assert_same_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def at(minutes: int) -> datetime:
    """Return the timestamp offset by ``minutes`` from 2025-02-01 00:00, a month boundary."""
    return datetime(2025, 2, 1) + timedelta(minutes=minutes)


def make_route(
    route_id, departure_time, arrival_time, train=None, crew=None, start=None, end=None
) -> tuple:
    return route_id, None, train, start, end, departure_time, arrival_time, crew


def change(change_id, minutes, op, inn, old=(None,) * 4, new=(None,) * 4) -> tuple:
    return change_id, at(minutes), op, inn, *old, *new


def test_transfer_window_bounds_are_inclusive(spark, export):
    inbound_route = make_route(1, None, at(0), end=7)
    routes = [
        inbound_route,
        inbound_route,
        make_route(5, at(10), None, start=7),
        make_route(9, None, at(0), end=8),
    ]
    departures = {
        1: at(30),
        2: at(10) - ONE_MICROSECOND,
        4: at(10),
        5: at(10),
        6: at(60),
        7: at(60) + ONE_MICROSECOND,
    }
    folder = export(
        routes=routes,
        route_data=[
            (route_id, 1, 7, None, time) for route_id, time in departures.items()
        ],
    )
    assert_same_rows(
        transfer_connections(spark, folder),
        [(1, 7, 3, 4, at(10)), (9, 8, 0, None, None)],
    )


def test_finds_connections_across_midnight_with_nulls_and_duplicates(spark, export):
    arrivals = [
        (1, -30, 7),
        (2, -60, 7),
        (3, -10, 7),
        (4, -30, 8),
        (None, -30, 7),
        (5, -30, None),
    ]
    routes = [
        make_route(route_id, None, at(minutes), end=station)
        for route_id, minutes, station in arrivals
    ]
    departures = [
        (7, 11, -5),
        (7, 12, 0),
        (7, 1, 5),
        (7, 13, 30),
        (7, None, 1),
        (None, 14, 1),
        (8, 4, 0),
        (8, 15, 20),
    ]
    stops = [
        (route_id, 1, station, None, at(minutes))
        for station, route_id, minutes in departures
    ]
    folder = export(
        routes=[*routes, make_route(6, None, None, end=7)] * 2,
        route_data=[*stops, (16, 1, 7)] * 2,
    )
    assert_same_rows(
        transfer_connections(spark, folder),
        [
            (1, 7, 3, 11, at(-5)),
            (2, 7, 2, 11, at(-5)),
            (3, 7, 3, 12, at(0)),
            (4, 8, 1, 15, at(20)),
        ],
    )


@pytest.mark.parametrize(
    "earliest, latest", [(0, 0), (-90, 90), (0, 1439), (0, 1440), (600, 9000)]
)
def test_transfer_window_supports_any_length(spark, export, earliest, latest):
    offsets = range(-6000, 6000, 360)
    routes = [
        make_route(route_id, at(minutes), at(minutes + 720), start=7, end=7)
        for route_id, minutes in enumerate(offsets)
    ]
    statement = load_equivalent_sql(transfer_connections).replace(
        "10 MINUTE", f"({earliest}) MINUTE"
    )
    statement = statement.replace("60 MINUTE", f"({latest}) MINUTE")
    folder = export(routes=routes)
    assert_matches_sql(
        transfer_connections(spark, folder, earliest, latest), folder, statement
    )


def test_back_to_back_routes_are_not_double_bookings(spark, export):
    routes = [
        *[make_route(1, at(0), at(60), train=1)] * 2,
        make_route(2, at(0), at(60), train=1),
        make_route(3, at(60), at(90), train=1, crew=5),
        make_route(4, at(90) - ONE_MICROSECOND, at(99), crew=5),
        make_route(5, at(50), at(10), train=1, crew=5),
    ]
    assert_same_rows(
        double_bookings(spark, export(routes=routes)),
        [("train", 1, 1, 1), ("train", 2, 1, 1), ("crew", 3, 5, 1), ("crew", 4, 5, 1)],
    )


def test_crew_hours_split_at_month_boundary_and_count_overlaps_once(spark, export):
    routes = [
        *[make_route(1, at(-120), at(180), crew=1)] * 2,
        make_route(2, at(60), at(90), crew=1),
        make_route(3, at(150), at(240), crew=1),
        make_route(4, at(-30), at(0), crew=2),
        make_route(5, at(0), at(0), crew=2),
        make_route(6, at(0), at(60)),
    ]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert_same_rows(
        crew_monthly_hours(spark, export(routes=routes)),
        [
            (1, january, 1, 2.0, 2.0),
            (1, february, 3, 5.0, 4.0),
            (2, january, 1, 0.5, 0.5),
        ],
    )


def test_simultaneous_departure_and_arrival_do_not_overlap(spark, export):
    intervals = [(-20, 5), (-20, 5), (0, 10), (5, 15), (30, 40), (35, 45), (7, 7)]
    stops = [(1, 1, 7, at(arrival), at(departure)) for arrival, departure in intervals]
    folder = export(route_data=[*stops, (2, 1, None, at(0), at(9))])
    assert_same_rows(station_peak_occupancy(spark, folder), [(7, 5, 2, at(0))])


def test_stop_order_is_checked_against_all_lower_stop_numbers(spark, export):
    stops = [
        (1, 0, 7, at(-1), at(50)),
        (1, 2, 7, at(50), None),
        *[(1, 5, 7, at(40), at(101))] * 2,
        (1, 5, 8, at(60), at(100)),
        (1, None, 7, at(-9), at(-8)),
        (2, 1, 7, at(0), at(100)),
        (3, 9, 7, None, None),
    ]
    folder = export(
        routes=[make_route(1, at(0), at(100)), make_route(2, at(0), at(100))],
        route_data=stops,
    )
    assert_same_rows(stop_sequence_audit(spark, folder), [(1, 3, 2, 1)])


def test_staff_history_starts_period_on_rehire_but_not_on_name_change(spark, export):
    changes = [
        *[change(1, 0, "INSERT", "a", new=(1, "Ро", 1, None))] * 2,
        change(2, 10, "UPDATE", "a", new=(1, "Ра", 1, None)),
        change(4, 20, "DELETE", "a"),
        change(3, 20, "UPDATE", "a", new=(2, "Ра", 1, None)),
        change(0, 30, "INSERT", "a", new=(2, "Ра", 1, None)),
        change(6, 40, "MERGE", "a"),
    ]
    assert_same_rows(
        staff_history(spark, export(staff_changes=changes)),
        [
            (1, "a", 1, 1, None, at(0), at(20)),
            (3, "a", 2, 1, None, at(20), at(20)),
            (0, "a", 2, 1, None, at(30), None),
        ],
    )


def test_feed_audit_matches_any_stored_row_and_updates_state_on_invalid_changes(
    spark, export
):
    first, second, third = ((station, "Ро", 1, None) for station in (1, 2, 3))
    changes = [
        *[change(1, 0, "UPDATE", "a", second, third)] * 2,
        change(2, 1, "UPDATE", "a", first, second),
        change(3, 2, "DELETE", "a", second),
        change(4, 3, "DELETE", "a", second),
        change(5, 0, "INSERT", "b", new=first),
        change(6, 0, "UPDATE", "c", first, second),
    ]
    folder = export(
        staff=[("a", *first), ("a", *second), ("b", *first)], staff_changes=changes
    )
    assert_same_rows(
        staff_feed_audit(spark, folder),
        [
            (2, "a", 1, "old_values_differ"),
            (4, "a", 3, "not_present"),
            (5, "b", None, "already_present"),
            (6, "c", None, "not_present"),
        ],
    )

"""The graph jobs against textbook algorithms in plain Python."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from switchyard import open_dataset
from switchyard.operators.graph import (
    connected_components,
    shortest_path_costs,
    page_rank,
)
from switchyard.plans.editing.duplicates import merge_duplicate_stations
from switchyard.plans.equivalent_sql import load_equivalent_sql
from switchyard.plans.network import reach, structure
from switchyard.plans.quality.checks import check_foreign_keys
from switchyard.plans.timetable.journeys import leg_running_times
from switchyard.schema import get_referencing_columns
from tests.compare import assert_same_rows, query_duckdb, collect_tuples


class ReferenceNetwork:
    def __init__(self, folder):
        self.folder = folder
        self.stations = [
            row["station_id"] for row in query_duckdb(folder, "FROM stations")
        ]
        self.routes = query_duckdb(folder, "SELECT DISTINCT * FROM routes")
        stops = query_duckdb(folder, "FROM route_data")
        busy = Counter(stop["station_id"] for stop in stops)
        self.origin = min(
            self.stations, key=lambda station: (-busy[station], station), default=None
        )
        calls = {
            route["route_id"]: [
                (route["departure_station_id"], -np.inf, None, route["departure_time"]),
                (route["arrival_station_id"], np.inf, route["arrival_time"], None),
            ]
            for route in self.routes
        }
        for route_id, number, station, arrival, departure in (
            stop.values() for stop in stops
        ):
            calls.get(route_id, []).append((station, number, arrival, departure))
        self.calls = [
            [call for call in route if call[0] in self.stations]
            for route in calls.values()
        ]

    def dijkstra(self, first_cost, edges):
        """Edges are ``(from, to, function from the cost there to the new cost or None)``."""
        leaving = defaultdict(list)
        for source, target, cost_after in edges:
            leaving[source].append((target, cost_after))
        best, queue = {}, [(first_cost, self.origin)]
        while queue:
            cost, station = heapq.heappop(queue)
            if station not in best and station in self.stations:
                best[station] = cost
                for target, cost_after in leaving[station]:
                    if cost_after(cost) is not None:
                        heapq.heappush(queue, (cost_after(cost), target))
        return [(station, best.get(station)) for station in self.stations]

    def call_pairs(self):
        return (pair for route in self.calls for pair in product(route, route))

    def fewest_rides(self):
        rides = [
            (a, b)
            for a, b in self.call_pairs()
            if None not in (a[1], b[1]) and a[1] < b[1]
        ]
        return self.dijkstra(0, [(a[0], b[0], lambda cost: cost + 1) for a, b in rides])

    def earliest_arrival(self):
        edges = [
            (a[0], b[0], lambda now, a=a, b=b: b[2] if now <= a[3] else None)
            for a, b in self.call_pairs()
            if a[3] and b[2] and a[3] < b[2]
        ]
        return self.dijkstra(datetime(2025, 2, 1), edges)

    def shortest_running_time(self):
        edges = [
            (leg["from_station_id"], leg["to_station_id"], leg["min_seconds"].__add__)
            for leg in query_duckdb(self.folder, load_equivalent_sql(leg_running_times))
        ]
        return self.dijkstra(0.0, edges)

    def groups(self, linked_sets):
        group_of = {station: {station} for station in self.stations}
        for linked in linked_sets:
            joined = set().union(*(group_of[station] for station in linked))
            group_of.update(dict.fromkeys(joined, joined))
        return [
            (station, min(group), len(group)) for station, group in group_of.items()
        ]

    def network_components(self):
        return self.groups([call[0] for call in route] for route in self.calls)

    def merge_duplicate_stations(self):
        sharing = defaultdict(list)
        for station_id, name, inn, address, _ in (
            s.values() for s in query_duckdb(self.folder, "FROM stations")
        ):
            name, address = (
                (text or "").strip(" ").lower() for text in (name, address)
            )
            if len(inn or "") in (10, 12):
                sharing[inn].append(station_id)
            if name and address not in ("", "адрес не указан"):
                sharing[name, address].append(station_id)
        uses = Counter(
            row[column]
            for table, columns in get_referencing_columns("stations").items()
            for row in query_duckdb(self.folder, f"FROM {table}")
            for column in columns
        )
        groups = self.groups(sharing.values())
        return [
            (own, first, size, uses[own] * (own != first))
            for own, first, size in groups
        ]

    def station_importance(self):
        ends = (
            (route["departure_station_id"], route["arrival_station_id"])
            for route in self.routes
        )
        links = [
            (a, b)
            for a, b in ends
            if a != b and a in self.stations and b in self.stations
        ]
        return exact_page_rank(self.stations, links)


def exact_page_rank(nodes, links):
    size = len(nodes)
    weights = np.zeros((size, size))
    for source, target in links:
        weights[nodes.index(target), nodes.index(source)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    passing = 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(np.eye(size) - passing, np.full(size, 0.15) / size))
    )


JOBS = [
    reach.fewest_rides,
    reach.earliest_arrival,
    reach.shortest_running_time,
    structure.network_components,
    structure.station_importance,
    merge_duplicate_stations,
]


@pytest.fixture(scope="module")
def checked(spark, run_checks):
    def check(job, folder):
        expected = getattr(ReferenceNetwork(folder), job.__name__)()
        if job is structure.station_importance:
            assert dict(collect_tuples(job(spark, folder))) == pytest.approx(
                expected, rel=0.01
            )
        else:
            assert_same_rows(job(spark, folder), expected)

    return run_checks(check, JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_against_brute_force(checked, job):
    checked[job].result()


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id AS one", "id + 1 AS other")
    found = connected_components(spark.range(1, 302).toDF("node"), links)
    assert_same_rows(
        found, [(node, 1, 300) for node in range(1, 301)] + [(301, 301, 1)]
    )


def test_page_rank_settles_on_a_one_way_loop(spark):
    nodes = list(range(12))
    links = [(0, 1), (1, 2), (2, 3), (3, 0)] + [(node, 0) for node in nodes[4:11]]
    edges = spark.createDataFrame(links, "source long, target long").selectExpr(
        "*", "1 AS weight"
    )
    scores = page_rank(spark.range(12).toDF("node"), edges)
    assert dict(collect_tuples(scores)) == pytest.approx(
        exact_page_rank(nodes, links), rel=0.01
    )


def test_another_origin_can_be_chosen(spark, export):
    folder = export(
        stations=[(1,), (2,), (3,)], routes=[(1, 1, 1, 1, 2), (2, 1, 1, 2, 3)]
    )
    assert_same_rows(
        reach.fewest_rides(spark, folder, origin=2), [(1, None), (2, 0), (3, 1)]
    )


def test_merging_leaves_no_duplicate_and_no_new_orphan(spark, awkward_export, output):
    merge_duplicate_stations(spark, awkward_export, output)
    before = open_dataset(spark, awkward_export)
    after = open_dataset(spark, output)
    assert after["stations"].count() < before["stations"].count()
    assert merge_duplicate_stations(spark, after).where("group_size > 1").isEmpty()
    assert_same_rows(
        check_foreign_keys(spark, after), check_foreign_keys(spark, before)
    )
    heads = [
        dataset["stations"].selectExpr("sum(staff_count)")
        for dataset in (before, after)
    ]
    assert_same_rows(*heads)


def test_later_steps_of_a_search_read_fewer_edges_and_free_the_earlier_ones(spark):
    # Node 0 leads to 300 others at once, and a chain of five goes on from the last of them.
    edges = spark.range(1, 306).selectExpr(
        "IF(id <= 300, 0, id - 1) AS node", "id AS target"
    )
    sizes, files = [], []

    def expand(remaining, reached):
        sizes.append(remaining.count())
        files.extend(remaining.inputFiles() + reached.inputFiles())
        return remaining.join(reached, "node").selectExpr(
            "target AS node", "cost + 1 AS cost"
        )

    costs = shortest_path_costs(
        spark.range(1).selectExpr("id AS node", "0 AS cost"), edges, expand
    )
    assert_same_rows(costs, [(node, max(node > 0, node - 299)) for node in range(306)])
    assert sizes[0] == 305 and max(sizes[2:]) <= 5
    assert {file for file in files if Path(urlparse(file).path).exists()} <= set(
        costs.inputFiles()
    )

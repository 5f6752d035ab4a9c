"""Iterative graph algorithms on edge tables.

Every step is a join and an aggregation, so a hub is reduced on the map side and never gathered in
one task. Each iteration is stored in the shared checkpoint folder, which keeps plans short and lets
the job outlive its executors. The test for stopping is measured during that write, and the iteration
before is then removed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, count_if, expr

from switchyard.operators.frames import union_all
from switchyard.operators.skew import can_broadcast, lookup_join, rows_without_keys
from switchyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    recording_scratch,
    release,
)

_RANK_STEPS_PER_CHECK = 8
_EDGES_PER_TASK = 1_000_000


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with its ``component``, the smallest node it is linked to, and its ``size``."""
    stars = component_stars(links)
    labelled = nodes.join(stars, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component"
    )
    return lookup_join(
        labelled, stars.groupBy("component").count(), "component", keys_from=stars
    ).selectExpr("node", "component", "coalesce(count, 0) + 1 AS size")


def component_stars(links: DataFrame) -> DataFrame:
    """Each ``node`` that is linked to a smaller one, with the smallest as its ``component``.

    ``links`` has the columns ``one`` and ``other``. The large-star and small-star steps of Kiveris
    et al. (2014) turn each component into a star around its smallest node. They shorten paths by
    half, so even a long chain takes few iterations, and they never add to the number of edges.
    """
    edges, measured = materialize_with_metrics(
        links.where("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct(),
        moved=count("*"),
    )
    # Links are often far fewer than the rows that the session's partitions are sized for.
    tasks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        measured["moved"] // _EDGES_PER_TASK,
    )
    while measured["moved"]:
        earlier = edges
        edges, measured = materialize_with_metrics(
            _small_star(_large_star(edges), edges).coalesce(tasks),
            moved=count_if("moved"),
        )
        release(earlier)
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    smallest = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges.select("high", "low"), smallest, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, keys_from: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    rehung = lookup_join(edges, smallest, "high", "inner", keys_from).selectExpr(
        "IF(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
    return rehung.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def shortest_path_costs(
    start: DataFrame,
    edges: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """The least ``cost`` at which each ``node`` can be reached from those in ``start``.

    ``expand`` maps the edges and reached nodes to the nodes and costs one step further; a step must
    not lower the cost. Only the nodes that just improved are expanded, until none does.

    A node that costs no more than any of those is settled. Whenever a third of the open nodes are,
    they are set aside, and the ``edges`` that have one as their ``node`` or ``target`` are dropped.
    So later steps read less and less.
    """
    edges, counted = materialize_with_metrics(
        edges, nodes=approx_count_distinct("node")
    )
    open_nodes, finished = counted["nodes"], []
    best = materialize(start.selectExpr("node", "cost", "true AS improved"))
    while True:
        earlier = best
        best, measured = _relax(best, edges, expand)
        release(earlier)
        if not measured["improved"]:
            release(edges)
            return union_all([*finished, best]).select("node", "cost")
        if 3 * measured["settled"] > max(open_nodes, 0):
            finished.append(best.where("settled"))
            earlier = edges
            for end in {"node", "target"} & set(edges.columns):
                edges = rows_without_keys(
                    edges, finished[-1].selectExpr(f"node AS {end}")
                )
            edges = materialize(edges)
            release(earlier)
            best = best.where("NOT settled")
            open_nodes = open_nodes - measured["settled"]


def _relax(
    best: DataFrame,
    edges: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
) -> tuple[DataFrame, dict[str, int]]:
    """The costs one step later, stored, and how many nodes have ``improved`` and are ``settled``."""
    with recording_scratch() as intermediates:
        frontier = best.where("improved").select("node", "cost")
        # Stored on its own, a small frontier of a large graph is seen to be small and is broadcast.
        frontier = frontier if can_broadcast(frontier) else materialize(frontier)
        offers = expand(edges, frontier)
    merged = union_all(
        [best.selectExpr("node", "cost", "cost AS known"), offers]
    ).groupBy("node")
    costs = merged.agg(
        F.min("cost").alias("cost"), expr("NOT min(cost) <=> min(known) AS improved")
    )
    settled = ~col("improved") & (col("cost") <= frontier.agg(F.min("cost")).scalar())
    result = materialize_with_metrics(
        costs.withColumn("settled", settled),
        improved=count_if("improved"),
        settled=count_if("settled"),
    )
    release(*intermediates)
    return result


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Each ``node`` with its PageRank ``score``, within ``tolerance`` of its exact value.

    ``links`` has one row per ``source`` and ``target``, with a ``weight``. The score that dead ends
    give back is shared evenly, so it only scales the result: it is enough to solve
    ``x = 1 + damping * links * x`` and normalise. If a step changes no value by more than ``e``,
    every value is within a share ``e`` of the solution, which gives a proven point to stop.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = materialize(
        lookup_join(links, totals, "source", "inner").select(
            col("source").alias("node"),
            "target",
            (col("weight") * damping / col("total")).alias("share"),
        )
    )
    linked = shares.selectExpr(
        "explode(array(node, target)) AS node", "1D AS value"
    ).distinct()
    ones = materialize(linked)

    def step(values: DataFrame) -> DataFrame:
        passed = lookup_join(shares, values, "node", "inner").selectExpr(
            "target", "share * value"
        )
        return ones.union(passed).groupBy("node").agg(F.sum("value").alias("value"))

    # Trains that shuttle between two stations make the error decay slowly, at exactly the damping
    # rate. Extrapolating over two steps removes that part (Haveliwala et al., 2003). One-way loops
    # can make it harmful, so it is dropped as soon as it does no better than plain steps.
    values, last_change, extrapolate, superseded = ones, math.inf, True, []
    while True:
        for _ in range(_RANK_STEPS_PER_CHECK - 2):
            values = step(values)
        older = materialize(values)
        release(*superseded)
        old = step(older)
        history = older.toDF("node", "older").join(old.toDF("node", "old"), "node")
        history, measured = materialize_with_metrics(
            history.join(step(old), "node"),
            change=expr("coalesce(max(abs(value - old)), 0)"),
        )
        if measured["change"] <= tolerance / (2 + tolerance):
            break
        extrapolate &= measured["change"] < last_change * damping**_RANK_STEPS_PER_CHECK
        last_change = measured["change"]
        superseded = [older, history]
        decay = damping**2 if extrapolate else 0.0
        values = history.select(
            "node", ((col("value") - decay * col("older")) / (1 - decay)).alias("value")
        )
    solved = nodes.join(history.select("node", "value"), "node", "left").fillna(
        1.0, ["value"]
    )
    return solved.select(
        "node", (col("value") / solved.agg(F.sum("value")).scalar()).alias("score")
    )

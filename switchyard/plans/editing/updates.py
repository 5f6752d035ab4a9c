"""Jobs that update rows. Each publishes the full updated dataset without modifying its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from switchyard.operators.edits.replay import replay_edits
from switchyard.operators.edits.tokens import KEY_TEXT_SQL
from switchyard.operators.edits.updates import edit_staff, update_each
from switchyard.operators.head_counts import adjust_head_counts
from switchyard.plans.editing.quarantine import publish_change
from switchyard.schema import ROUTES
from switchyard.sources.dataset import Source, open_dataset


def update_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the submitted updates to all tables by key and return each update's ``outcome``.

    The outcome is the first that applies: ``bad_key``, ``unreadable``, ``not_found``,
    ``ambiguous``, ``empty``, ``not_null``, ``max_length``, ``tax_id``, ``time_order``,
    ``foreign_key``, ``duplicate``, or otherwise ``updated``.
    """
    dataset = open_dataset(spark, source)
    result = update_each(dataset, dataset["form_edits"])
    publish_change(result, output)
    return result.outcomes.select("edit_id", "table_name", "outcome")


def update_routes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the submitted route updates; return each route with ``applied`` and ``refused`` counts."""
    dataset = open_dataset(spark, source)
    result = update_each(dataset, dataset["form_edits"], [ROUTES])
    routes_df = publish_change(result, output)["routes"]
    # A modified table is written already deduplicated, so only an unchanged one needs it here.
    if result.dataset.tables["routes"] is dataset.tables["routes"]:
        routes_df = routes_df.distinct()
    outcome_counts_df = result.outcomes.groupBy(
        expr(f"CAST({KEY_TEXT_SQL} AS bigint) AS route_id")
    ).agg(
        expr("count_if(outcome = 'updated') AS applied"),
        expr("count_if(outcome != 'updated') AS refused"),
    )
    return routes_df.join(outcome_counts_df, "route_id", "left").fillna(
        0, ["applied", "refused"]
    )


def edit_staff_with_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the submitted staff inserts, updates and deletes; return head count changes by station."""
    dataset = open_dataset(spark, source)
    result, staff_moves_df = edit_staff(dataset, dataset["form_edits"])
    publish_change(result, output)
    return adjust_head_counts(dataset["stations"], staff_moves_df).selectExpr(
        "station_id", "added", "removed", "new_count AS staff_count"
    )


def replay_form_edits(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the full edit log in order, enforcing all constraints, and publish the final dataset.

    Returns each edit with its target or assigned ``row_key`` and its ``outcome``: ``inserted``,
    ``updated``, ``deleted``, or the reason it was not applied.
    """
    dataset = open_dataset(spark, source)
    result = replay_edits(dataset, dataset["form_edits"])
    publish_change(result, output)
    return result.outcomes.selectExpr(
        "edit_id", "table_name", "op", f"{KEY_TEXT_SQL} AS row_key", "outcome"
    )

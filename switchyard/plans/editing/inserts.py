"""Jobs that insert rows. Each publishes the full updated dataset without modifying its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from switchyard.operators.edits.inserts import insert_batches, insert_each
from switchyard.operators.edits.typed import EditResult
from switchyard.operators.frames import union_all
from switchyard.operators.registration import register_stations
from switchyard.plans.editing.quarantine import publish_change
from switchyard.schema import CREWS, POSITIONS, STATIONS, TRAIN_TYPES
from switchyard.sources.dataset import Source, open_dataset

NAME_TABLES = (TRAIN_TYPES, POSITIONS, CREWS)


def insert_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the submitted inserts to all tables and return each one's ``outcome`` and ``new_id``.

    The outcome is the first that applies: ``empty``, ``unreadable``, ``not_null``, ``max_length``,
    ``tax_id``, ``time_order``, ``foreign_key``, ``duplicate``, ``no_id`` (serial keys are
    exhausted), or otherwise ``inserted``.
    """
    dataset = open_dataset(spark, source)
    result = insert_each(dataset, dataset["form_edits"])
    publish_change(result, output)
    return result.outcomes


def insert_stations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert the submitted stations and return the full table, with ``edit_id`` set on new rows."""
    dataset = open_dataset(spark, source)
    result = insert_each(dataset, dataset["form_edits"], [STATIONS])
    inserted_df = result.outcomes.dropna().selectExpr("new_id AS station_id", "edit_id")
    return publish_change(result, output)["stations"].join(
        inserted_df, "station_id", "left"
    )


def insert_skip_conflicts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert new train type, position and crew names, silently skipping existing ones.

    Submitted IDs are ignored. Returns the rows of all three tables, with ``edit_id`` set on new rows.
    """
    dataset = open_dataset(spark, source)
    edits_without_ids_df = dataset["form_edits"].withColumns(
        {spec.key[0]: lit("") for spec in NAME_TABLES}
    )
    updated_dataset, outcomes_df = insert_each(
        dataset, edits_without_ids_df, NAME_TABLES
    )
    published = publish_change(
        EditResult(updated_dataset, outcomes_df.where("outcome != 'duplicate'")), output
    )
    names_df = union_all(
        published[spec.name]
        .toDF("id", "name")
        .selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in NAME_TABLES
    )
    inserted_df = outcomes_df.dropna().selectExpr(
        "table_name", "new_id AS id", "edit_id"
    )
    return names_df.join(inserted_df, ["table_name", "id"], "left")


def validate_batch(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply each batch only if all of its inserts are valid, and return a summary per batch.

    Every constraint violation is published to ``violations`` with its edit, rule and column.
    """
    dataset = open_dataset(spark, source)
    result, violations_df = insert_batches(dataset, dataset["form_edits"])
    result.dataset.replace(violations=violations_df).publish(output)
    return result.outcomes.groupBy("batch_id").agg(
        expr("count(*) AS inserts"),
        expr("count_if(outcome = 'bad') AS bad_inserts"),
        expr("every(outcome = 'inserted') AS accepted"),
    )


def insert_station_with_trains(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Register each form's station and trains atomically, and return the new trains.

    Invalid forms are published to ``rejected_forms``, and incomplete entries from any form's
    train list to ``dropped_entries``. Both include a ``reason``.
    """
    dataset = open_dataset(spark, source)
    registration = register_stations(dataset, dataset["station_forms"])
    registration.dataset.replace(
        rejected_forms=registration.rejected_forms,
        dropped_entries=registration.dropped_entries,
    ).publish(output)
    return registration.new_trains

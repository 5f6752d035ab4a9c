"""Dry runs that show how submitted forms would be parsed, without modifying any data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from switchyard.functions.fields import parse_field
from switchyard.operators.edits.inserts import assign_ids, parse_inserts
from switchyard.operators.edits.typed import (
    OPERATIONS,
    nullify_blank_fields,
    parse_edits,
)
from switchyard.operators.registration import explode_form_entries, register_stations
from switchyard.schema import (
    ALL_TABLES,
    ID,
    INTEGER,
    SERIAL_TABLES,
    STATIONS,
    TEXT,
    TIME,
    get_column_types,
)
from switchyard.sources.dataset import Source, open_dataset
from switchyard.sources.scratch import materialize


def coerce_form_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-blank integer or time field with its parsed value and a ``readable`` flag."""
    edits_df = nullify_blank_fields(
        open_dataset(spark, source)["form_edits"], ALL_TABLES
    )
    column_types = {
        name: data_type
        for name, data_type in get_column_types(ALL_TABLES).items()
        if data_type != TEXT
    }
    fields_df = edits_df.unpivot(
        "edit_id", list(column_types), "column_name", "raw_text"
    ).dropna()

    def parse_as(data_type: str) -> Column:
        columns = [name for name in column_types if column_types[name] == data_type]
        return when(
            col("column_name").isin(columns), parse_field(col("raw_text"), data_type)
        )

    return fields_df.withColumns(
        {
            "int_value": coalesce(parse_as(ID), parse_as(INTEGER)),
            "time_value": parse_as(TIME),
        }
    ).selectExpr("*", "int_value IS NOT NULL OR time_value IS NOT NULL AS readable")


def preview_typed_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each edit with its fields cast to their column types and a count of parse failures."""
    edits_df = parse_edits(
        open_dataset(spark, source)["form_edits"], ALL_TABLES, OPERATIONS
    )
    return edits_df.selectExpr(
        "edit_id",
        "table_name",
        "op",
        *get_column_types(ALL_TABLES),
        "size(unreadable) AS unreadable",
    )


def preview_new_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each submitted station before validation, with defaults applied to blank fields."""
    inserts_df = parse_inserts(open_dataset(spark, source)["form_edits"], [STATIONS])
    return inserts_df.select("edit_id", *STATIONS.names)


def preview_new_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the serial key each parseable insert would be assigned if all were accepted."""
    dataset = open_dataset(spark, source)
    inserts_df = parse_edits(dataset["form_edits"], SERIAL_TABLES, ["insert"])
    keys_df = inserts_df.select(
        "edit_id", "table_name", "unreadable", *(spec.key[0] for spec in SERIAL_TABLES)
    )
    parseable_df = materialize(keys_df).where("size(unreadable) = 0")
    return assign_ids(dataset, parseable_df, SERIAL_TABLES).rows.select(
        "edit_id", "table_name", "new_id"
    )


def preview_station_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcome, station ID and train ID range that each station form would produce."""
    dataset = open_dataset(spark, source)
    registration = register_stations(dataset, dataset["station_forms"])
    ids_df = registration.accepted.selectExpr(
        "form_id",
        "station_id",
        "first_train_id",
        "first_train_id + size(trains) - 1 AS last_train_id",
    )
    return registration.forms.select("form_id", "outcome").join(
        ids_df, "form_id", "left"
    )


def list_form_trains(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each station form's train list into one row per entry, with its 1-based position."""
    return explode_form_entries(open_dataset(spark, source)["station_forms"]).drop(
        "reason"
    )

"""Register new stations and their trains, applying each form atomically."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from switchyard.functions.text import trim_excess_padding
from switchyard.operators.ids import last_ids, record_last_ids
from switchyard.operators.skew import lookup_join
from switchyard.operators.windows import RunningSum, ordered_groups
from switchyard.schema import STATIONS, TRAINS
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize, materialize_with_metrics

_MAX_STATION_NAME_LENGTH = STATIONS.column("name").max_length
_MAX_TRAIN_NAME_LENGTH = TRAINS.column("name").max_length

# Reason for dropping an entry from a form's train list; null for a complete entry.
_ENTRY_ERROR_SQL = """CASE
    WHEN entry IS NULL THEN 'empty_entry'
    WHEN coalesce(entry.train_type_id, 0) = 0 THEN 'no_train_type'
    WHEN coalesce(entry.name, '') = '' THEN 'no_train_name' END"""

# Reason for rejecting a form, covering only the checks that need no other data.
_FORM_ERROR_SQL = f"""CASE
    WHEN coalesce(name, '') = '' THEN 'no_name'
    WHEN coalesce(array_size(trains), 0) = 0 THEN 'no_trains'
    WHEN length(rtrim(name)) > {_MAX_STATION_NAME_LENGTH}
      OR exists(trains, train -> length(rtrim(train.name)) > {_MAX_TRAIN_NAME_LENGTH}) THEN 'max_length'
    WHEN coalesce(length(inn), 0) NOT IN {STATIONS.column("inn").tax_id_lengths} THEN 'tax_id' END"""


@dataclass(frozen=True)
class RegistrationResult:
    """The result of processing a batch of registration forms.

    ``dataset`` includes the new stations and trains. ``forms`` holds every form with its
    ``outcome``, and ``accepted`` holds the accepted forms with their ``station_id``.
    """

    dataset: Dataset
    forms: DataFrame
    accepted: DataFrame

    @property
    def new_trains(self) -> DataFrame:
        return _build_new_trains(self.accepted)

    @property
    def rejected_forms(self) -> DataFrame:
        rejected_df = self.forms.where("outcome != 'accepted'").drop("trains")
        return rejected_df.withColumnRenamed("outcome", "reason")

    @property
    def dropped_entries(self) -> DataFrame:
        return explode_form_entries(self.forms).where("reason IS NOT NULL")


def explode_form_entries(forms_df: DataFrame) -> DataFrame:
    """Return one row per train list entry, with its ``list_position`` and a ``reason`` if incomplete."""
    entries_df = forms_df.selectExpr(
        "form_id", "posexplode(train_list) AS (index, entry)"
    )
    return entries_df.selectExpr(
        "form_id",
        "index + 1 AS list_position",
        "entry.*",
        f"{_ENTRY_ERROR_SQL} AS reason",
    )


def register_stations(dataset: Dataset, forms_df: DataFrame) -> RegistrationResult:
    """Append a station and its trains for each accepted form, assigning ids in form order."""
    validated_df, added_counts = materialize_with_metrics(
        validate_forms(dataset, forms_df),
        stations=expr("count_if(outcome = 'accepted')"),
        trains=expr(
            "coalesce(sum(IF(outcome = 'accepted', array_size(trains), 0)), 0)"
        ),
    )
    id_offsets = last_ids(dataset, [STATIONS, TRAINS])
    running_counts = ordered_groups(
        validated_df.where("outcome = 'accepted'"), ["outcome"], ["form_id"]
    ).before(
        stations_before=RunningSum("1"), trains_before=RunningSum("array_size(trains)")
    )
    accepted_df = running_counts.rows.select(
        "form_id",
        (col("stations_before") + (id_offsets["stations"] + 1)).alias("station_id"),
        trim_excess_padding(col("name"), _MAX_STATION_NAME_LENGTH).alias(
            "station_name"
        ),
        "inn",
        "address",
        (col("trains_before") + (id_offsets["trains"] + 1)).alias("first_train_id"),
        "trains",
    )
    updated = dataset.append(
        stations=accepted_df.selectExpr(
            "station_id", "station_name AS name", "inn", "address", "0 AS staff_count"
        ),
        trains=_build_new_trains(accepted_df)
        .withColumnRenamed("train_name", "name")
        .select(*TRAINS.names),
    )
    updated = record_last_ids(
        updated,
        {table: id_offsets[table] + added_counts[table] for table in id_offsets},
    )
    return RegistrationResult(updated, validated_df, accepted_df)


def validate_forms(dataset: Dataset, forms_df: DataFrame) -> DataFrame:
    """Validate the forms, adding their complete entries as ``trains`` and an ``outcome``.

    The outcome is ``accepted`` or the rejection reason. If several valid forms share a tax id that
    no station has yet, the one with the lowest ``form_id`` is accepted; a form rejected for another
    reason does not reserve the tax id.
    """
    prechecked_df = forms_df.selectExpr(
        "*", f"filter(train_list, entry -> {_ENTRY_ERROR_SQL} IS NULL) AS trains"
    ).selectExpr("*", f"{_FORM_ERROR_SQL} AS fault")
    form_types_df = prechecked_df.selectExpr(
        "form_id", "explode(array_distinct(trains.train_type_id)) AS train_type_id"
    )
    unknown_types_df = lookup_join(
        form_types_df, dataset["train_types"], "train_type_id", "anti"
    )
    type_errors_df = unknown_types_df.selectExpr(
        "form_id", "'unknown_train_type' AS type_fault"
    ).distinct()
    checked_df = materialize(
        prechecked_df.join(type_errors_df, "form_id", "left")
        .withColumn("fault", coalesce("fault", "type_fault"))
        .drop("type_fault")
    )

    candidates_df = (
        checked_df.where("fault IS NULL")
        .groupBy("inn")
        .agg(F.min("form_id").alias("form_id"))
    )
    existing_inns_df = lookup_join(
        dataset["stations"].select("inn"), candidates_df, "inn", "semi"
    ).distinct()
    accepted_df = candidates_df.join(existing_inns_df, "inn", "anti").selectExpr(
        "form_id", "'accepted' AS won"
    )
    return checked_df.join(accepted_df, "form_id", "left").selectExpr(
        *forms_df.columns, "trains", "coalesce(fault, won, 'inn_taken') AS outcome"
    )


def _build_new_trains(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.selectExpr("*", "posexplode(trains) AS (index, train)").select(
        expr("first_train_id + index AS train_id"),
        "form_id",
        "station_id",
        "station_name",
        "inn",
        "address",
        "train.train_type_id",
        trim_excess_padding(col("train.name"), _MAX_TRAIN_NAME_LENGTH).alias(
            "train_name"
        ),
    )

"""Detect and merge duplicate station records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lower,
    trim,
    when,
)

from switchyard.operators.frames import union_all
from switchyard.operators.graph import connected_components
from switchyard.operators.head_counts import with_staff_count
from switchyard.operators.ids import last_ids, record_last_ids
from switchyard.operators.skew import lookup_join, lookup_join_all
from switchyard.schema import STATIONS, UNKNOWN_ADDRESS, get_referencing_columns
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize


def merge_duplicate_stations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each group of duplicate stations into its lowest ID and remap all foreign keys to it.

    Stations match on a well-formed tax ID, or on name and non-placeholder address ignoring case and
    surrounding spaces. Matching is transitive. Returns every station with its ``survivor_id``,
    its ``group_size`` and the number of references to it that were remapped.
    """
    dataset = open_dataset(spark, source)
    stations_df = dataset["stations"]
    groups_df = materialize(
        connected_components(
            stations_df.selectExpr("station_id AS node"),
            _build_duplicate_links(stations_df),
        )
    ).toDF("station_id", "survivor_id", "group_size")
    _merge_station_groups(dataset, groups_df).publish(output)

    references_df = union_all(
        dataset[table].selectExpr(f"explode(array({', '.join(fk_cols)})) AS station_id")
        for table, fk_cols in get_referencing_columns("stations").items()
    )
    return groups_df.join(
        references_df.groupBy("station_id").count(), "station_id", "left"
    ).selectExpr(
        *groups_df.columns,
        "IF(station_id = survivor_id, 0, coalesce(count, 0)) AS references_moved",
    )


def _build_duplicate_links(stations_df: DataFrame) -> DataFrame:
    """Link each station to the lowest ID with the same match key, giving n edges per group, not n²."""
    name, address = (lower(trim(column)) for column in ("name", "address"))
    has_valid_tax_id = length("inn").isin(*STATIONS.column("inn").tax_id_lengths)
    has_name_and_address = (
        (name != "") & (address != "") & (address != UNKNOWN_ADDRESS.lower())
    )
    match_keys = array(
        when(has_valid_tax_id, array("inn")),
        when(has_name_and_address, array(name, address)),
    )
    keyed_df = stations_df.select(
        col("station_id").alias("one"), explode(match_keys).alias("mark")
    ).dropna()
    key_stats_df = keyed_df.groupBy("mark").agg(
        F.min("one").alias("other"), count("*").alias("holders")
    )
    return lookup_join(keyed_df, key_stats_df.where("holders > 1"), "mark", "inner")


def _merge_station_groups(dataset: Dataset, groups_df: DataFrame) -> Dataset:
    stations_df = dataset["stations"]
    staff_totals_df = (
        stations_df.join(groups_df, "station_id")
        .groupBy(col("survivor_id").alias("station_id"))
        .agg(F.sum("staff_count").alias("group_count"))
    )
    updated_tables = {
        "stations": with_staff_count(
            stations_df.join(staff_totals_df, "station_id"), "group_count"
        )
    }
    id_mapping_df = groups_df.where("station_id != survivor_id").select(
        "station_id", "survivor_id"
    )
    for table, fk_cols in get_referencing_columns("stations").items():
        table_df = dataset[table]
        joined_df = lookup_join_all(
            table_df,
            [id_mapping_df.toDF(column, f"new_{column}") for column in fk_cols],
        )
        remapped_cols = {
            column: coalesce(f"new_{column}", column) for column in fk_cols
        }
        updated_tables[table] = joined_df.withColumns(remapped_cols).select(
            *table_df.columns
        )
    return record_last_ids(dataset, last_ids(dataset, [STATIONS])).replace(
        **updated_tables
    )

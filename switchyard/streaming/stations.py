"""Streaming job for station registration forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.registration import register_stations
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.streaming.runtime import read_feed, run_stream


def station_forms_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Register stations and their trains as forms arrive, accepting the first valid form per tax number.

    Returns one row per registered tax number with its valid form count, the accepted form ID,
    the new station ID, and that station's train count.
    """
    dataset = open_dataset(spark, source)

    def update(current: Dataset, forms: DataFrame) -> Dataset:
        registration = register_stations(current, forms)
        return registration.dataset.append(
            accepted_forms=registration.accepted.select("inn", "form_id", "station_id"),
            rejected_forms=registration.rejected_forms,
            dropped_entries=registration.dropped_entries,
        )

    stream = read_feed(dataset, "station_forms", feed, files_per_batch)
    result = run_stream("station_forms", stream, dataset, update, output, every)
    duplicate_counts = (
        result["rejected_forms"].where("reason = 'inn_taken'").groupBy("inn").count()
    )
    train_counts = (
        result["trains"]
        .groupBy("station_id")
        .count()
        .toDF("station_id", "total_trains")
    )
    return (
        result["accepted_forms"]
        .join(duplicate_counts, "inn", "left")
        .join(train_counts, "station_id")
        .selectExpr(
            "inn",
            "coalesce(count, 0) + 1 AS valid_forms",
            "form_id",
            "station_id",
            "total_trains",
        )
    )

"""Streaming jobs for the staff change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.head_counts import adjust_head_counts, to_station_movements
from switchyard.operators.skew import lookup_join, rows_with_keys, rows_without_keys
from switchyard.operators.staff_feed import get_latest_changes, changes_to_versions
from switchyard.schema import STAFF
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.layouts import Layout
from switchyard.sources.scratch import materialize
from switchyard.streaming.runtime import empty_like, read_feed, run_stream


def staff_count_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain each station's head count in ``staff_counts`` from deduplicated changes."""
    dataset = open_dataset(spark, source)
    changes = read_feed(dataset, "staff_changes", feed, files_per_batch)
    stream = changes.select("change_id", "op", "old_station_id", "new_station_id")
    initial_counts = dataset["stations"].selectExpr(
        "station_id", "CAST(staff_count AS bigint)"
    )

    def update(current: Dataset, batch: DataFrame) -> Dataset:
        movements = to_station_movements(batch)
        return current.rewrite(
            "staff_counts",
            movements,
            lambda counts: adjust_head_counts(counts, movements).selectExpr(
                "station_id", "new_count AS staff_count"
            ),
        )

    start = Dataset(spark).replace(
        Layout.in_buckets("station_id", buckets, initial_counts),
        staff_counts=initial_counts,
    )
    return run_stream(
        "staff_counts", stream, start, update, output, every, distinct=True
    )["staff_counts"]


def staff_merge_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge the change feed into ``staff`` and return its rows, each with its latest ``change_id``.

    ``staff_last_changes`` stores each employee's latest change, including deletes. Only a newer change
    replaces it, so out-of-order and duplicate changes are safe and the query needs no state store.
    """
    dataset = open_dataset(spark, source)
    stream = changes_to_versions(
        read_feed(dataset, "staff_changes", feed, files_per_batch)
    )

    def update(current: Dataset, batch: DataFrame) -> Dataset:
        batch_keys = batch.select("inn")
        previous_changes = rows_with_keys(
            current.near("staff_last_changes", batch_keys), batch_keys
        )
        latest_changes = materialize(
            get_latest_changes(previous_changes.unionByName(batch))
        )
        upserts = latest_changes.where("NOT deleted").select(*STAFF.names)
        return current.rewrite(
            "staff_last_changes",
            batch_keys,
            lambda df: rows_without_keys(df, batch_keys).unionByName(latest_changes),
        ).rewrite(
            "staff",
            batch_keys,
            lambda df: rows_without_keys(df, batch_keys).union(upserts),
        )

    layout = Layout.in_buckets("inn", buckets, dataset["staff"])
    start = Dataset(spark).replace(
        layout, staff=dataset["staff"].distinct(), staff_last_changes=empty_like(stream)
    )
    merged = run_stream("staff_merge", stream, start, update, output, every)
    return lookup_join(
        merged["staff"], merged["staff_last_changes"].select("inn", "change_id"), "inn"
    )

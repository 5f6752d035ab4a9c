"""Shared streaming utilities: feed reading, deduplication, and exactly-once publishing."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from switchyard.operators.frames import create_literal_df
from switchyard.schema import DECLARED_SCHEMAS
from switchyard.sources.dataset import Dataset, MissingTable, Table, open_dataset
from switchyard.sources.files import Folder
from switchyard.sources.scratch import materialize, new_shared_path, short_lived_scratch

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Retain replaced files for this many batches, since concurrent readers may still be using them.
RETAINED_VERSIONS = 20

_query_start_lock = Lock()


def read_feed(
    dataset: Dataset, name: str, feed: str | None, files_per_batch: int | None
) -> DataFrame:
    """Read the files of a table or feed as a stream, using its declared schema."""
    paths = (
        [Folder(dataset.spark, feed).uri]
        if feed
        else dataset.tables.get(name, Table()).paths
    )
    if not paths or feed and not Folder(dataset.spark, feed).has("."):
        raise MissingTable(
            f"name an existing folder in which the files of {name} arrive"
        )
    # A file source accepts a single folder or glob, and a glob can match both files and folders.
    parent = posixpath.commonprefix(list(paths)).rpartition("/")[0]
    pattern = ",".join(path.removeprefix(f"{parent}/") for path in paths)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = dataset.spark.readStream.schema(DECLARED_SCHEMAS[name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{parent}/{{{pattern}}}")


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's columns. The limit lets Spark optimise away its joins."""
    return create_literal_df(
        stream.sparkSession, [], stream.schema.toNullable().toDDL()
    ).limit(0)


def run_stream(
    name: str,
    stream: DataFrame,
    start: Dataset,
    update: Callable[[Dataset, DataFrame], Dataset],
    output: str | None,
    every: str | None,
    distinct: bool = False,
) -> Dataset:
    """Publish ``update(current dataset, batch)`` for each micro-batch, beginning from ``start``.

    The batch ID is committed atomically with the batch's changes. If Spark replays a batch after a
    restart, the ID shows whether it was already applied, which gives exactly-once semantics.
    With ``distinct``, rows are deduplicated within and across batches.
    """
    spark = start.spark
    output = output or new_shared_path(spark, "output")
    batch_id_key = f"{name}_batch"

    last_version_by_path: dict[str, int] = {}

    def load_current_dataset() -> Dataset:
        published = open_dataset(spark, output)
        dataset = (
            published
            if batch_id_key in published.properties
            else start.with_properties(**{batch_id_key: -1})
        )
        return dataset.without_feeds()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            # Evaluate each batch once, even if it was already applied: evaluation commits its state.
            batch_df = materialize(
                _filter_first_occurrences(batch) if distinct else batch, spark
            )
            dataset = load_current_dataset()
            if batch_id > dataset.properties[batch_id_key]:
                updated = update(dataset, batch_df).with_properties(
                    **{batch_id_key: batch_id}
                )
                _remove_expired_folders(updated.publish(output), last_version_by_path)

    checkpoint = f"_checkpoints/{name}"
    has_published = load_current_dataset().properties[batch_id_key] >= 0
    if has_published and not Folder(spark, output).has(checkpoint):
        raise ValueError(
            f"{output} has lost {checkpoint}, so it cannot be resumed: use a new folder"
        )
    if not has_published and Folder(spark, f"{output}/{checkpoint}/commits").last_name(
        "[0-9]*"
    ):
        raise ValueError(
            f"{output} has lost the tables of {name}, so it cannot be resumed: use a new folder"
        )
    writer = (
        (_with_occurrence_counts(stream) if distinct else stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/{checkpoint}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _use_default_state_settings(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    result = load_current_dataset()
    if result.properties[batch_id_key] < 0:
        return update(result, empty_like(stream))
    return result


def _with_occurrence_counts(stream: DataFrame) -> DataFrame:
    """Emit each input row with a ``_tally`` of -1, plus each distinct row with its cumulative count.

    ``dropDuplicates`` would shuffle all copies of a row to one task; a count pre-aggregates them.
    """
    cumulative_counts = stream.groupBy(*stream.columns).agg(count("*").alias("_tally"))
    return cumulative_counts.union(stream.withColumn("_tally", lit(-1)))


def _filter_first_occurrences(counts: DataFrame) -> DataFrame:
    """Return the distinct rows that did not occur in any earlier batch."""
    prior_counts = counts.groupBy(*counts.columns[:-1]).agg(
        F.sum("_tally").alias("_tally")
    )
    return prior_counts.where("_tally = 0").drop("_tally")


def _remove_expired_folders(
    published: Dataset, last_version_by_path: dict[str, int]
) -> None:
    """Delete folders written by this run that no retained version references."""
    last_version_by_path.update(dict.fromkeys(published.written, published.version))
    active_paths = {path for table in published.tables.values() for path in table.paths}
    for path, version in list(last_version_by_path.items()):
        if path in active_paths:
            last_version_by_path[path] = published.version
        elif published.version - version > RETAINED_VERSIONS:
            Folder(published.spark, path).remove()
            del last_version_by_path[path]


@contextmanager
def _use_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    with _query_start_lock:
        missing_settings = [
            name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in missing_settings:
            spark.conf.set(name, _STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)

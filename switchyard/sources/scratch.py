"""Intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

A result that is read more than once, or reused across iterations, is written there as Parquet.
This truncates its lineage, tolerates executor loss, and gives the optimiser accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from switchyard.session import is_local
from switchyard.sources.files import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_recorded_dfs: ContextVar[list[DataFrame] | None] = ContextVar("recorded", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="switchyard-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/switchyard/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is not needed after the application exits."""
    return f"{_scoped_folder.get() or get_application_folder(spark)}/{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back using ``spark``, which defaults to its own session."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if (recorded := _recorded_dfs.get()) is not None:
        recorded.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


@contextmanager
def recording_scratch() -> Iterator[list[DataFrame]]:
    """Track the DataFrames materialized inside the block so they can be released later."""
    token = _recorded_dfs.set([])
    try:
        yield _recorded_dfs.get()
    finally:
        _recorded_dfs.reset(token)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running streams don't accumulate it."""
    folder = Folder(spark, new_shared_path(spark, "scratch"))
    token = _scoped_folder.set(folder.uri)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block completes.

    Otherwise cleanup waits for JVM garbage collection, and a series of large steps fills the disks.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


def get_application_folder(spark: SparkSession) -> str:
    """Return a shared folder that is kept until the application exits, since lazy results may read it."""
    return _create_temp_folder(spark, get_shared_root(spark))


@cache
def _create_temp_folder(spark: SparkSession, root: str) -> str:
    folder = Folder(spark, f"{root}/switchyard/scratch-{uuid4().hex}")
    folder.file_system.mkdirs(folder.path)
    folder.file_system.deleteOnExit(folder.path)
    return folder.uri

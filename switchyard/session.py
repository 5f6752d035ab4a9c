"""Spark session setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: job results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which codegen would produce for wide form edit rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("switchyard").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs an action in a thread pool and returns a future.

    Exiting the context waits for all actions to finish. Actions start in submission order, so one
    can safely block on the result of an earlier one.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: Any) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), *args
            )

        yield submit


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently, so that small tables don't leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    with side_by_side(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent callables concurrently using ``map_in_parallel``."""
    return map_in_parallel(spark, lambda step: step(), steps)

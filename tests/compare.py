"""Helpers for reading tables with DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from switchyard.schema import DECLARED_SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in a plain Parquet export."""
    connection = duckdb.connect()
    for name in DECLARED_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(folder: str, sql: str) -> list[dict]:
    result = connect_duckdb(folder).execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, using Arrow to avoid converting timestamps to the local time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``watch`` with each DataFrame just before it is written as Parquet, from any thread."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer: DataFrameWriter, path: str) -> None:
        watch(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", patched_write):
        yield


def capture_job_plans(job: Callable[[], DataFrame]) -> list[str]:
    """Return the physical plans of a job's Parquet writes, followed by the plan of its result."""
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        plans.append(get_physical_plan(job()))
    return plans


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows (dicts or tuples) are equal as multisets, within floating-point tolerance."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    all_close = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        all_close
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    result = connect_duckdb(folder).execute(sql)
    assert actual.columns == [column[0] for column in result.description]
    assert_same_rows(actual, result.fetchall())


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-9)
    return one == other

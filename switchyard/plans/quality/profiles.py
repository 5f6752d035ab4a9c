"""Column profiling for inspecting a dataset before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.frames import union_all
from switchyard.schema import ALL_TABLES, TEXT, ColumnSpec, TableSpec
from switchyard.sources.dataset import Source, open_dataset

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB per column.
_SKETCH_BITS = 14


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's row count, null count, max string length and approximate distinct count.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    dataset = open_dataset(spark, source)
    return union_all(profile_table(dataset[spec.name], spec) for spec in ALL_TABLES)


def profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    profiles = df.selectExpr(
        f"array({', '.join(map(_build_profile_sql, spec.columns))}) AS profiles"
    )
    return profiles.selectExpr(f"'{spec.name}' AS table_name", "inline(profiles)")


def _build_profile_sql(column: ColumnSpec) -> str:
    name = column.name
    max_length_sql = (
        f"max(length({name}))" if column.type == TEXT else "CAST(NULL AS int)"
    )
    # Hash first so the sketch accepts timestamps and counts empty strings, which it would otherwise skip.
    sketch_sql = (
        f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
    )
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS total_rows,
        count(*) - count({name}) AS null_rows,
        {max_length_sql} AS longest,
        least(hll_sketch_estimate({sketch_sql}), count({name})) AS distinct_estimate)"""

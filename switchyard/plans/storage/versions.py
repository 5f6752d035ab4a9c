"""Compute the row-level diff between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from switchyard.operators.skew import rows_without_keys
from switchyard.schema import TableSpec, get_table_spec
from switchyard.sources.dataset import Source, open_dataset, publish_table
from switchyard.sources.scratch import materialize


def diff_table_versions(
    spark: SparkSession,
    source: Source,
    newer: Source,
    table: str,
    output: str | None = None,
) -> DataFrame:
    """Publish the changes to ``table`` from ``source`` to ``newer`` as ``<table>_diff``.

    Rows are deduplicated and comparisons are null-safe. A fully non-null key with exactly one differing
    row per version is an ``UPDATE`` with ``changed_columns``; other differences are ``DELETE`` or ``INSERT``.
    """
    spec = get_table_spec(table)
    versions = (open_dataset(spark, dataset)[table] for dataset in (source, newer))
    return publish_table(f"{table}_diff", diff_rows(*versions, spec), output)


def diff_rows(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Diff two DataFrames by shuffling once on all columns, then pairing only the differing rows by key."""
    value_columns = spec.names[spec.key_size :]
    combined = old_df.selectExpr(*spec.names, "false AS is_new").union(
        new_df.selectExpr(*spec.names, "true")
    )
    version_flags = combined.groupBy(*spec.names).agg(
        F.min("is_new").alias("only_new"), F.max("is_new").alias("in_new")
    )
    values_sql = f"struct({', '.join(value_columns)})"
    changed_rows = materialize(
        version_flags.where("only_new = in_new").selectExpr(
            *spec.key,
            f"IF(in_new, NULL, {values_sql}) AS old",
            f"IF(in_new, {values_sql}, NULL) AS new",
        )
    )
    updates = (
        changed_rows.dropna(subset=spec.key)
        .groupBy(*spec.key)
        .agg(
            *map(expr, ["max(old) AS old", "max(new) AS new", "count(*) = 2 AS paired"])
        )
        .where("paired AND old IS NOT NULL AND new IS NOT NULL")
        .drop("paired")
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return updates.union(
        rows_without_keys(changed_rows, updates.select(*spec.key))
    ).selectExpr(
        "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op",
        *spec.key,
        *(
            f"{version}.{name} AS {version}_{name}"
            for version in ("old", "new")
            for name in value_columns
        ),
        f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_columns_sql}))) AS changed_columns",
    )

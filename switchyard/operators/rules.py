"""Find the rows of a table that violate its declared rules.

A null passes every rule except ``not_null`` and ``primary_key``. Each function takes a
``TableSpec``, so it works on any table that has one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from switchyard.operators.frames import create_literal_df, union_all
from switchyard.operators.ids import get_table_stats
from switchyard.operators.skew import split_by_hot_keys, lookup_join
from switchyard.schema import ALL_TABLES, TableSpec, get_parent_tables
from switchyard.session import map_in_parallel
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize


class RulesBroken(Exception):
    """Raised when a dataset that must satisfy every rule has violations."""


class RowRule(NamedTuple):
    """A row-level rule. ``broken`` is a SQL predicate that is true for violating rows."""

    name: str
    column: str
    broken: str


def get_row_rules(
    spec: TableSpec, prefix: str = "", typed_in: bool = False
) -> Iterator[RowRule]:
    """Yield the table's row-level rules, most basic first, with ``prefix`` before column references.

    For manually entered rows (``typed_in``), the key is also required unless it is serial.
    """
    for column in spec.columns:
        if column.required or (
            typed_in and not spec.serial and column.name in spec.key
        ):
            yield RowRule("not_null", column.name, f"{prefix}{column.name} IS NULL")
    for column in spec.columns:
        if column.max_length:
            too_long_sql = f"length(rtrim({prefix}{column.name})) > {column.max_length}"
            yield RowRule("max_length", column.name, too_long_sql)
    for column in spec.columns:
        if column.tax_id_lengths:
            lengths = ", ".join(map(str, column.tax_id_lengths))
            yield RowRule(
                "tax_id",
                column.name,
                f"length({prefix}{column.name}) NOT IN ({lengths})",
            )
    if spec.time_order:
        start_col, end_col = spec.time_order
        yield RowRule(
            "time_order", end_col, f"{prefix}{end_col} <= {prefix}{start_col}"
        )


def get_declared_rules(spec: TableSpec) -> list[tuple[str, str]]:
    """Return each of the table's rules as its name and the column it is reported under."""
    return [
        ("primary_key", spec.key[0]),
        *((rule.name, rule.column) for rule in get_row_rules(spec)),
        *(("unique", column.name) for column in spec.unique_columns),
        *(("foreign_key", column.name) for column in spec.foreign_keys),
    ]


def row_key(spec: TableSpec) -> str:
    """Return SQL for ``row_key``: the key columns joined by slashes, with nulls as empty strings."""
    return f"{_key_text_sql(spec)} AS row_key"


def _key_text_sql(spec: TableSpec) -> str:
    parts = ", ".join(f"coalesce(CAST({name} AS string), '')" for name in spec.key)
    return f"concat_ws('/', {parts})"


def find_row_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per input row and violated rule, with ``rule`` and ``column_name``, in one scan."""
    checks_sql = ", ".join(
        f"struct('{rule.name}' AS rule, '{rule.column}' AS column_name, {rule.broken} AS _broken)"
        for rule in rules
    )
    invalid_df = df.where(" OR ".join(rule.broken for rule in rules))
    return (
        invalid_df.selectExpr("*", f"inline(array({checks_sql}))")
        .where("_broken")
        .drop("_broken")
    )


def find_invalid_keys(
    df: DataFrame, spec: TableSpec, count_versions: bool = False
) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with ``null_key`` and ``row_count``.

    ``count_versions`` adds ``versions``, the number of distinct rows per key, at the cost of
    shuffling whole rows instead of keys.
    """
    if count_versions:
        aggregations = F.sum("count").alias("row_count"), count("*").alias("versions")
        key_counts_df = union_all(
            split_df.groupBy(*spec.names).count().groupBy(*spec.key).agg(*aggregations)
            for split_df in split_by_hot_keys(df, spec.key)
        )
    else:
        key_counts_df = df.groupBy(*spec.key).agg(count("*").alias("row_count"))
    null_key_sql = " OR ".join(f"{name} IS NULL" for name in spec.key)
    return key_counts_df.withColumn("null_key", expr(null_key_sql)).where(
        "null_key OR row_count > 1"
    )


def find_unique_violations(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Return rows with a duplicated value, adding its count (``sharers``) and lowest id (``first_id``)."""
    non_null_df = df.where(f"{column} IS NOT NULL")
    value_counts_df = non_null_df.groupBy(column).agg(
        F.min(spec.key[0]).alias("first_id"), count("*").alias("sharers")
    )
    return lookup_join(
        non_null_df, value_counts_df.where("sharers > 1"), column, "inner"
    )


def explode_foreign_keys(
    df: DataFrame, spec: TableSpec, *select_exprs: str
) -> DataFrame:
    """Unpivot non-null foreign keys to rows of ``select_exprs``, ``column_name``, ``parent_table`` and ``id``."""
    stack_args = ", ".join(
        f"'{key.name}', '{key.parent}', {key.name}" for key in spec.foreign_keys
    )
    stack_sql = f"stack({len(spec.foreign_keys)}, {stack_args}) AS (column_name, parent_table, id)"
    return df.selectExpr(*select_exprs, stack_sql).where("id IS NOT NULL")


def find_dangling_references(
    references_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``explode_foreign_keys`` rows whose id is missing from the parent's first column.

    A single aggregation over just the ids finds the missing ones for all parents. Partial aggregation
    collapses references to a hot key before the shuffle, and only the missing ids are joined back.
    """
    id_dfs = [
        references_df.selectExpr("parent_table", "id", "false AS held"),
        *(
            df.selectExpr(f"'{name}'", df.columns[0], "true")
            for name, df in parents.items()
        ),
    ]
    all_ids_df = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("parent_table", "id")
        .agg(F.max("held").alias("held"))
    )
    missing_df = materialize(all_ids_df.where("NOT held").drop("held"))
    return lookup_join(references_df, missing_df, missing_df.columns, "inner")


def orphans(dataset: Dataset, specs: Sequence[TableSpec] = ALL_TABLES) -> DataFrame:
    """Return the dangling references in the given tables, with ``table_name`` and ``row_key``."""
    children = [spec for spec in specs if spec.foreign_keys]
    references_df = union_all(
        explode_foreign_keys(
            dataset[spec.name], spec, f"'{spec.name}' AS table_name", *spec.key
        )
        for spec in children
    )
    orphans_df = find_dangling_references(
        references_df,
        {spec.name: dataset[spec.name] for spec in get_parent_tables(children)},
    )
    key_cases_sql = " ".join(
        f"WHEN '{spec.name}' THEN {_key_text_sql(spec)}" for spec in children
    )
    return orphans_df.selectExpr(
        "table_name",
        "column_name",
        f"CASE table_name {key_cases_sql} END AS row_key",
        "parent_table",
        "id",
    )


def violations(dataset: Dataset, specs: Sequence[TableSpec] = ALL_TABLES) -> DataFrame:
    """Materialize all rule violations as ``table_name``, ``rule``, ``column_name`` and ``row_key``.

    Rows that share a primary key are indistinguishable by key, so they are reported once with their
    count in ``bad_rows``; for all other rules ``bad_rows`` is 1.
    """
    checks = [
        lambda: union_all(
            df for spec in specs for df in _find_table_violations(dataset, spec)
        )
    ]
    if get_parent_tables(specs):
        columns = [
            "table_name",
            "'foreign_key' AS rule",
            "column_name",
            "row_key",
            "1L AS bad_rows",
        ]
        checks.append(lambda: orphans(dataset, specs).selectExpr(*columns))
    return union_all(
        map_in_parallel(dataset.spark, lambda check: materialize(check()), checks)
    )


def _find_table_violations(dataset: Dataset, spec: TableSpec) -> Iterator[DataFrame]:
    def format_violations(
        violations_df: DataFrame, rule: str, column: str, bad_rows: str = "1L"
    ) -> DataFrame:
        return violations_df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{rule} AS rule",
            f"{column} AS column_name",
            row_key(spec),
            f"{bad_rows} AS bad_rows",
        )

    df = dataset[spec.name]
    yield format_violations(
        find_invalid_keys(df, spec), "'primary_key'", f"'{spec.key[0]}'", "row_count"
    )
    if rules := list(get_row_rules(spec)):
        yield format_violations(find_row_violations(df, rules), "rule", "column_name")
    for column in spec.unique_columns:
        yield format_violations(
            find_unique_violations(df, spec, column.name),
            "'unique'",
            f"'{column.name}'",
        )


def scorecard(
    dataset: Dataset, violations_df: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Summarize the output of ``violations`` as one row per declared rule, passed or failed."""
    rules_df = create_literal_df(
        dataset.spark,
        (
            {"table_name": spec.name, "rule": rule, "column_name": column}
            for spec in specs
            for rule, column in get_declared_rules(spec)
        ),
        "table_name string, rule string, column_name string",
    )
    violation_counts_df = violations_df.groupBy(*rules_df.columns).agg(
        F.sum("bad_rows").alias("bad")
    )
    return (
        rules_df.join(get_table_stats(dataset, specs), "table_name")
        .join(violation_counts_df, rules_df.columns, "left")
        .selectExpr(
            *rules_df.columns,
            "row_count AS rows_checked",
            "coalesce(bad, 0) AS bad_rows",
            "bad IS NULL AS passed",
        )
    )

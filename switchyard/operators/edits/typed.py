"""Parse the string fields of form edits into typed values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from switchyard.functions.fields import parse_field
from switchyard.functions.text import trim_excess_padding
from switchyard.operators.rules import get_row_rules
from switchyard.schema import TEXT, TableSpec, get_column_types
from switchyard.sources.dataset import Dataset

OPERATIONS = ("insert", "update", "delete")
IS_APPLIED_SQL = "outcome IN ('inserted', 'updated', 'deleted')"


class EditResult(NamedTuple):
    """The ``dataset`` after applying edits, and the ``outcomes`` with one row per edit."""

    dataset: Dataset
    outcomes: DataFrame


def case_by_table_sql(
    specs: Iterable[TableSpec], build_sql: Callable[[TableSpec], object]
) -> str:
    """Return a SQL CASE expression that branches on the edit's ``table_name``."""
    branches = " ".join(f"WHEN '{spec.name}' THEN {build_sql(spec)}" for spec in specs)
    return f"CASE table_name {branches} END"


def nullify_blank_fields(
    form_edits: DataFrame,
    specs: Sequence[TableSpec],
    operations: Sequence[str] | None = None,
) -> DataFrame:
    """Select the edits for ``specs``, nulling fields that are blank or not in the target table."""
    edits = form_edits.where(col("table_name").isin([spec.name for spec in specs]))
    if operations:
        edits = edits.where(col("op").isin(list(operations)))

    def nullify_sql(name: str) -> str:
        tables = ", ".join(f"'{spec.name}'" for spec in specs if name in spec.names)
        return f"IF(table_name IN ({tables}) AND {name} != '', {name}, NULL) AS {name}"

    return edits.selectExpr(
        "edit_id",
        "batch_id",
        "table_name",
        "op",
        *map(nullify_sql, get_column_types(specs)),
    )


def parse_edits(
    form_edits: DataFrame, specs: Sequence[TableSpec], operations: Sequence[str]
) -> DataFrame:
    """Parse each edit field to its column's type. Blank or malformed values become null.

    ``given`` lists the non-blank fields, and ``unreadable`` lists those that failed to parse.
    """
    column_types = get_column_types(specs)
    parsed_columns = {
        name: parse_field(col(name), dtype)
        for name, dtype in column_types.items()
        if dtype != TEXT
    }
    for name in column_types:
        specs_with_limit = [
            spec
            for spec in specs
            if name in spec.names and spec.column(name).max_length
        ]
        if specs_with_limit:
            max_length_sql = case_by_table_sql(
                specs_with_limit, lambda spec, name=name: spec.column(name).max_length
            )
            parsed_columns[name] = trim_excess_padding(
                col(name), expr(f"coalesce({max_length_sql}, length({name}))")
            )
    field_names_sql = ", ".join(
        f"IF({name} IS NULL, NULL, '{name}')" for name in column_types
    )
    non_null_fields_sql = f"array_compact(array({field_names_sql}))"
    return (
        nullify_blank_fields(form_edits, specs, operations)
        .selectExpr("*", f"{non_null_fields_sql} AS given")
        .withColumns(parsed_columns)
        .selectExpr("*", f"array_except(given, {non_null_fields_sql}) AS unreadable")
    )


def with_defaults(edits: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Fill the blank fields of inserts with their column defaults."""
    for spec in specs:
        for column in spec.columns:
            if column.default is not None:
                needs_default = expr(
                    f"op = 'insert' AND table_name = '{spec.name}'"
                    f" AND NOT array_contains(given, '{column.name}')"
                )
                value = when(needs_default, column.default).otherwise(col(column.name))
                edits = edits.withColumn(column.name, value)
    return edits


def first_violation_sql(specs: Sequence[TableSpec], row: str = "") -> str:
    """Return SQL for the name of the first (most basic) row-level rule an edited row violates, or null."""

    def table_violation_sql(spec: TableSpec) -> str:
        rules = get_row_rules(spec, row, typed_in=True)
        cases = [f"WHEN {rule.broken} THEN '{rule.name}'" for rule in rules]
        return f"CASE {' '.join(cases)} END" if cases else "NULL"

    return case_by_table_sql(specs, table_violation_sql)

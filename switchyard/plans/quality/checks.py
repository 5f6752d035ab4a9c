"""Data quality checks: one violation report per rule type, and a scorecard across all rules.

Rows are validated without deduplication, so every duplicate of an invalid row is listed. ``row_key``
is the row's key as a string, with its parts joined by a slash and nulls written as empty strings.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators import rules
from switchyard.operators.frames import union_all
from switchyard.operators.rules import RulesBroken, row_key
from switchyard.schema import ALL_TABLES, TableSpec
from switchyard.sources.dataset import Dataset, Source, open_dataset


def validate_dataset(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Check every rule; publish the ``violations`` and return the ``scorecard``, one row per rule.

    The overall result is published as the ``passed`` property. With ``strict``, a failed
    validation raises ``RulesBroken`` after the report is published.
    """
    dataset = open_dataset(spark, source)
    violations = rules.violations(dataset)
    report = Dataset(spark).replace(
        violations=violations, scorecard=rules.scorecard(dataset, violations)
    )
    published = report.with_properties(passed=violations.isEmpty()).publish(output)
    if strict and not published.properties["passed"]:
        raise RulesBroken(
            f"the dataset breaks its rules; the findings are in {published.folder}"
        )
    return published["scorecard"]


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find null values in required columns."""
    return union_all(
        violations.selectExpr("table_name", "column_name", row_key(spec))
        for spec, violations in _find_rule_violations(spark, source, "not_null")
    )


def check_max_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's maximum length, ignoring trailing spaces."""

    def format_violations(spec: TableSpec, violations: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN '{column.name}' THEN array({column.max_length}, length(rtrim({column.name})))"
            for column in spec.columns
            if column.max_length
        )
        return violations.selectExpr(
            "*", f"CASE column_name {when_clauses} END AS lengths"
        ).selectExpr(
            "table_name",
            "column_name",
            row_key(spec),
            "lengths[0] AS max_length",
            "lengths[1] AS actual_length",
        )

    return union_all(
        format_violations(*result)
        for result in _find_rule_violations(spark, source, "max_length")
    )


def check_tax_id(spark: SparkSession, source: Source) -> DataFrame:
    """Find tax ids of invalid length: stations require 10 or 12 characters, staff require 12."""
    return union_all(
        violations.selectExpr(
            "table_name", row_key(spec), "inn", "length(inn) AS actual_length"
        )
        for spec, violations in _find_rule_violations(spark, source, "tax_id")
    )


def check_time_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find routes that don't arrive after departing and stops that don't depart after arriving."""
    violations = union_all(
        df for _, df in _find_rule_violations(spark, source, "time_order")
    )
    return violations.select(
        "table_name", "route_id", "stop_number", "arrival_time", "departure_time"
    )


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate primary keys. ``versions`` is 1 if a key's rows are all identical."""
    dataset = open_dataset(spark, source)
    return union_all(
        rules.find_invalid_keys(
            dataset[spec.name], spec, count_versions=True
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            "IF(null_key, 'null_key', 'duplicate_key') AS problem",
            row_key(spec),
            "row_count",
            "versions",
        )
        for spec in ALL_TABLES
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with duplicate values in a unique column, including the first occurrence."""
    dataset = open_dataset(spark, source)
    return union_all(
        rules.find_unique_violations(dataset[spec.name], spec, column.name).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key[0]} AS row_id",
            f"'{column.name}' AS column_name",
            f"{column.name} AS shared_value",
            "first_id",
            "sharers",
        )
        for spec in ALL_TABLES
        for column in spec.unique_columns
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys. A parent row counts as a match even if it is itself invalid."""
    return rules.orphans(open_dataset(spark, source)).withColumnRenamed(
        "id", "missing_id"
    )


def _find_rule_violations(
    spark: SparkSession, source: Source, rule_name: str
) -> Iterator[tuple[TableSpec, DataFrame]]:
    """Yield the spec and violating rows of each table that has rules named ``rule_name``."""
    dataset = open_dataset(spark, source)
    for spec in ALL_TABLES:
        if matching_rules := [
            rule for rule in rules.get_row_rules(spec) if rule.name == rule_name
        ]:
            violations = rules.find_row_violations(dataset[spec.name], matching_rules)
            yield spec, violations.selectExpr(f"'{spec.name}' AS table_name", "*")

"""Process the staff change feed (CDC) per employee, ordered by timestamp and then ``change_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.staff_feed import (
    CHANGED_COLUMNS,
    order_changes_by_employee,
    get_current_staff,
    get_latest_versions,
    changes_to_versions,
    staff_to_versions,
)
from switchyard.operators.windows import NearestNonNull
from switchyard.sources.dataset import Source, open_dataset, publish_table
from switchyard.sources.scratch import materialize

_POSTING_COLUMNS = ["station_id", "position_id", "crew_id"]


def staff_merge_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each employee's latest change into the staff table, without validation.

    Returns the merged table with the ``change_id`` applied to each row, or null for untouched rows.
    """
    dataset = open_dataset(spark, source)
    stored_versions = staff_to_versions(dataset["staff"])
    feed_versions = changes_to_versions(dataset["staff_changes"])
    merged = materialize(
        get_current_staff(get_latest_versions(stored_versions.union(feed_versions)))
    )
    dataset.replace(staff=merged.drop("change_id")).publish(output)
    return merged


def staff_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each employee's posting history with validity periods (SCD Type 2).

    A posting is a station, position and crew, so a name change alone does not start a new period.
    ``valid_to`` is null while the period is open.
    """
    changes = open_dataset(spark, source)["staff_changes"]
    posting_sql = _build_struct_sql("new_", _POSTING_COLUMNS)
    periods = (
        order_changes_by_employee(changes, [f"new_{name}" for name in _POSTING_COLUMNS])
        .before(previous=NearestNonNull(f"struct(op, {posting_sql} AS posting)"))
        .where(
            f"previous IS NULL OR 'DELETE' IN (op, previous.op) OR previous.posting != {posting_sql}"
        )
        .after(valid_to=NearestNonNull("changed_at"))
        .where("op != 'DELETE'")
        .rows.selectExpr(
            "change_id",
            "inn",
            *(f"new_{name} AS {name}" for name in _POSTING_COLUMNS),
            "changed_at AS valid_from",
            "valid_to",
        )
    )
    return publish_table("staff_history", periods, output)


def staff_feed_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return changes that are inconsistent with the prior state, which suggests a missing change.

    ``problem`` is ``already_present``, ``not_present`` or ``old_values_differ``. An employee's
    first change is checked against their rows in the staff table.
    """
    dataset = open_dataset(spark, source)
    value_columns = [
        f"{prefix}_{name}" for prefix in ("old", "new") for name in CHANGED_COLUMNS
    ]
    old_values = _build_struct_sql("old_", CHANGED_COLUMNS)
    new_values = _build_struct_sql("new_", CHANGED_COLUMNS)
    changes = (
        order_changes_by_employee(dataset["staff_changes"], value_columns)
        .before(
            previous=NearestNonNull(f"struct(change_id, op, {new_values} AS state)")
        )
        .rows.selectExpr(
            "change_id", "inn", "op", "previous", f"{old_values} AS expected"
        )
    )
    subsequent_changes = changes.where("previous IS NOT NULL").selectExpr(
        "*",
        "previous.op != 'DELETE' AS present",
        "previous.state = expected AS as_expected",
    )

    staff = dataset["staff"].selectExpr(
        "inn", f"{_build_struct_sql('', CHANGED_COLUMNS)} AS expected"
    )
    first_changes = (
        changes.where("previous IS NULL")
        .join(staff.selectExpr("inn", "true AS present").distinct(), "inn", "left")
        .join(
            staff.selectExpr("*", "true AS as_expected").distinct(),
            ["inn", "expected"],
            "left",
        )
        .fillna(False)
    )
    problem_sql = """CASE WHEN op = 'INSERT' THEN IF(present, 'already_present', NULL)
                      WHEN NOT present THEN 'not_present'
                      WHEN NOT as_expected THEN 'old_values_differ' END AS problem"""
    return (
        subsequent_changes.unionByName(first_changes)
        .selectExpr(
            "change_id", "inn", "previous.change_id AS previous_change_id", problem_sql
        )
        .where("problem IS NOT NULL")
    )


def _build_struct_sql(prefix: str, columns: Sequence[str]) -> str:
    """Build a SQL struct expression from the prefixed columns. Struct field comparison is null-safe."""
    return f"struct({', '.join(f'{prefix}{name} AS {name}' for name in columns)})"

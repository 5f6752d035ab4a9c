"""Process the staff change feed, whose records may be duplicated, late or missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from switchyard.operators.skew import repartition_unless_skewed, lookup_join
from switchyard.operators.windows import OrderedGroups, ordered_groups
from switchyard.schema import STAFF

# Staff columns that appear twice in a change record, prefixed with old_ and new_.
CHANGED_COLUMNS = STAFF.names[1:]

_IS_KNOWN_OP_SQL = "op IN ('INSERT', 'UPDATE', 'DELETE')"


def order_changes_by_employee(
    changes_df: DataFrame, extra_cols: Sequence[str]
) -> OrderedGroups:
    """Deduplicate each employee's changes and order them by time, including ``extra_cols``."""
    valid_df = changes_df.where(_IS_KNOWN_OP_SQL).select(
        "change_id", "changed_at", "op", "inn", *extra_cols
    )
    deduplicated_df = repartition_unless_skewed(valid_df, ["inn"]).distinct()
    return ordered_groups(
        deduplicated_df, ["inn"], ["changed_at", "change_id"], keys_from=valid_df
    )


def compute_membership_deltas(
    changes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Emit a ``step`` of -1 for each change's old group and +1 for its new group.

    Groups are the non-null values of the staff columns ``group_cols``. Duplicate changes count once.
    """

    def delta_sql(prefix: str, ops: str, delta: int) -> str:
        fields_sql = ", ".join(f"{prefix}_{name} AS {name}" for name in group_cols)
        return f"struct({fields_sql}, IF(op IN ({ops}), {delta}, NULL) AS step)"

    columns = [f"{prefix}_{name}" for prefix in ("old", "new") for name in group_cols]
    decrement_sql = delta_sql("old", "'DELETE', 'UPDATE'", -1)
    increment_sql = delta_sql("new", "'INSERT', 'UPDATE'", 1)
    return (
        changes_df.select("change_id", "changed_at", "op", *columns)
        .distinct()
        .selectExpr("changed_at", f"inline(array({decrement_sql}, {increment_sql}))")
        .dropna(subset=[*group_cols, "step"])
    )


def staff_to_versions(staff_df: DataFrame) -> DataFrame:
    """Convert the distinct staff rows to baseline versions that predate every change."""
    return staff_df.distinct().selectExpr(
        *STAFF.names,
        "CAST(NULL AS bigint) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "false AS deleted",
    )


def changes_to_versions(changes_df: DataFrame) -> DataFrame:
    """Convert each change to the resulting version of the employee record."""
    return changes_df.where(_IS_KNOWN_OP_SQL).selectExpr(
        "inn",
        *(f"new_{name} AS {name}" for name in CHANGED_COLUMNS),
        "change_id",
        "changed_at",
        "op = 'DELETE' AS deleted",
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return each employee's latest change, or their baseline rows if they have no changes.

    Deletes are kept as tombstones so that a late-arriving older change cannot undo them. The
    operation is idempotent, and the result does not depend on how the versions are batched.
    """
    latest_df = get_latest_changes(versions_df.where("change_id IS NOT NULL"))
    unchanged_df = lookup_join(
        versions_df.where("change_id IS NULL"), latest_df.select("inn"), "inn", "anti"
    )
    return unchanged_df.unionByName(latest_df)


def get_latest_changes(versions_df: DataFrame) -> DataFrame:
    """Return each employee's latest version from the output of ``changes_to_versions``."""
    payload_cols = [
        name
        for name in versions_df.columns
        if name not in ("inn", "changed_at", "change_id")
    ]
    latest_version = F.max(struct("changed_at", "change_id", *payload_cols))
    return (
        versions_df.groupBy("inn")
        .agg(latest_version.alias("last"))
        .select("inn", "last.*")
    )


def get_current_staff(latest_df: DataFrame) -> DataFrame:
    """Return the non-deleted staff rows from ``get_latest_versions``, each with its source ``change_id``."""
    return latest_df.where("NOT deleted").select(*STAFF.names, "change_id")

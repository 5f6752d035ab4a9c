"""Replay each key's edits in order, validating each against the row state left by earlier edits.

Cross-row constraint violations are passed in as findings, one row per ``edit_id``, ``role`` and
``column_name``: a ``parent`` is missing, a ``unique`` value is already in use, or a ``key`` being
deleted is still referenced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from switchyard.operators.edits.tokens import get_stored_versions
from switchyard.operators.edits.typed import (
    IS_APPLIED_SQL,
    EditResult,
    case_by_table_sql,
    first_violation_sql,
)
from switchyard.operators.folding import fold_in_order
from switchyard.operators.head_counts import apply_staff_movements, to_station_movements
from switchyard.operators.skew import lookup_join
from switchyard.schema import TableSpec, get_column_types
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize, materialize_with_metrics


def with_stored_rows(
    dataset: Dataset, edits: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add the stored row for each edit's ``key`` as ``start``. ``edits`` is read twice, so materialize it first.

    ``refusal`` is ``no_id``, ``bad_key`` or ``unreadable`` for edits that cannot be replayed.
    ``stored_rows`` is the number of rows with that key, including duplicates, or null if there are none.
    """
    versions = get_stored_versions(
        dataset, specs, edits.selectExpr("key AS token")
    ).withColumnRenamed("token", "key")
    initial_state_sql = _state_sql(
        specs, "one.{name}", present="one IS NOT NULL", ambiguous="NOT one <=> other"
    )
    is_serial_sql = case_by_table_sql(specs, lambda spec: spec.serial)
    rejection_sql = f"""CASE WHEN key IS NULL THEN IF(op = 'insert' AND {is_serial_sql}, 'no_id', 'bad_key')
                       WHEN op != 'delete' AND size(unreadable) > 0 THEN 'unreadable' END"""
    joined = lookup_join(edits, versions, "key")
    return materialize(
        joined.selectExpr(
            *edits.columns,
            "stored_rows",
            f"{initial_state_sql} AS start",
            f"{rejection_sql} AS refusal",
        )
    )


def play(
    edits: DataFrame,
    findings: DataFrame,
    specs: Sequence[TableSpec],
    busy: DataFrame | None,
) -> DataFrame:
    """Replay eligible edits, returning each with its ``outcome`` and ``before`` and ``after`` row states.

    ``busy`` holds the edits' hot keys, as returned by ``busy_keys``.
    """
    findings_by_edit = findings.groupBy("edit_id").agg(
        expr(
            "sort_array(collect_set(IF(role = 'parent', column_name, NULL))) AS missing"
        ),
        collect_set("role").alias("roles"),
    )
    events = (
        edits.where("refusal IS NULL")
        .join(findings_by_edit, "edit_id", "left")
        .selectExpr(
            "edit_id",
            "table_name",
            "op",
            "key",
            "given",
            *get_column_types(specs),
            "coalesce(missing, array()) AS missing",
            "array_contains(roles, 'unique') AS taken",
            "array_contains(roles, 'key') AS needed",
            "start",
        )
    )
    replayed = fold_in_order(
        events, "key", ["edit_id"], _build_transition_exprs(specs), busy
    )
    return materialize(
        replayed.select(
            "edit_id", "table_name", "op", "key", "given", "outcome", "before", "after"
        )
    )


def apply_replayed_edits(
    dataset: Dataset, edits: DataFrame, replayed: DataFrame, specs: Sequence[TableSpec]
) -> EditResult:
    """Merge each edited key's final state into the dataset. Modified tables are also deduplicated."""
    applied_edits = replayed.where(IS_APPLIED_SQL)
    final_states, metrics = materialize_with_metrics(
        applied_edits.groupBy("table_name", "key").agg(
            expr("max_by(IF(after.present, after, before), edit_id) AS row"),
            expr("max_by(after.present, edit_id) AS present"),
        ),
        tables=collect_set("table_name"),
    )
    for spec in specs:
        if spec.name in metrics["tables"]:
            target = dataset[spec.name]
            changes = final_states.where(f"table_name = '{spec.name}'")
            keys = changes.select("row.*").select(*spec.key)
            unchanged = lookup_join(target, keys, spec.key, "anti").distinct()
            upserts = changes.where("present").select("row.*").select(*spec.names)
            dataset = dataset.replace(**{spec.name: upserts.unionByName(unchanged)})
    if "staff" in metrics["tables"]:
        dataset = apply_staff_movements(
            dataset, _drop_superseded_movements(applied_edits)
        )

    rejected = edits.where("refusal IS NOT NULL").withColumnRenamed(
        "refusal", "outcome"
    )
    columns = ["edit_id", "table_name", "op", "key", "outcome"]
    return EditResult(
        dataset, replayed.select(*columns).union(rejected.select(*columns))
    )


def get_staff_movements(replayed: DataFrame) -> DataFrame:
    """Convert applied staff edits into movements into and out of stations."""
    changes = replayed.where(f"table_name = 'staff' AND {IS_APPLIED_SQL}").selectExpr(
        "edit_id",
        "decode(op, 'insert', 'INSERT', 'update', 'UPDATE', 'DELETE') AS op",
        "before.station_id AS old_station_id",
        "after.station_id AS new_station_id",
    )
    return to_station_movements(changes)


def _drop_superseded_movements(applied_edits: DataFrame) -> DataFrame:
    """Return staff movements, excluding those superseded by a later edit that sets the station's head count."""
    count_overrides = (
        applied_edits.where("table_name = 'stations' AND after.present")
        .where("op = 'insert' OR array_contains(given, 'staff_count')")
        .groupBy("after.station_id")
        .agg(F.max("edit_id").alias("typed_at"))
    )
    movements = lookup_join(
        get_staff_movements(applied_edits), count_overrides, "station_id"
    )
    return movements.where("typed_at IS NULL OR typed_at < edit_id")


def _build_transition_exprs(specs: Sequence[TableSpec]) -> dict[str, str]:
    """Build the SQL expressions that apply one edit to a row. The ``cascade`` op is an unconditional delete."""
    key_size_sql = case_by_table_sql(specs, lambda spec: spec.key_size)
    unresolved_refs_sql = (
        "IF(event.op = 'insert', array(), array_except(before.missing, event.given))"
    )
    return {
        "table_name": "event.table_name",
        "candidate": _state_sql(
            specs,
            "IF(event.op = 'insert', event.{name}, coalesce(event.{name}, before.{name}))",
            missing=f"concat(event.missing, {unresolved_refs_sql})",
        ),
        "outcome": f"""CASE
            WHEN event.op != 'insert' AND NOT before.present THEN 'not_found'
            WHEN event.op = 'cascade' THEN 'deleted'
            WHEN before.ambiguous THEN 'ambiguous'
            WHEN event.op = 'delete' THEN IF(event.needed, 'refused', 'deleted')
            WHEN event.op = 'update' AND size(event.given) = {key_size_sql} THEN 'empty'
            ELSE coalesce({first_violation_sql(specs, "candidate.")}, CASE
                WHEN size(candidate.missing) > 0 THEN 'foreign_key'
                WHEN event.taken OR event.op = 'insert' AND before.present THEN 'duplicate'
                WHEN event.op = 'insert' THEN 'inserted'
                ELSE 'updated' END) END""",
        "after": f"""CASE
            WHEN outcome = 'deleted' THEN {_state_sql(specs, "CAST(NULL AS {type})", present="false")}
            WHEN {IS_APPLIED_SQL} THEN candidate
            ELSE before END""",
    }


def _state_sql(
    specs: Sequence[TableSpec],
    value_template: str,
    present: str = "true",
    ambiguous: str = "false",
    missing: str = "CAST(array() AS array<string>)",
) -> str:
    """Build the SQL struct for a key's state, formatting ``value_template`` for each column.

    The key is ``present`` if it has a row, and ``ambiguous`` if it has conflicting rows.
    ``missing`` lists the foreign key columns known to reference a missing parent.
    """
    flags_sql = f"{present} AS present, {ambiguous} AS ambiguous, {missing} AS missing"
    column_exprs = (
        f"{value_template.format(name=name, type=data_type)} AS {name}"
        for name, data_type in get_column_types(specs).items()
    )
    return f"struct({flags_sql}, {', '.join(column_exprs)})"

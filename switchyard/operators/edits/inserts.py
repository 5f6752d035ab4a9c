"""Insert user-entered rows, either individually or in atomic batches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from switchyard.operators.edits.tokens import explode_tokens, get_stored_tokens
from switchyard.operators.edits.typed import (
    EditResult,
    case_by_table_sql,
    first_violation_sql,
    parse_edits,
    with_defaults,
)
from switchyard.operators.frames import union_all
from switchyard.operators.head_counts import apply_staff_movements
from switchyard.operators.ids import MAX_ID, last_ids, record_last_ids
from switchyard.operators.rules import RowRule, find_row_violations, get_row_rules
from switchyard.operators.skew import hot_keys, lookup_join, rows_without_keys
from switchyard.operators.windows import RunningSum, ordered_groups
from switchyard.schema import (
    ALL_TABLES,
    TableSpec,
    get_dependency_levels,
    get_parent_tables,
)
from switchyard.session import side_by_side, run_in_parallel
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize


class IdAssignment(NamedTuple):
    """Inserts with serial keys assigned, the resulting ``last_ids``, and the target ``tables``.

    ``exhausted`` is true if any insert got no key because the ID range ran out.
    """

    rows: DataFrame
    last_ids: dict[str, int]
    tables: set[str]
    exhausted: bool


def parse_inserts(form_edits: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse inserts, apply defaults, and record the first row-level error, if any, as ``fault``."""
    edits = with_defaults(parse_edits(form_edits, specs, ["insert"]), specs)
    return edits.selectExpr(
        "*",
        "CASE WHEN size(given) = 0 THEN 'empty' WHEN size(unreadable) > 0 THEN 'unreadable'"
        f" ELSE {first_violation_sql(specs)} END AS fault",
    )


def insert_each(
    dataset: Dataset, form_edits: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> EditResult:
    """Apply every insert that satisfies the constraints. Outcomes include the serial key as ``new_id``.

    A row may reference a parent inserted by the same call, so tables are validated in dependency
    order. When inserts share a key or unique value, the first one wins.
    """
    edits = materialize(parse_inserts(form_edits, specs))
    tokens = _flag_existing_tokens(
        dataset, specs, edits.where("fault IS NULL"), ["edit_id", "table_name"]
    )
    rejected = _find_rejections(tokens, specs)
    accepted = edits.where("fault IS NULL").join(rejected, "edit_id", "anti")
    updated, inserted = _append_inserts(
        dataset, assign_ids(dataset, accepted, specs, keys_from=edits)
    )
    outcomes = [
        inserted.selectExpr(
            "edit_id",
            "table_name",
            "IF(no_id, 'no_id', 'inserted') AS outcome",
            "new_id",
        ),
        edits.where("fault IS NOT NULL").selectExpr(
            "edit_id", "table_name", "fault AS outcome"
        ),
        rejected.distinct(),
    ]
    return EditResult(updated, union_all(outcomes))


def insert_batches(
    dataset: Dataset, form_edits: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> tuple[EditResult, DataFrame]:
    """Insert each batch that has no violations. Return the result and the violations found.

    An outcome is ``inserted``, ``bad``, or ``rolled_back`` for a valid row in a rejected batch. A row
    may reference a key supplied anywhere in its own batch, but must not duplicate one supplied earlier
    in any batch. No batch depends on another's outcome, so all are validated together.
    """
    edits = materialize(parse_inserts(form_edits, specs))
    violations = materialize(_find_batch_violations(dataset, specs, edits))
    assignment = assign_ids(
        dataset, rows_without_keys(edits, violations.select("batch_id")), specs
    )
    if assignment.exhausted:
        # One retry is enough: dropping the batches that ran out of IDs cannot increase the remaining IDs.
        key_name_sql = case_by_table_sql(specs, lambda spec: repr(spec.key[0]))
        unassigned = assignment.rows.where("no_id").selectExpr(
            "*", "'no_id' AS rule", f"{key_name_sql} AS column_name"
        )
        violations = materialize(
            violations.union(unassigned.select(*violations.columns))
        )
        assignment = assign_ids(
            dataset, rows_without_keys(edits, violations.select("batch_id")), specs
        )
    invalid_edits = violations.selectExpr("edit_id", "'bad' AS own_fate").distinct()
    rejected_batches = violations.selectExpr(
        "batch_id", "'rolled_back' AS batch_fate"
    ).distinct()
    outcomes = (
        lookup_join(edits, rejected_batches, "batch_id")
        .join(invalid_edits, "edit_id", "left")
        .selectExpr(
            *edits.columns, "coalesce(own_fate, batch_fate, 'inserted') AS outcome"
        )
    )
    updated, _ = _append_inserts(dataset, assignment)
    return (
        EditResult(
            updated, outcomes.select("edit_id", "batch_id", "table_name", "outcome")
        ),
        violations,
    )


def assign_ids(
    dataset: Dataset,
    inserts: DataFrame,
    specs: Sequence[TableSpec],
    keys_from: DataFrame | None = None,
) -> IdAssignment:
    """Generate missing serial keys in ``edit_id`` order, starting above all stored and explicit keys.

    Each insert's serial key is also returned as ``new_id``. An insert whose key would exceed ``MAX_ID``
    gets none and is flagged ``no_id``. See ``ordered_groups`` for ``keys_from``.
    """
    keys_from = keys_from or inserts
    explicit_id_sql = case_by_table_sql(
        specs, lambda spec: spec.key[0] if spec.serial else "CAST(NULL AS bigint)"
    )
    with_explicit_id = inserts.selectExpr("*", f"{explicit_id_sql} AS typed_id")
    id_stats = with_explicit_id.groupBy("table_name").agg(
        expr("coalesce(max(typed_id), 0) AS largest"),
        expr("count_if(typed_id IS NULL) AS blank"),
    )
    # Warm the hot key cache for the ID assignment below.
    stats_rows, stored_ids, _ = run_in_parallel(
        dataset.spark,
        id_stats.collect,
        lambda: last_ids(dataset, specs),
        lambda: hot_keys(keys_from, ["table_name"]),
    )
    table_stats = {row.table_name: row for row in stats_rows}
    offsets = {
        table: max(stored_ids[table], row.largest)
        for table, row in table_stats.items()
        if table in stored_ids
    }

    offset_sql = case_by_table_sql(
        specs, lambda spec: f"CAST({offsets.get(spec.name, 'NULL')} AS bigint)"
    )
    windowed = ordered_groups(
        with_explicit_id, ["table_name"], ["edit_id"], keys_from
    ).before(blank_before=RunningSum("IF(typed_id IS NULL, 1, 0)"))
    with_ids = windowed.rows.selectExpr(
        *inserts.columns,
        f"coalesce(typed_id, try_add({offset_sql}, blank_before + 1)) AS new_id",
    )
    with_ids = with_ids.selectExpr(
        "*", f"new_id IS NULL AND {offset_sql} IS NOT NULL AS no_id"
    )
    key_exprs = {
        spec.key[0]: expr(f"IF(table_name = '{spec.name}', new_id, {spec.key[0]})")
        for spec in specs
        if spec.serial
    }
    required_last_ids = {
        table: offsets[table] + table_stats[table].blank for table in offsets
    }
    new_last_ids = {
        table: min(last_id, MAX_ID) for table, last_id in required_last_ids.items()
    }
    return IdAssignment(
        with_ids.withColumns(key_exprs),
        new_last_ids,
        set(table_stats),
        new_last_ids != required_last_ids,
    )


def _flag_existing_tokens(
    dataset: Dataset,
    specs: Sequence[TableSpec],
    edits: DataFrame,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return the edits' tokens, with a ``stored`` flag for those already in the dataset."""
    tokens = explode_tokens(edits, specs, keep_columns)
    stored_tokens = get_stored_tokens(
        dataset, list(dict.fromkeys([*specs, *get_parent_tables(specs)])), tokens
    )
    stored_flags = stored_tokens.selectExpr("token", "true AS stored")
    return materialize(
        lookup_join(tokens, stored_flags, "token").fillna(False, ["stored"])
    )


def _find_rejections(tokens: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the rejected inserts with their ``outcome``, one row per violating token.

    An insert with a missing parent is rejected before it can claim a key or unique value. In a table
    without unique columns, every remaining key will exist whichever duplicate wins, so its child
    tables can be validated without waiting for its duplicate check.
    """

    def reject(violations: DataFrame, outcome: str) -> DataFrame:
        return materialize(
            violations.selectExpr("edit_id", "table_name", f"'{outcome}' AS outcome")
        )

    def filter_tokens(table_specs: Sequence[TableSpec]) -> DataFrame:
        return tokens.where(col("table_name").isin([spec.name for spec in table_specs]))

    def reject_duplicates(level: Sequence[TableSpec], rejected: DataFrame) -> DataFrame:
        return reject(
            _find_duplicate_tokens(
                filter_tokens(level).join(rejected, "edit_id", "anti")
            ),
            "duplicate",
        )

    rejected, futures = (
        tokens.selectExpr("edit_id", "table_name", "'' AS outcome").limit(0),
        [],
    )
    levels = [
        selected
        for level in get_dependency_levels()
        if (selected := [spec for spec in level if spec in specs])
    ]
    with side_by_side(tokens.sparkSession) as start:
        for level in levels:
            if parents := get_parent_tables(level):
                new_keys = (
                    filter_tokens(parents)
                    .where("role = 'key'")
                    .join(rejected, "edit_id", "anti")
                    .select("token")
                )
                unresolved_refs = filter_tokens(level).where(
                    "role = 'parent' AND NOT stored"
                )
                rejected = rejected.union(
                    reject(rows_without_keys(unresolved_refs, new_keys), "foreign_key")
                )
            if any(spec.unique_columns for spec in level):
                rejected = rejected.union(reject_duplicates(level, rejected))
            else:
                futures.append(start(reject_duplicates, level, rejected))
    return union_all([rejected, *(future.result() for future in futures)])


def _find_batch_violations(
    dataset: Dataset, specs: Sequence[TableSpec], edits: DataFrame
) -> DataFrame:
    """Return every constraint violation for each insert, with its rule and column name."""
    edit_columns = ["edit_id", "batch_id", "table_name"]
    tokens = _flag_existing_tokens(dataset, specs, edits, edit_columns)
    batch_keys = tokens.where("role = 'key'").select("batch_id", "token")
    unresolved_refs = rows_without_keys(
        tokens.where("role = 'parent' AND NOT stored"), batch_keys
    )
    rules = [
        RowRule(rule.name, rule.column, f"table_name = '{spec.name}' AND {rule.broken}")
        for spec in specs
        for rule in get_row_rules(spec, typed_in=True)
    ]
    violations = [
        edits.selectExpr(
            "*", "'unreadable' AS rule", "explode(unreadable) AS column_name"
        ),
        find_row_violations(edits, rules).where(
            "NOT array_contains(unreadable, column_name)"
        ),
        unresolved_refs.selectExpr("*", "'foreign_key' AS rule"),
        _find_duplicate_tokens(tokens).selectExpr(
            "*", "IF(role = 'key', 'primary_key', 'unique') AS rule"
        ),
    ]
    return union_all(
        df.select(*edit_columns, "rule", "column_name") for df in violations
    )


def _find_duplicate_tokens(tokens: DataFrame) -> DataFrame:
    """Return the keys and unique values that already appear in the dataset or in an earlier edit."""
    candidates = tokens.where("role != 'parent'")
    first_edits = candidates.groupBy("token").agg(
        F.min("edit_id").alias("first_edit_id")
    )
    return lookup_join(candidates, first_edits, "token", "inner").where(
        "stored OR edit_id > first_edit_id"
    )


def _append_inserts(
    dataset: Dataset, assignment: IdAssignment
) -> tuple[Dataset, DataFrame]:
    """Append the inserts and update head counts. Return the new dataset and the inserts with their IDs."""
    rows = materialize(assignment.rows)
    rows_by_table = {
        spec.name: rows.where(f"table_name = '{spec.name}' AND NOT no_id").select(
            *spec.names
        )
        for spec in ALL_TABLES
        if spec.name in assignment.tables
    }
    updated = record_last_ids(dataset.append(**rows_by_table), assignment.last_ids)
    if "staff" in rows_by_table:
        updated = apply_staff_movements(
            updated, rows_by_table["staff"].selectExpr("station_id", "1 AS step")
        )
    return updated, rows

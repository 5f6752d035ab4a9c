"""Delete rows by primary key and truncate tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from switchyard.operators.edits.tokens import (
    find_blocking_references,
    get_stored_tokens,
    with_key,
)
from switchyard.operators.edits.typed import EditResult, parse_edits
from switchyard.operators.head_counts import apply_staff_movements
from switchyard.operators.ids import last_ids, record_last_ids
from switchyard.operators.skew import lookup_join, rows_with_keys, rows_without_keys
from switchyard.schema import ALL_TABLES, STAFF, TABLES, TableSpec, with_dependents
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize, materialize_with_metrics


def delete_each(
    dataset: Dataset, form_edits: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> EditResult:
    """Apply the deletes that no foreign key blocks. Outcomes count the blocking references as ``blockers``.

    Each delete is validated against the original tables, so none can leave orphaned rows.
    """
    key_columns = dict.fromkeys(name for spec in specs for name in spec.key)
    parsed_deletes = with_key(parse_edits(form_edits, specs, ["delete"]), specs)
    edits = materialize(
        parsed_deletes.selectExpr("edit_id", "table_name", "key AS token", *key_columns)
    )
    existing_keys = get_stored_tokens(dataset, specs, edits).selectExpr(
        "token", "0 AS blocker"
    )
    blocking_refs = find_blocking_references(dataset, specs, edits).selectExpr(
        "token", "1 AS blocker"
    )
    key_status = (
        existing_keys.union(blocking_refs)
        .groupBy("token")
        .agg(expr("min(blocker) = 0 AS found"), F.sum("blocker").alias("blockers"))
    )
    outcomes, metrics = materialize_with_metrics(
        lookup_join(edits, key_status, "token").selectExpr(
            *edits.columns,
            """CASE WHEN token IS NULL THEN 'bad_key' WHEN found IS NOT TRUE THEN 'not_found'
                    WHEN blockers > 0 THEN 'refused' ELSE 'deleted' END AS outcome""",
            "IF(found, blockers, 0) AS blockers",
        ),
        tables=expr("collect_set(IF(outcome = 'deleted', table_name, NULL))"),
    )
    affected_specs = [spec for spec in specs if spec.name in metrics["tables"]]
    dataset = record_last_ids(dataset, last_ids(dataset, affected_specs))
    for spec in affected_specs:
        deleted = outcomes.where(f"outcome = 'deleted' AND table_name = '{spec.name}'")
        dataset = _delete_cascade(dataset, spec, deleted.select(*spec.key))
    return EditResult(
        dataset, outcomes.select("edit_id", "table_name", "outcome", "blockers")
    )


def truncate(dataset: Dataset, tables: Iterable[str]) -> Dataset:
    """Truncate the given tables and their dependents, and reset their serial keys."""
    truncated_tables = with_dependents(tables)
    updated = dataset.replace(
        **{name: dataset[name].limit(0) for name in truncated_tables}
    )
    if "staff" in truncated_tables:
        updated = updated.replace(
            stations=updated["stations"].withColumn("staff_count", lit(0))
        )
    return record_last_ids(
        updated, {name: 0 for name in truncated_tables if TABLES[name].serial}
    )


def _delete_cascade(dataset: Dataset, spec: TableSpec, keys: DataFrame) -> Dataset:
    """Delete the rows matching ``keys``, cascade to child rows, and update station head counts."""
    updated = dataset.replace(
        **{spec.name: rows_without_keys(dataset[spec.name], keys)}
    )
    for child in ALL_TABLES:
        for column in child.foreign_keys:
            if column.cascade and column.parent == spec.name:
                remaining = rows_without_keys(
                    updated[child.name], keys.toDF(column.name)
                )
                updated = updated.replace(**{child.name: remaining})
    if spec == STAFF:
        deleted_staff = rows_with_keys(
            dataset["staff"].select("inn", "station_id"), keys
        ).distinct()
        updated = apply_staff_movements(
            updated, deleted_staff.selectExpr("station_id", "-1 AS step")
        )
    return updated

"""Update stored rows by primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, sort_array

from switchyard.operators.edits.sequence import (
    apply_replayed_edits,
    play,
    get_staff_movements,
    with_stored_rows,
)
from switchyard.operators.edits.tokens import (
    explode_tokens,
    get_stored_token_holders,
    get_stored_tokens,
    with_key,
)
from switchyard.operators.edits.typed import OPERATIONS, EditResult, parse_edits
from switchyard.operators.folding import busy_keys
from switchyard.operators.frames import union_all
from switchyard.operators.skew import lookup_join
from switchyard.schema import ALL_TABLES, STAFF, TableSpec, get_parent_tables
from switchyard.session import run_in_parallel
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize


def update_each(
    dataset: Dataset, form_edits: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> EditResult:
    """Apply each key's updates in order, rolling back those that would violate a constraint.

    Foreign keys are checked against the input snapshot. A unique value conflicts if another key held
    it initially or requested it earlier, so all keys can be replayed in parallel.
    """
    parsed_edits = _prepare_edits(form_edits, specs, ["update"])
    edits, violations, hot_keys = run_in_parallel(
        dataset.spark,
        lambda: with_stored_rows(dataset, parsed_edits, specs),
        lambda: _findings(dataset, specs, parsed_edits),
        lambda: busy_keys(parsed_edits, "key"),
    )
    return apply_replayed_edits(
        dataset, edits, play(edits, violations, specs, hot_keys), specs
    )


def edit_staff(dataset: Dataset, form_edits: DataFrame) -> tuple[EditResult, DataFrame]:
    """Apply staff inserts, updates and deletes in order. Also return the movements between stations.

    Every foreign key of the resulting row is checked, so an employee stored with an unknown station
    can only be updated by an edit that corrects the station.
    """
    specs = [STAFF]
    edits = with_stored_rows(
        dataset, _prepare_edits(form_edits, specs, OPERATIONS), specs
    )
    edit_tokens = explode_tokens(edits, specs, ["edit_id"])
    stored_tokens = explode_tokens(edits, specs, ["key"], row="start.")
    missing_parents = materialize(
        _find_missing_parents(dataset, specs, union_all([edit_tokens, stored_tokens]))
    )

    already_missing = (
        missing_parents.where("key IS NOT NULL")
        .groupBy("key")
        .agg(sort_array(collect_set("column_name")).alias("already_missing"))
    )
    initial_state = col("start").withField(
        "missing", coalesce("already_missing", "start.missing")
    )
    events = lookup_join(edits, already_missing, "key").withColumn(
        "start", initial_state
    )
    replayed = play(
        events, missing_parents.where("key IS NULL"), specs, busy_keys(edits, "key")
    )
    return apply_replayed_edits(dataset, edits, replayed, specs), get_staff_movements(
        replayed
    )


def _prepare_edits(
    form_edits: DataFrame, specs: Sequence[TableSpec], operations: Sequence[str]
) -> DataFrame:
    return materialize(with_key(parse_edits(form_edits, specs, operations), specs))


def _findings(
    dataset: Dataset, specs: Sequence[TableSpec], edits: DataFrame
) -> DataFrame:
    """Find each update's foreign key and uniqueness violations, regardless of the target row's state."""
    tokens = explode_tokens(edits.where("key IS NOT NULL"), specs, ["edit_id", "key"])
    violations = [_find_missing_parents(dataset, specs, tokens)]
    if specs_with_unique := [spec for spec in specs if spec.unique_columns]:
        violations.append(
            _find_unique_conflicts(
                dataset, specs_with_unique, materialize(tokens.where("role = 'unique'"))
            )
        )
    return materialize(union_all(violations))


def _find_missing_parents(
    dataset: Dataset, specs: Sequence[TableSpec], tokens: DataFrame
) -> DataFrame:
    parent_tokens = tokens.where("role = 'parent'")
    return lookup_join(
        parent_tokens,
        get_stored_tokens(dataset, get_parent_tables(specs), parent_tokens),
        "token",
        "anti",
    )


def _find_unique_conflicts(
    dataset: Dataset, specs: Sequence[TableSpec], tokens: DataFrame
) -> DataFrame:
    """Find the submitted unique values that another key claimed earlier.

    Only a value's first claim and the first claim by a different key matter. Stored rows have a null
    ``edit_id``, so their claims sort before all edits.
    """
    edit_claims = tokens.selectExpr("*", "struct(edit_id, key) AS claim")
    holders = get_stored_token_holders(dataset, specs, edit_claims)
    stored_claims = holders.selectExpr(
        "token", "struct(CAST(NULL AS bigint) AS edit_id, key) AS claim"
    )
    claims = edit_claims.select("token", "claim").union(stored_claims)
    first_claims = claims.groupBy("token").agg(F.min("claim").alias("first"))
    first_two_claims = (
        lookup_join(claims, first_claims, "token", "inner")
        .groupBy("token", "first")
        .agg(expr("min(IF(claim.key != first.key, claim, NULL)) AS second"))
    )
    candidates = lookup_join(edit_claims, first_two_claims, "token", "inner")
    return candidates.where("key != first.key OR second < claim").select(
        *tokens.columns
    )

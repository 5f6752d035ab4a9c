"""Replay an edit log in bulk, with the same result as applying the edits sequentially.

An edit depends on earlier edits to its own key and, through constraints, on edits to other keys:
its parent may have just been inserted, its unique value released, or its last child deleted. All
keys are first replayed in parallel, ignoring cross-row constraints. A ledger tracking the rows that
hold and reference each token over time then reveals the violations, or *findings*. Keys whose
findings changed are replayed and the checks on the tokens they affect are re-evaluated, until the
findings converge. Since an edit depends only on earlier ones, this fixed point is unique and equals
the sequential result. The number of iterations is set by the longest chain of edits in which each
changes the outcome of the next, not by the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from switchyard.operators.edits.inserts import assign_ids, parse_inserts
from switchyard.operators.edits.sequence import (
    apply_replayed_edits,
    play,
    with_stored_rows,
)
from switchyard.operators.edits.tokens import (
    key_token,
    explode_tokens,
    owner_token,
    parent_token_sql,
    get_stored_token_holders,
    count_stored_references,
    token_array_sql,
    with_key,
)
from switchyard.operators.edits.typed import EditResult, parse_edits
from switchyard.operators.folding import busy_keys
from switchyard.operators.frames import union_all
from switchyard.operators.ids import record_last_ids
from switchyard.operators.skew import (
    hot_keys,
    lookup_join,
    rows_with_keys,
    rows_without_keys,
    stored_rows_without_keys,
)
from switchyard.operators.windows import NearestNonNull, RunningSum, ordered_groups
from switchyard.schema import ALL_TABLES, STOPS
from switchyard.session import side_by_side, run_in_parallel
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    recording_scratch,
    release,
)

_FINDING_COLUMNS = ["edit_id", "key", "role", "column_name", "token"]
# A stop's foreign key to its route cascades, so it never blocks a delete.
_BLOCKING_REFERENCE_SQL = "{row}role = 'parent' AND {row}column_name != 'route_id'"


def replay_edits(dataset: Dataset, form_edits: DataFrame) -> EditResult:
    """Apply all inserts, updates and deletes in ``edit_id`` order, enforcing every constraint.

    As with a database sequence, serial keys are allocated before cross-row constraints are checked,
    so a rejected insert leaves a gap. Generated keys start above all stored and explicitly inserted keys.
    """
    with side_by_side(dataset.spark) as start:
        non_inserts_future = start(
            lambda: _materialize_with_key(
                parse_edits(form_edits, ALL_TABLES, ["update", "delete"])
            )
        )
        inserts = materialize(parse_inserts(form_edits, ALL_TABLES))
        assignment = assign_ids(dataset, inserts.where("fault IS NULL"), ALL_TABLES)
        parsed_edits = _materialize_with_key(
            assignment.rows.drop("fault", "new_id", "no_id")
        ).unionByName(non_inserts_future.result())
        # Cascades at most double a stop's events, so the same hot keys apply to every iteration.
        hot_keys_future = start(busy_keys, parsed_edits, "key")
        edits = with_stored_rows(dataset, parsed_edits, ALL_TABLES)
    replayed = _replay_until_stable(
        dataset, edits.where("refusal IS NULL"), hot_keys_future.result()
    )

    deleted_routes = _get_route_deletions(replayed).select("route_id")
    start = dataset.replace(
        route_data=rows_without_keys(dataset["route_data"], deleted_routes)
    )
    result = apply_replayed_edits(
        record_last_ids(start, assignment.last_ids), edits, replayed, ALL_TABLES
    )
    invalid_inserts = with_key(inserts.where("fault IS NOT NULL"), ALL_TABLES)
    invalid_inserts = invalid_inserts.withColumnRenamed("fault", "outcome").select(
        *result.outcomes.columns
    )
    return EditResult(
        result.dataset, result.outcomes.where("op != 'cascade'").union(invalid_inserts)
    )


def _materialize_with_key(edits: DataFrame) -> DataFrame:
    return materialize(with_key(edits, ALL_TABLES))


def _replay_until_stable(
    dataset: Dataset, edits: DataFrame, hot_edit_keys: DataFrame | None
) -> DataFrame:
    state = _ReplayState(dataset, edits, hot_edit_keys)
    previous_scratch = []
    while state.unsettled:
        with recording_scratch() as current_scratch:
            state.revise()
        release(*previous_scratch)
        previous_scratch = current_scratch
    return state.played


class _ReplayState:
    """The initial replay, which ignores cross-row constraints, overlaid with the keys replayed since."""

    def __init__(
        self, dataset: Dataset, edits: DataFrame, hot_edit_keys: DataFrame | None
    ):
        self.edits, self.busy = edits, hot_edit_keys
        run_in_parallel(
            dataset.spark,
            lambda: self._ask(dataset),
            self._play_unhindered,
            self._list_births,
        )
        self.replayed, self.moved_again = self.unhindered.limit(
            0
        ), self.first_movements.limit(0)
        entries = (self.questions, self.opening, self.first_movements)
        self.tokens = union_all(df.select("token") for df in entries)
        findings = self._findings(None, self.births)
        self.compared, self.unsettled = _diff_findings(findings, findings.limit(0))

    @property
    def played(self) -> DataFrame:
        return stored_rows_without_keys(
            self.unhindered, self.replayed.select("key")
        ).union(self.replayed)

    @property
    def movements(self) -> DataFrame:
        return stored_rows_without_keys(
            self.first_movements, self.replayed.select("key")
        ).union(self.moved_again)

    def revise(self) -> None:
        """Replay the keys whose findings changed and re-evaluate the affected constraint checks."""
        findings = self.compared.where("holds").select(*_FINDING_COLUMNS)
        changed_keys = self.compared.where("holds != held").select("key")
        with side_by_side(changed_keys.sparkSession) as start:
            retained_edits = start(
                _materialize_without_keys, self.replayed, changed_keys
            )
            retained_deltas = start(
                _materialize_without_keys, self.moved_again, changed_keys
            )
            affected_tokens = start(
                lambda: materialize(
                    _find_affected_tokens(changed_keys, self.opening, self.movements)
                )
            )
            replayed = _replay_keys(
                self.edits, self.births, findings, changed_keys, self.busy
            )
            deltas = materialize(_compute_token_deltas(replayed))
        self.replayed, self.moved_again = retained_edits.result().union(
            replayed
        ), retained_deltas.result().union(deltas)
        stale_tokens = affected_tokens.result().union(deltas.select("token"))
        new_findings = self._findings(
            stale_tokens, rows_with_keys(self.births, stale_tokens.toDF("owner"))
        )
        self.compared, self.unsettled = _diff_findings(
            rows_without_keys(findings, stale_tokens).union(new_findings), findings
        )

    def _ask(self, dataset: Dataset) -> None:
        # Deletes check whether their key is still referenced; other edits check foreign keys and uniqueness.
        edits_to_check = self.edits.where("op != 'delete' OR NOT start.ambiguous")
        edit_tokens = explode_tokens(
            edits_to_check, ALL_TABLES, ["edit_id", "key", "op"]
        )
        self.questions = materialize(
            edit_tokens.where("(op = 'delete') = (role = 'key')").drop("op")
        )
        self.opening = materialize(
            _build_initial_ledger(dataset, self.edits, self.questions)
        )

    def _list_births(self) -> None:
        self.births = materialize(_get_stop_creation_events(self.edits))
        self.owners = self.edits.selectExpr(f"{owner_token(STOPS)} AS owner").dropna()
        # Warm the hot key cache, which every iteration uses to find cascade deletes.
        hot_keys(self.owners, ["owner"])

    def _play_unhindered(self) -> None:
        empty_findings = self.edits.selectExpr(
            "edit_id", "'' AS role", "'' AS column_name"
        ).limit(0)
        self.unhindered = play(self.edits, empty_findings, ALL_TABLES, self.busy)
        self.first_movements = materialize(_compute_token_deltas(self.unhindered))

    def _findings(
        self, tokens: DataFrame | None, stop_creations: DataFrame
    ) -> DataFrame:
        """Return the violations for ``tokens`` (all if None) and the cascade deletes for ``stop_creations``."""
        replayed = self.played
        ledger = _build_ledger(self.questions, self.opening, self.movements, replayed)
        filtered_ledger = ledger if tokens is None else rows_with_keys(ledger, tokens)
        return _answers(filtered_ledger, self.tokens).union(
            _find_cascade_deletes(stop_creations, replayed, self.owners)
        )


def _materialize_without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return materialize(rows_without_keys(rows, keys))


def _diff_findings(findings: DataFrame, earlier: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized diff of current (``holds``) and earlier (``held``) findings, and the change count."""
    combined = findings.selectExpr("*", "true AS new").union(
        earlier.selectExpr("*", "false")
    )
    diff, metrics = materialize_with_metrics(
        combined.groupBy(*_FINDING_COLUMNS).agg(
            expr("any(new) AS holds"), expr("any(NOT new) AS held")
        ),
        changed=expr("count_if(holds != held)"),
    )
    return diff, metrics["changed"]


def _replay_keys(
    edits: DataFrame,
    stop_creations: DataFrame,
    findings: DataFrame,
    keys: DataFrame,
    hot_edit_keys: DataFrame | None,
) -> DataFrame:
    """Replay ``keys`` with their findings. Each cascade delete becomes an extra event for its stop."""
    findings = rows_with_keys(findings, keys)
    stops = stop_creations.where("edit_id IS NULL").select("table_name", "key", "start")
    cascades = lookup_join(findings.where("role = 'cascade'"), stops, "key", "inner")
    events = [
        rows_with_keys(edits, keys),
        cascades.selectExpr("edit_id", *stops.columns, "'cascade' AS op"),
    ]
    return play(
        union_all(events),
        findings.where("role != 'cascade'"),
        ALL_TABLES,
        hot_edit_keys,
    )


def _find_affected_tokens(
    keys: DataFrame, initial_ledger: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return the tokens whose ledger entries or cascades may depend on the current replay of ``keys``."""
    token_dfs = [
        keys.toDF("token"),
        rows_with_keys(deltas, keys).select("token"),
        rows_with_keys(initial_ledger, keys.toDF("owner")).select("token"),
    ]
    return union_all(token_dfs).distinct()


def _build_initial_ledger(
    dataset: Dataset, edits: DataFrame, checks: DataFrame
) -> DataFrame:
    """Count the stored rows that hold (``holders``) and reference (``needers``) each checked token.

    A reference from a stop that no edit can modify is recorded with its route as ``owner``, so it can
    be released if that route is deleted. Duplicates of a row that an edit can modify count once. Other
    rows are deleted together with their duplicates or not at all, so they need no deduplication.
    """
    delete_tokens = checks.where("role = 'key'").select("token")
    holders, reference_counts, cascade_counts = run_in_parallel(
        dataset.spark,
        lambda: materialize(
            get_stored_token_holders(
                dataset, ALL_TABLES, checks.where("role != 'key'")
            ).drop("key")
        ),
        lambda: materialize(count_stored_references(dataset, delete_tokens)),
        lambda: materialize(
            _count_cascade_stop_references(dataset[STOPS.name], edits, delete_tokens)
        ),
    )
    entries = [
        holders.selectExpr("token", "1 AS holders"),
        reference_counts.selectExpr("token", "count AS needers"),
        _count_duplicate_row_references(edits).selectExpr("token", "-count AS needers"),
        cascade_counts.selectExpr(
            "token", "stack(2, NULL, -count, owner, count) AS (owner, needers)"
        ),
    ]
    return (
        union_all(entries)
        .groupBy("token", "owner")
        .agg(F.sum("holders").alias("holders"), F.sum("needers").alias("needers"))
    )


def _count_duplicate_row_references(edits: DataFrame) -> DataFrame:
    """Return each ``token`` referenced by an edited row, with the ``count`` of that row's extra duplicates."""
    duplicated = edits.where("stored_rows > 1 AND NOT start.ambiguous")
    rows = duplicated.selectExpr(
        "table_name", "'delete' AS op", "start", "stored_rows - 1 AS count"
    ).distinct()
    return explode_tokens(rows, ALL_TABLES, ["count"], row="start.").where(
        _BLOCKING_REFERENCE_SQL.format(row="")
    )


def _count_cascade_stop_references(
    stops: DataFrame, edits: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Count, per ``token`` and ``owner``, the stops that only a logged delete of their route can remove."""
    route_deletes = edits.where("table_name = 'routes' AND op = 'delete'").select(
        "route_id"
    )
    edited_stop_keys = edits.where(
        "table_name = 'route_data' AND NOT start.ambiguous"
    ).select("key")
    cascade_candidates = materialize(
        rows_with_keys(stops, route_deletes).selectExpr(
            f"{parent_token_sql(STOPS.column('station_id'))} AS token",
            f"{key_token(STOPS)} AS key",
            f"{owner_token(STOPS)} AS owner",
        )
    )
    counts_by_owner = (
        rows_without_keys(cascade_candidates, edited_stop_keys)
        .groupBy("token", "owner")
        .count()
    )
    return lookup_join(
        counts_by_owner,
        tokens.distinct(),
        "token",
        "semi",
        keys_from=cascade_candidates,
    )


def _compute_token_deltas(replayed: DataFrame) -> DataFrame:
    """Compute each edit's changes to the ``holders`` and ``needers`` counts of each token.

    An edit's constraints are checked in ``phase`` 1. Its row releases tokens in phase 0 and acquires
    them in phase 2. An unchanged unique value is released and reacquired, so the row never conflicts
    with itself. A reinserted row does the same with its tokens, which marks it as existing from then
    on regardless of earlier events.
    """
    token_arrays = replayed.where("NOT before.ambiguous").selectExpr(
        "key",
        "edit_id",
        "op",
        f"{token_array_sql(ALL_TABLES, 'before.')} AS old",
        f"{token_array_sql(ALL_TABLES, 'after.')} AS new",
    )
    has_delta_sql = "pair -> op = 'insert' OR pair.old.role = 'unique' OR NOT pair.old.token <=> pair.new.token"
    is_blocking_sql = _BLOCKING_REFERENCE_SQL.format(row="old.")
    return (
        token_arrays.selectExpr(
            "key", "edit_id", f"inline(filter(arrays_zip(old, new), {has_delta_sql}))"
        )
        .selectExpr(
            "*", "stack(2, old.token, 0, -1, new.token, 2, 1) AS (token, phase, step)"
        )
        .where("token IS NOT NULL")
        .selectExpr(
            "key",
            "token",
            "edit_id",
            "phase",
            "IF(old.role = 'parent', 0, step) AS holders",
            f"IF({is_blocking_sql}, step, 0) AS needers",
        )
    )


def _build_ledger(
    checks: DataFrame, initial_ledger: DataFrame, deltas: DataFrame, replayed: DataFrame
) -> DataFrame:
    """Combine initial counts, cascade releases, token deltas and constraint checks into one ledger."""
    first_deletions = (
        _get_route_deletions(replayed)
        .groupBy("owner")
        .agg(F.min("edit_id").alias("edit_id"))
    )
    released_refs = lookup_join(
        initial_ledger.where("owner IS NOT NULL"), first_deletions, "owner", "inner"
    )
    return union_all(
        [
            initial_ledger,
            released_refs.selectExpr("token", "edit_id", "-needers AS needers"),
            deltas.drop("key"),
            checks.withColumn("phase", lit(1)),
        ]
    )


def _answers(ledger: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the constraint checks that fail against the ledger state at the time of their edit.

    Parent existence is based on the re-evaluated checks for its deletes, not their previous outcomes.
    Otherwise a parent and its children could alternately flip each other's outcomes, one step per iteration.
    """
    exists_sql = "CASE WHEN holders > 0 THEN true WHEN role = 'key' AND needed_by <= 0 THEN false END"
    balances = (
        ordered_groups(
            ledger, ["token"], ["edit_id", "phase", "owner"], keys_from=tokens
        )
        .before(held_by=RunningSum("holders"), needed_by=RunningSum("needers"))
        .before(present=NearestNonNull(exists_sql))
    )
    is_violation_sql = """CASE role WHEN 'parent' THEN present IS NOT TRUE
                              WHEN 'unique' THEN held_by > 0
                              WHEN 'key' THEN needed_by > 0 END"""
    return balances.rows.where(is_violation_sql).select(*_FINDING_COLUMNS)


def _get_route_deletions(replayed: DataFrame) -> DataFrame:
    deleted = replayed.where("table_name = 'routes' AND outcome = 'deleted'")
    return deleted.selectExpr("key AS owner", "edit_id", "before.route_id")


def _get_stop_creation_events(edits: DataFrame) -> DataFrame:
    """Return the possible creation events for each edited stop: the start of the log and each insert."""
    stops = edits.where("table_name = 'route_data'")
    return stops.selectExpr(
        "key",
        f"{owner_token(STOPS)} AS owner",
        "explode(array(NULL, IF(op = 'insert', edit_id, NULL))) AS edit_id",
        "table_name",
        "start",
    ).distinct()


def _find_cascade_deletes(
    stop_creations: DataFrame, replayed: DataFrame, owners: DataFrame
) -> DataFrame:
    """Find the next deletion of the parent route after each stop creation event.

    Rejected inserts are included. Their cascades are no-ops, but waiting to see which inserts are
    accepted would cost one iteration each time the stop is reinserted.
    """
    deletions = _get_route_deletions(replayed).selectExpr(
        "owner", "edit_id", "edit_id AS deletion"
    )
    timeline = union_all([stop_creations.select("key", "owner", "edit_id"), deletions])
    return (
        ordered_groups(timeline, ["owner"], ["edit_id", "key"], keys_from=owners)
        .after(next_deletion=NearestNonNull("deletion"))
        .rows.dropna(subset=["key", "next_deletion"])
        .selectExpr("next_deletion", "key", "'cascade'", "''", "owner")
        .toDF(*_FINDING_COLUMNS)
    )

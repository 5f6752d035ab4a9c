"""Fold each key's events in order, where an event's effect depends on the preceding events.

Most keys have few events, which are collected and folded in a single pass. The events of a hot key are
split into bounded chunks that are folded in parallel, each from a speculative entry state. Mispredicted
chunks are recomputed until every entry state equals the previous chunk's exit state. Each iteration
resolves at least one more chunk; in practice this converges in two or three iterations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    sort_array,
    struct,
)

from switchyard.operators.skew import (
    rows_with_keys,
    rows_without_keys,
    target_slice_rows,
)
from switchyard.operators.windows import NearestNonNull, RunningSum, ordered_groups
from switchyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    recording_scratch,
    release,
)

_MAX_CHUNK_EVENTS = 256


def busy_keys(events: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys, whose events exceed one chunk, or None if there are none."""
    counts = events.groupBy(key).count().where(f"count > {_get_chunk_size(events)}")
    hot_keys, metrics = materialize_with_metrics(
        counts.select(key).dropna(), found=count("*")
    )
    return hot_keys if metrics["found"] else None


def fold_in_order(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    step_exprs: Mapping[str, str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Fold the events of each non-null ``key``, using their struct column ``start`` as the initial state.

    ``step_exprs`` holds named SQL expressions over ``before`` (the state), ``event`` (a struct of the
    other columns) and the names defined earlier. The last must be ``after``, the next state.
    ``hot_keys`` is the result of ``busy_keys`` for these events or a superset of them.
    Returns one row per event: its columns, ``before``, and a column for each step expression.
    """
    fields = [
        *order_by,
        *(name for name in events.columns if name not in (*order_by, "start")),
    ]
    agg_exprs = (
        sort_array(collect_list(struct(*fields))).alias("events"),
        first("start").alias("entry"),
    )
    if hot_keys is None:
        chunks = events.groupBy(key).agg(*agg_exprs)
    else:
        events = materialize(events)
        cold_chunks = rows_without_keys(events, hot_keys).groupBy(key).agg(*agg_exprs)
        numbered = ordered_groups(
            rows_with_keys(events, hot_keys), [key], order_by
        ).before(_n=RunningSum("1"))
        chunk_id = expr(f"_n DIV {_get_chunk_size(events)} AS chunk")
        hot_chunks = materialize(numbered.rows.groupBy(key, chunk_id).agg(*agg_exprs))
        chunks = cold_chunks.unionByName(
            _resolve_entry_states(hot_chunks, key, step_exprs).drop("chunk")
        )

    transitions = _with_states(chunks, step_exprs).selectExpr(
        "inline(transform(events, (event, i) -> struct(event AS event, states[i] AS before, states[i + 1] AS after)))"
    )
    for name, expression in list(step_exprs.items())[:-1]:
        transitions = transitions.withColumn(name, expr(expression))
    return transitions.select(
        *(f"event.{name}" for name in fields if name not in step_exprs),
        "before",
        *step_exprs,
    )


def _get_chunk_size(events: DataFrame) -> int:
    return min(_MAX_CHUNK_EVENTS, target_slice_rows(events.sparkSession))


def _with_states(chunks: DataFrame, step_exprs: Mapping[str, str]) -> DataFrame:
    """Add ``states``: the chunk's ``entry`` state, followed by the state after each event."""
    body_sql = "after"
    # SQL has no "let", so bind each name by calling transform on a single-element array.
    for name, expression in reversed(
        [("before", "element_at(so_far, -1)"), *step_exprs.items()]
    ):
        body_sql = f"transform(array({expression}), {name} -> {body_sql})[0]"
    fold_sql = f"aggregate(events, array(entry), (so_far, event) -> array_append(so_far, {body_sql}))"
    return chunks.withColumn("states", expr(fold_sql))


def _resolve_entry_states(
    chunks: DataFrame, key: str, step_exprs: Mapping[str, str]
) -> DataFrame:
    """Replace each chunk's ``entry``, initially its key's starting state, with its actual entry state.

    Each entry field comes from the nearest preceding chunk that wrote it in any iteration so far,
    so a value propagates to all later chunks in one iteration instead of one chunk per iteration.
    """
    fields = chunks.schema["entry"].dataType.fieldNames()
    written_fields_sql = ", ".join(
        f"IF(exists(states, state -> NOT state.{name} <=> entry.{name}), '{name}', NULL)"
        for name in fields
    )
    # Wrap the value in a struct to distinguish a written null from no write.
    last_writes = {
        f"_{name}": NearestNonNull(
            f"IF(array_contains(writes, '{name}'), struct(exit.{name}), NULL)"
        )
        for name in fields
    }
    entry_sql = ", ".join(
        f"IF(_{name} IS NULL, start.{name}, _{name}.{name}) AS {name}"
        for name in fields
    )

    def with_events(entry_states: DataFrame) -> DataFrame:
        return chunks.drop("entry").join(entry_states, [key, "chunk"])

    def fold_chunks(entry_states: DataFrame) -> DataFrame:
        return _with_states(with_events(entry_states), step_exprs).selectExpr(
            key,
            "chunk",
            "start",
            "entry",
            "element_at(states, -1) AS exit",
            f"array_union(writes, array({written_fields_sql})) AS writes",
        )

    folded = fold_chunks(
        chunks.selectExpr(key, "chunk", "entry AS start", "entry", "array() AS writes")
    )
    stale_checkpoints = []
    while True:
        with recording_scratch() as intermediates:
            propagated = (
                ordered_groups(folded, [key], ["chunk"]).before(**last_writes).rows
            )
        corrected = propagated.withColumns(
            {"tried": col("entry"), "entry": expr(f"struct({entry_sql})")}
        )
        checkpoint, metrics = materialize_with_metrics(
            corrected.selectExpr(*folded.columns, "tried != entry AS wrong"),
            wrong=count_if("wrong"),
        )
        release(*stale_checkpoints, *intermediates)
        stale_checkpoints = [checkpoint]
        if not metrics["wrong"]:
            return with_events(checkpoint).select(*chunks.columns)
        folded = (
            checkpoint.where("NOT wrong")
            .drop("wrong")
            .union(fold_chunks(checkpoint.where("wrong")))
        )

"""Validate and load raw exports: every row is either loaded or rejected with a reason."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, rank, row_number

from switchyard.operators.frames import union_all
from switchyard.operators.rules import (
    find_dangling_references,
    explode_foreign_keys,
    get_row_rules,
)
from switchyard.operators.skew import split_by_hot_keys, lookup_join
from switchyard.schema import TableSpec, get_dependency_levels, get_parent_tables
from switchyard.session import side_by_side
from switchyard.sources.dataset import Dataset
from switchyard.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class ValidatedTable:
    """A table's deduplicated rows (``screened``) and the ``row`` ids of its orphans and conflicts (``set_aside``).

    A row's rejection reason is the first that applies: ``invalid`` (it violates a row-level rule),
    ``orphans`` (it references a row that was not loaded), or ``conflicts`` (it shares its key with another
    remaining row, or a unique value with a row that has a smaller id). ``suspects`` is a superset of the
    screened rows that are invalid or have duplicates.
    """

    spec: TableSpec
    screened: DataFrame
    suspects: DataFrame
    set_aside: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return (
            self.screened.where("valid")
            .join(self.set_aside, "row", "anti")
            .select(*self.spec.names)
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows and dropped duplicates (reason ``copies``), each with a ``row_count``."""
        reasons_sql = "stack(2, 'invalid', bigint(NOT valid), 'copies', occurrences - 1) AS (reason, row_count)"
        invalid_or_duplicate = self.suspects.where(
            "NOT valid OR occurrences > 1"
        ).selectExpr(reasons_sql, *self.spec.names)
        cross_row_rejects = self.screened.join(self.set_aside, "row").selectExpr(
            "reason", "1L", *self.spec.names
        )
        rejected_df = invalid_or_duplicate.where("row_count > 0").union(
            cross_row_rejects
        )
        return rejected_df.selectExpr(f"'{self.spec.name}' AS table_name", "*")


def validate_dataset(raw: Dataset) -> dict[str, ValidatedTable]:
    """Validate parent tables before their children, so rejections cascade to referencing rows.

    All tables are submitted concurrently, and each waits only for its own parents. Only the first stage
    processes full rows; later stages operate on keys.
    """
    futures: dict[str, Future[ValidatedTable]] = {}

    def validate(spec: TableSpec) -> ValidatedTable:
        return validate_table(
            deduplicate_and_check_rows(raw[spec.name], spec),
            spec,
            lambda parent: futures[parent].result().loaded,
        )

    with side_by_side(raw.spark) as submit:
        for spec in chain(*get_dependency_levels()):
            futures[spec.name] = submit(validate, spec)
    return {name: future.result() for name, future in futures.items()}


def deduplicate_and_check_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Materialize the distinct rows with an ``occurrences`` count, a ``valid`` flag and a ``row`` id.

    The deduplication shuffle also computes ``may_share_key``, which flags potential key conflicts.
    Duplicates under a hot key are aggregated map-side, and all of that key's rows are flagged.
    """
    violation_exprs = [f"{name} IS NULL" for name in spec.key] + [
        rule.broken for rule in get_row_rules(spec)
    ]
    *hot_dfs, cold_df = split_by_hot_keys(raw_df, spec.key)
    deduped_hot_dfs = [
        df.groupBy(*spec.names).agg(count("*").alias("occurrences")) for df in hot_dfs
    ]
    deduped_df = union_all(
        [
            _deduplicate_with_counts(cold_df, spec),
            *(df.withColumn("may_share_key", lit(True)) for df in deduped_hot_dfs),
        ]
    )
    valid_sql = f"({' OR '.join(violation_exprs)}) IS NOT TRUE AS valid"
    numbered_df = deduped_df.selectExpr(
        "*", valid_sql, "monotonically_increasing_id() AS row"
    )
    checked_df, metrics = materialize_with_metrics(
        numbered_df, sharers=count_if("may_share_key")
    )
    # A literal flag lets the optimizer prune the key conflict check from downstream plans.
    return (
        checked_df
        if metrics["sharers"]
        else checked_df.withColumn("may_share_key", lit(False))
    )


def validate_table(
    checked_df: DataFrame, spec: TableSpec, get_loaded_rows: Callable[[str], DataFrame]
) -> ValidatedTable:
    """Check cross-row constraints. ``get_loaded_rows`` returns a parent's rows and is called as late as possible."""
    valid_df = checked_df.where("valid")
    if not spec.foreign_keys:
        return ValidatedTable(
            spec,
            checked_df,
            checked_df,
            materialize(_find_conflicts(valid_df, spec, valid_df)),
        )

    # Select invalid rows, duplicates and potential key conflicts in a single scan.
    may_conflict = expr("valid AND may_share_key")
    flagged_df, metrics = materialize_with_metrics(
        checked_df.where("NOT valid OR occurrences > 1 OR may_share_key"),
        sharers=count_if(may_conflict),
    )

    parent_dfs = {
        parent.name: get_loaded_rows(parent.name)
        for parent in get_parent_tables([spec])
    }
    orphans = find_dangling_references(
        explode_foreign_keys(valid_df, spec, "row"), parent_dfs
    )
    rejected_ids = materialize(
        orphans.selectExpr("row", "'orphans' AS reason").distinct()
    )
    if metrics["sharers"] or spec.unique_columns:
        candidates = valid_df if spec.unique_columns else flagged_df.where(may_conflict)
        rejected_ids = rejected_ids.union(
            materialize(
                _find_conflicts(
                    candidates.join(rejected_ids, "row", "anti"), spec, candidates
                )
            )
        )
    return ValidatedTable(spec, checked_df, flagged_df, rejected_ids)


def _deduplicate_with_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate rows, using a single sort to count both occurrences per row and rows per key."""
    window = Window.partitionBy(*spec.key).orderBy(*spec.names[spec.key_size :])
    first_position = rank().over(window)
    last_position = count("*").over(window)
    occurrences = last_position - first_position + 1
    key_row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_first = row_number().over(window) == first_position
    counted_df = df.withColumns(
        {
            "occurrences": occurrences,
            "may_share_key": key_row_count > occurrences,
            "is_first": is_first,
        }
    )
    return counted_df.where("is_first").drop("is_first")


def _find_conflicts(df: DataFrame, spec: TableSpec, keys_from: DataFrame) -> DataFrame:
    """Find each ``row`` that shares its key with another row, or a unique value with a row that has a smaller id."""
    unique_conflicts = (
        _find_duplicates_on(df, spec, [column.name], keys_from).where(
            f"first < {spec.key[0]}"
        )
        for column in spec.unique_columns
    )
    key_conflicts = _find_duplicates_on(
        df.where("may_share_key"), spec, spec.key, keys_from.where("may_share_key")
    )
    return (
        union_all([key_conflicts, *unique_conflicts])
        .selectExpr("row", "'conflicts' AS reason")
        .distinct()
    )


def _find_duplicates_on(
    df: DataFrame, spec: TableSpec, columns: Sequence[str], keys_from: DataFrame
) -> DataFrame:
    """Return the rows that are duplicates on ``columns``, with each group's minimum id as ``first``."""
    non_null_df = df.dropna(subset=columns)
    group_stats = non_null_df.groupBy(*columns).agg(
        F.min(spec.key[0]).alias("first"), count("*").alias("sharers")
    )
    return lookup_join(
        non_null_df, group_stats.where("sharers > 1"), columns, "inner", keys_from
    )

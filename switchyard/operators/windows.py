"""Skew-aware window functions: running sums, maxima and nearest values within ordered groups.

A regular window sorts each group in a single task. Here a skewed group is split into slices that
are windowed independently; one summary row per slice then carries the aggregate across slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from switchyard.operators.skew import (
    hot_keys,
    target_slice_rows,
    target_partition_count,
)
from switchyard.operators.slices import SLICE_COLUMN, WHOLE, SliceBoundaries
from switchyard.sources.scratch import materialize_with_metrics

# A task streams shuffle output to at most this many partitions. Above that, it buffers rows in memory.
_STREAMED_PARTITIONS = 200


class RunningAggregate(Protocol):
    """An aggregate of the SQL expression ``value`` that can be merged from partial results."""

    value: str

    def over_frame(self, value: Column) -> Column:
        """Aggregate over an ordered window frame."""

    def over_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        """Aggregate over the unordered rows of a slice."""

    def combine(self, carry: Column, local: Column) -> Column:
        """Merge the result carried over from other slices with the result within the row's slice."""


@dataclass(frozen=True)
class RunningSum:
    """Running sum, or 0 if there are no non-null values."""

    value: str

    def over_frame(self, value: Column) -> Column:
        return F.sum(value)

    def over_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        return F.sum(value)

    def combine(self, carry: Column, local: Column) -> Column:
        return zeroifnull(carry) + zeroifnull(local)


@dataclass(frozen=True)
class RunningMax:
    """Running maximum."""

    value: str

    def over_frame(self, value: Column) -> Column:
        return F.max(value)

    def over_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        return F.max(value)

    def combine(self, carry: Column, local: Column) -> Column:
        return greatest(carry, local)


@dataclass(frozen=True)
class NearestNonNull:
    """The non-null value nearest to the current row."""

    value: str

    def over_frame(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def over_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        return (min_by if backwards else max_by)(
            value, when(value.isNotNull(), sort_key)
        )

    def combine(self, carry: Column, local: Column) -> Column:
        return coalesce(local, carry)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order`` (ascending, nulls first).

    Create an instance with ``ordered_groups``, chain its methods, then read ``rows``. ``tasks`` is
    the partition count for the first window, unless the rows are already partitioned.
    """

    rows_with_slices: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False
    tasks: int | None = None

    @property
    def rows(self) -> DataFrame:
        return self.rows_with_slices.drop(SLICE_COLUMN)

    def before(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the preceding rows in each row's group."""
        return self._add(aggregates, backwards=False)

    def after(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the following rows in each row's group."""
        return self._add(aggregates, backwards=True)

    def where(self, condition: str) -> OrderedGroups:
        return replace(self, rows_with_slices=self.rows_with_slices.where(condition))

    def _add(
        self, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> OrderedGroups:
        def build_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(
                *map(desc if backwards else asc, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        df = self.rows_with_slices
        values = {name: expr(agg.value) for name, agg in aggregates.items()}
        slice_keys = [*self.keys, SLICE_COLUMN] if self.sliced else self.keys
        slice_window = build_window(slice_keys, self.order)
        partitioned_df = (
            df.repartition(self.tasks, *slice_keys) if self.tasks and slice_keys else df
        )
        result_df = partitioned_df.withColumns(
            {
                name: aggregates[name].over_frame(values[name]).over(slice_window)
                for name in aggregates
            }
        )
        if self.sliced:
            sort_key = struct(*self.order)
            cross_slice_window = build_window(self.keys, [SLICE_COLUMN])
            slice_aggs = [
                agg.over_slice(values[name], sort_key, backwards).alias(name)
                for name, agg in aggregates.items()
            ]
            carry_cols = [
                agg.over_frame(col(name)).over(cross_slice_window).alias(f"_far_{name}")
                for name, agg in aggregates.items()
            ]
            # At most two rows per slice boundary, so the broadcast is bounded regardless of input size.
            grouped_slices = df.where(f"{SLICE_COLUMN} % 3 != {WHOLE}").groupBy(
                *self.keys, SLICE_COLUMN
            )
            carry_df = grouped_slices.agg(*slice_aggs).select(SLICE_COLUMN, *carry_cols)
            result_df = result_df.join(broadcast(carry_df), SLICE_COLUMN, "left")
        else:
            result_df = result_df.withColumns(
                {f"_far_{name}": lit(None) for name in aggregates}
            )
        combined_cols = [
            agg.combine(col(f"_far_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ]
        return replace(
            self,
            rows_with_slices=result_df.select(*df.columns, *combined_cols),
            tasks=None,
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keys_from: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates. ``order`` should be unique within each group.

    ``keys_from`` is a DataFrame with roughly the same keys that is cheaper to scan. If it has no
    hot keys, materialization and slicing are skipped and a regular window is used. Materialized
    data is partitioned by row count rather than by compressed size.
    """
    if keys_from and not hot_keys(keys_from, keys):
        return OrderedGroups(df, keys, order)
    materialized_df, metrics = materialize_with_metrics(df, total=count("*"))
    rows_per_slice = target_slice_rows(df.sparkSession, metrics["total"])
    boundaries = SliceBoundaries(keys, order).sampled_from(
        materialized_df, rows_per_slice
    )
    boundaries = boundaries.within_hot_groups()
    max_partitions = max(
        _STREAMED_PARTITIONS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_partitions = min(
        target_partition_count(df.sparkSession, metrics["total"]), max_partitions
    )
    if not boundaries.points:
        return OrderedGroups(materialized_df, keys, order, tasks=num_partitions)
    return OrderedGroups(
        boundaries.assign(materialized_df),
        keys,
        order,
        sliced=True,
        tasks=num_partitions,
    )

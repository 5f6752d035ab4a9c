"""Global sorting, ranking and row numbering without moving a table into a single partition.

Rows are range-partitioned into slices, ranked within each slice, and offset by the row count of the
preceding slices. Nulls sort as the largest value: last when ascending and first when descending.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    count,
    desc,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    zeroifnull,
)

from switchyard.operators.skew import target_slice_rows
from switchyard.operators.slices import SLICE_COLUMN, SliceBoundaries
from switchyard.sources.scratch import materialize_with_metrics

_DIRECTIONS = {"asc": False, "ascending": False, "desc": True, "descending": True}


def is_descending(direction: str) -> bool:
    if direction.lower() not in _DIRECTIONS:
        raise ValueError(
            f"the direction must be ascending or descending, not {direction!r}"
        )
    return _DIRECTIONS[direction.lower()]


def rank_rows(
    df: DataFrame, by: Sequence[str], name: str, descending: bool = False
) -> DataFrame:
    """Sort the rows and add the rank column ``name``: 1 plus the number of strictly preceding rows."""
    # The row id lets a long run of ties be split across slices. It is materialized before it is used.
    with_id_df = df.withColumn("_row", monotonically_increasing_id())
    return _assign_positions(
        with_id_df, by, ["_row"], name, descending, share_ties=True
    ).drop("_row")


def rank_by_count(
    df: DataFrame, count_col: str, name: str, descending: bool = False
) -> DataFrame:
    """Rank by a count column like ``rank_rows``, using its histogram. Nothing is materialized or collected.

    Counts that sum to n have at most about sqrt(2n) distinct values, which bounds the size of the
    window and the broadcast: 1.5 million rows for a table of a trillion rows.
    """
    sort_order = desc(count_col) if descending else asc(count_col)
    window = Window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, -1)
    histogram_df = df.groupBy(count_col).agg(count("*").alias("_rows"))
    ranks_df = histogram_df.select(
        count_col, (zeroifnull(F.sum("_rows").over(window)) + 1).alias(name)
    )
    # Sort on all columns so that rows with the same count can be spread across tasks.
    return (
        df.join(broadcast(ranks_df), count_col, "left")
        .select(*df.columns, name)
        .orderBy(name, *df.columns)
    )


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    name: str,
    descending: bool = False,
    ties_by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Sort the rows and add consecutive row numbers as ``name``, starting at ``after`` + 1.

    The ``ties_by`` tiebreakers always sort ascending. If ``by`` and ``ties_by`` together uniquely
    identify a row, the numbering is independent of input order and partitioning.
    """
    return _assign_positions(
        df, by, ties_by, name, descending, share_ties=False, after=after
    )


def _assign_positions(
    df: DataFrame,
    by: Sequence[str],
    ties_by: Sequence[str],
    name: str,
    descending: bool,
    share_ties: bool,
    after: int = 0,
) -> DataFrame:
    materialized_df, metrics = materialize_with_metrics(df, total=count("*"))
    total_rows = metrics["total"]
    keyed_df = materialized_df.selectExpr(
        "*", *[f"{column} IS NULL AS _no_{column}" for column in by]
    )
    sort_key = [part for column in by for part in (f"_no_{column}", column)]
    rows_per_slice = min(
        target_slice_rows(df.sparkSession, total_rows),
        max(1, math.ceil(total_rows / 2)),
    )
    boundaries = SliceBoundaries(sort_key, ties_by, descending).sampled_from(
        keyed_df, rows_per_slice
    )
    sliced_df = boundaries.assign(keyed_df)

    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    offsets, running_total, offset = [], after, after
    for slice_number in range(boundaries.slice_count):
        if not share_ties or boundaries.starts_group(slice_number):
            offset = running_total
        offsets.append(offset)
        running_total += slice_sizes.get(slice_number, 0)

    sort_order = [desc(column) if descending else asc(column) for column in sort_key]
    if not share_ties:
        sort_order.extend(asc(column) for column in ties_by)
    position_in_slice = (rank() if share_ties else row_number()).over(
        Window.partitionBy("_part", SLICE_COLUMN).orderBy(*sort_order)
    )
    slice_offset = get(from_json(lit(str(offsets)), "array<bigint>"), SLICE_COLUMN)
    # The rows between two boundaries form one partition. This single shuffle serves both the window
    # and the final sort, and unlike a range shuffle it needs no extra sampling pass.
    return (
        sliced_df.withColumn("_part", expr(f"int({SLICE_COLUMN} div 3)"))
        .repartitionById(len(boundaries.points) + 1, "_part")
        .withColumn(name, slice_offset + position_in_slice)
        .sortWithinPartitions("_part", SLICE_COLUMN, *sort_order)
        .select(*[column for column in df.columns if column != name], name)
    )

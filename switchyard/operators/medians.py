"""Compute exact per-group medians without buffering a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from switchyard.operators.windows import RunningSum, ordered_groups


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the ``count``, ``min``, ``median`` and ``max`` of each group's non-null values.

    Spark's built-in ``median`` keeps all distinct values of a group in one buffer. This builds a
    histogram instead and selects the middle values: those with at most half of the rows on either
    side. For an even count, the median is the mean of the two middle values.
    """
    histogram_df = (
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_df = (
        ordered_groups(histogram_df, keys, [value_col], keys_from)
        .before(below=RunningSum("count"))
        .after(above=RunningSum("count"))
        .rows
    )
    middle_value = expr(f"IF(abs(below - above) <= count, {value_col}, NULL)")
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("min"),
        ((F.min(middle_value) + F.max(middle_value)) / 2).alias("median"),
        F.max(value_col).alias("max"),
    )

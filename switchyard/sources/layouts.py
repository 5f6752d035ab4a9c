"""Single-column partition layouts for Parquet tables, using partition pruning in place of an index."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from switchyard.functions.times import day_label, month_label

_PERIOD_FORMATTERS = {"day": day_label, "month": month_label}
_NULL_PARTITION_VALUE = "none"


@dataclass(frozen=True)
class Layout:
    """A layout with one partition per ``day``, ``month``, ``value`` or hash ``bucket`` of ``column``.

    Rows are sorted by the column within each file, so Parquet statistics allow further data skipping.
    Partition directories are used instead of ``bucketBy`` because Spark reads a catalog bucket in a
    single task, whereas a directory with a hot key can be written and read by multiple tasks.
    """

    column: str
    grain: str
    buckets: int = 1

    def __post_init__(self) -> None:
        if (
            self.grain not in (*_PERIOD_FORMATTERS, "value", "bucket")
            or self.buckets < 1
        ):
            raise ValueError(
                f"cannot lay a table out by {self.grain!r} in {self.buckets} buckets"
            )

    @classmethod
    def in_buckets(
        cls, column: str, num_buckets: int | None, *dfs: DataFrame
    ) -> Layout:
        """Create a hash-bucketed layout.

        By default, bucket count and bucket size both scale with the square root of the total row count.
        """
        return cls(
            column,
            "bucket",
            num_buckets or 4 + math.isqrt(sum(df.count() for df in dfs)) // 32,
        )

    @property
    def folder_column(self) -> str:
        return f"by_{self.grain}"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows for writing.

        Rebalancing coalesces small partitions and splits large ones.
        """
        rebalanced_df = df.withColumn(self.folder_column, self._folder()).hint(
            "rebalance", self.folder_column
        )
        return rebalanced_df.sortWithinPartitions(self.folder_column, self.column)

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            partition for (partition,) in df.select(self._folder()).distinct().collect()
        }

    def _folder(self) -> Column:
        value = col(self.column)
        if self.grain == "bucket":
            return pmod(xxhash64(value), lit(self.buckets)).cast("string")
        partition_value = (
            _PERIOD_FORMATTERS[self.grain](value)
            if self.grain in _PERIOD_FORMATTERS
            else value.cast("string")
        )
        return coalesce(partition_value, lit(_NULL_PARTITION_VALUE))

"""Range-partition rows into slices of roughly equal size, regardless of group skew.

Rows are logically sorted by group and then by their order within the group. Boundaries are sampled
from the data and embedded in the plan as literals, so a row's slice depends only on that row and is
deterministic across passes and retries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)

from switchyard.operators.skew import sample_fraction

SLICE_COLUMN = "_slice"

# The rows between two boundaries form up to three slices, identified by slice number modulo 3: the
# rest of the previous boundary's group, whole groups, and the start of the next boundary's group.
CONTINUED, WHOLE, BEGUN = range(3)

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Boundary points in sort order, each holding a row's ``group`` and ``order`` columns as JSON."""

    group: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    points: Sequence[tuple[str, str]] = ()

    def sampled_from(self, df: DataFrame, rows_per_slice: int) -> SliceBoundaries:
        """Place a boundary about every ``rows_per_slice`` rows, sampling a few dozen rows per slice."""
        fraction = sample_fraction(rows_per_slice)
        stride = round(rows_per_slice * fraction)
        sample = (
            self._with_sort_key(df)
            .select("_group", "_order")
            .sample(fraction, seed=0)
            .repartition(1)
            .sortWithinPartitions(
                desc("_group") if self.descending else "_group", "_order"
            )
            .select(to_json("_group", _JSON_OPTIONS), to_json("_order", _JSON_OPTIONS))
            .collect()
        )
        return replace(
            self, points=[tuple(point) for point in sample[stride // 2 :: stride]]
        )

    def within_hot_groups(self) -> SliceBoundaries:
        """Keep only the boundaries in groups large enough to contain more than one."""
        boundary_counts = Counter(group for group, _ in self.points)
        return replace(
            self,
            points=[point for point in self.points if boundary_counts[point[0]] > 1],
        )

    def starts_group(self, slice_number: int) -> bool:
        """Return whether the slice's first row, if any, is the first row of its group."""
        range_index, slice_type = divmod(slice_number, 3)
        between_boundaries = 0 < range_index < len(self.points)
        inside_group = (
            between_boundaries
            and self.points[range_index - 1][0] == self.points[range_index][0]
        )
        return slice_type != CONTINUED and not inside_group

    @property
    def slice_count(self) -> int:
        return 3 * (len(self.points) + 1)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number using binary search. Slice numbers increase in sort order."""
        keyed_df = self._with_sort_key(df)
        points_json = ",".join(
            f'{{"_group":{group},"_order":{order}}}' for group, order in self.points
        )
        point_schema = keyed_df.select("_group", "_order").schema.simpleString()
        boundaries = from_json(
            lit(f"[{points_json}]"), f"array<{point_schema}>", _JSON_OPTIONS
        )
        search_df = keyed_df.withColumns({"_cuts": boundaries, "_passed": lit(0)})
        past_boundary_sql = (
            "IF(_cut._group = _group, _cut._order <= _order,"
            f" _cut._group {'>' if self.descending else '<'} _group)"
        )
        for step in (
            1 << bit for bit in reversed(range(len(self.points).bit_length()))
        ):
            search_df = search_df.withColumn(
                "_cut", expr(f"get(_cuts, _passed + {step - 1})")
            )
            search_df = search_df.withColumn(
                "_passed", expr(f"_passed + IF({past_boundary_sql}, {step}, 0)")
            )
        slice_type_sql = (
            f"CASE WHEN _group = get(_cuts, _passed - 1)._group THEN {CONTINUED}"
            f" WHEN _group = get(_cuts, _passed)._group THEN {BEGUN} ELSE {WHOLE} END"
        )
        # The explode blocks predicate pushdown on the slice column. A pushed-down filter would
        # inline each search step into the next, growing the expression exponentially.
        sliced_df = search_df.selectExpr(
            *df.columns, f"3 * _passed + {slice_type_sql} AS {SLICE_COLUMN}"
        )
        return sliced_df.withColumn(SLICE_COLUMN, explode(array(SLICE_COLUMN)))

    def _with_sort_key(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"_group": struct(*self.group), "_order": struct(*self.order)}
        )

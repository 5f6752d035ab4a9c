"""Head counts per station, position and crew, updated incrementally from the change feed or recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from switchyard.functions.times import month_start
from switchyard.operators.frames import union_all
from switchyard.operators.head_counts import (
    adjust_head_counts,
    count_employees,
    recount_station_staff,
    to_station_movements,
    with_staff_count,
)
from switchyard.operators.staff_feed import compute_membership_deltas
from switchyard.operators.windows import RunningSum, ordered_groups
from switchyard.sources.dataset import Dataset, Source, open_dataset, publish_table
from switchyard.sources.scratch import materialize

_HEAD_COUNT_KEYS = ["station_id", "position_id"]


def staff_count_delta(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply change feed deltas to each station's stored head count, without a full recount."""
    dataset = open_dataset(spark, source)
    adjusted = materialize(
        adjust_head_counts(dataset["stations"], _get_feed_moves(dataset))
    )
    dataset.replace(stations=with_staff_count(adjusted, "new_count")).publish(output)
    return adjusted.selectExpr(
        "station_id", "added", "removed", "new_count AS staff_count"
    )


def staff_count_rebuild(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Recompute and publish each station's head count, and return the drift of the stored counts."""
    dataset = open_dataset(spark, source)
    recounted = materialize(
        recount_station_staff(dataset["stations"], dataset["staff"])
    )
    dataset.replace(stations=with_staff_count(recounted, "actual_count")).publish(
        output
    )
    return recounted.selectExpr(
        "station_id",
        "staff_count AS stored_count",
        "actual_count",
        "staff_count - actual_count AS drift",
        "NOT staff_count <=> actual_count AS needs_repair",
    )


def staff_count_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return hires, dismissals, transfers and closing head count per station for each month in the feed."""
    dataset = open_dataset(spark, source)
    month = month_start(col("changed_at"))
    movement_conditions = {
        "hired": "op = 'INSERT'",
        "dismissed": "op = 'DELETE'",
        "moved_in": "op = 'UPDATE' AND step > 0",
        "moved_out": "op = 'UPDATE' AND step < 0",
    }
    movement_counts = (
        _get_feed_moves(dataset)
        .groupBy("station_id", month.alias("month_start"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in movement_conditions.items()
            )
        )
    )
    # This array and each station's window partition below are bounded by the number of months.
    months = dataset["staff_changes"].agg(collect_set(month)).scalar()
    station_months = (
        dataset["stations"]
        .withColumn("months", months)
        .selectExpr("station_id", "staff_count", "explode(months) AS month_start")
    )
    net_change = F.sum(expr("hired + moved_in - dismissed - moved_out"))
    cumulative_window = Window.partitionBy("station_id").orderBy("month_start")
    return (
        station_months.join(movement_counts, ["station_id", "month_start"], "left")
        .fillna(0, list(movement_conditions))
        .withColumn(
            "closing_count", col("staff_count") + net_change.over(cumulative_window)
        )
        .drop("staff_count")
    )


def report_staff_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored staff counts per station and position from the change feed.

    ``counts`` is the output of a previous run, to which this batch of changes is applied.
    If omitted, initial counts are computed from the staff table and published first.
    """
    dataset = open_dataset(spark, source)
    if counts:
        baseline = open_dataset(spark, counts)
    else:
        initial_counts = count_employees(
            dataset["staff"], _HEAD_COUNT_KEYS, "count_after"
        )
        baseline = (
            Dataset(spark).replace(position_counts=initial_counts).publish(output)
        )
        output = baseline.folder
    previous_counts = baseline["position_counts"].selectExpr(
        *_HEAD_COUNT_KEYS, "count_after AS stored"
    )
    refreshed_counts = (
        union_all(
            [
                previous_counts,
                compute_membership_deltas(dataset["staff_changes"], _HEAD_COUNT_KEYS),
            ]
        )
        .groupBy(*_HEAD_COUNT_KEYS)
        .agg(
            expr("coalesce(sum(stored), 0) AS count_before"),
            expr("sum(coalesce(stored, step)) AS count_after"),
        )
        .where("count_before != 0 OR count_after != 0")
    )
    return publish_table("position_counts", refreshed_counts, output)


def route_crew_strength(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route's crew size as of its departure time.

    Departures and crew size deltas are unioned into one timeline per crew. A running sum over that
    timeline avoids joining each route to its crew's changes.
    """
    dataset = open_dataset(spark, source)
    routes = dataset["routes"].select("route_id", "crew_id", "departure_time").dropna()
    deltas = compute_membership_deltas(dataset["staff_changes"], ["crew_id"])
    # Nulls sort first, so the initial size comes first and changes precede departures on timestamp ties.
    timeline = union_all(
        [
            count_employees(dataset["staff"], ["crew_id"], "step"),
            deltas.groupBy("crew_id", col("changed_at").alias("moment")).agg(
                F.sum("step").alias("step")
            ),
            routes.distinct().withColumnRenamed("departure_time", "moment"),
        ]
    )
    with_crew_size = ordered_groups(
        timeline, ["crew_id"], ["moment", "route_id"]
    ).before(crew_size=RunningSum("step"))
    return with_crew_size.rows.where("route_id IS NOT NULL").selectExpr(
        "route_id", "crew_id", "moment AS departure_time", "crew_size"
    )


def _get_feed_moves(dataset: Dataset) -> DataFrame:
    changes = dataset["staff_changes"].select(
        "change_id", "changed_at", "op", "old_station_id", "new_station_id"
    )
    return to_station_movements(changes.distinct())

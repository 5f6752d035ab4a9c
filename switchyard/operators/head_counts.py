"""Keep ``stations.staff_count`` in sync with the staff table.

A *change* has an ``op`` (``INSERT``, ``UPDATE`` or ``DELETE``), an ``old_station_id`` and a
``new_station_id``. Changes are aggregated per station before joining to the stations table, so hub
stations do not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from switchyard.schema import STATIONS
from switchyard.sources.dataset import Dataset


def to_station_movements(changes: DataFrame) -> DataFrame:
    """Return one row per staff arrival (``step`` 1) or departure (``step`` -1) at a ``station_id``.

    An insert is an arrival, a delete is a departure, and an update between two different stations is both.
    """
    is_transfer_sql = "op = 'UPDATE' AND old_station_id != new_station_id"
    arrival_sql = f"struct(IF(op = 'INSERT' OR {is_transfer_sql}, new_station_id, NULL) AS station_id, 1 AS step)"
    departure_sql = f"struct(IF(op = 'DELETE' OR {is_transfer_sql}, old_station_id, NULL) AS station_id, -1 AS step)"
    movements = changes.selectExpr(
        "*", f"inline(array({arrival_sql}, {departure_sql}))"
    )
    return movements.where("station_id IS NOT NULL")


def adjust_head_counts(stations: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the stations with ``added`` and ``removed`` staff counts and the resulting ``new_count``.

    The update is incremental, so any error in the stored count carries over and a null stays null.
    """
    movement_counts = movements.groupBy("station_id").agg(
        expr("count_if(step > 0) AS added"), expr("count_if(step < 0) AS removed")
    )
    joined = stations.join(movement_counts, "station_id", "left").fillna(
        0, ["added", "removed"]
    )
    return joined.selectExpr("*", "staff_count + added - removed AS new_count")


def with_staff_count(stations: DataFrame, count_column: str) -> DataFrame:
    """Return the stations table with ``staff_count`` set from ``count_column``, or null on overflow."""
    return stations.withColumn("staff_count", col(count_column).try_cast("int")).select(
        *STATIONS.names
    )


def apply_staff_movements(dataset: Dataset, movements: DataFrame) -> Dataset:
    """Return the dataset with the movements applied to its station staff counts."""
    adjusted = adjust_head_counts(dataset["stations"], movements)
    return dataset.replace(stations=with_staff_count(adjusted, "new_count"))


def count_employees(
    staff: DataFrame, group_by: Sequence[str], count_column: str
) -> DataFrame:
    """Count distinct tax numbers per non-null group, so an employee with duplicate records counts once."""
    return (
        staff.dropna(subset=[*group_by, "inn"])
        .groupBy(*group_by)
        .agg(count_distinct("inn").alias(count_column))
    )


def recount_station_staff(stations: DataFrame, staff: DataFrame) -> DataFrame:
    """Add each station's ``actual_count`` of employees, computed from the staff table."""
    actual_counts = count_employees(staff, ["station_id"], "actual_count")
    return stations.join(actual_counts, "station_id", "left").fillna(
        0, ["actual_count"]
    )

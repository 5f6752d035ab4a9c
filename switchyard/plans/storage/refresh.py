"""Full-refresh jobs that rewrite an entire dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.frames import create_literal_df, union_all
from switchyard.operators.head_counts import recount_station_staff, with_staff_count
from switchyard.operators.ids import last_ids, publish_with_counts, record_last_ids
from switchyard.operators.loading import validate_dataset
from switchyard.plans.reports.views import register_views
from switchyard.schema import SERIAL_TABLES
from switchyard.sources.dataset import Dataset, Source, open_dataset

_REJECTION_REASONS = ["copies", "invalid", "orphans", "conflicts"]


def reload_dataset(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the eight raw tables and publish them, replacing the previous dataset.

    Rejected rows are written to ``rejected_rows`` with a ``reason`` and a ``row_count``. Head counts
    are recomputed from the loaded staff, and the tables and views are registered for Spark SQL.
    Returns per-table counts of rows read, rejected (by reason) and loaded.
    """
    validation_results = validate_dataset(open_dataset(spark, source))
    loaded = Dataset(spark).replace(
        **{name: result.loaded for name, result in validation_results.items()}
    )
    recounted = with_staff_count(
        recount_station_staff(loaded["stations"], loaded["staff"]), "actual_count"
    )
    rejected = union_all(result.rejected for result in validation_results.values())
    published, row_counts = publish_with_counts(
        loaded.replace(stations=recounted, rejected_rows=rejected), output
    )
    register_views(published)

    rejected_by_reason = (
        published["rejected_rows"]
        .groupBy("table_name")
        .pivot("reason", _REJECTION_REASONS)
    )
    rows = (
        {"table_name": name, "row_count": count} for name, count in row_counts.items()
    )
    return (
        create_literal_df(spark, rows, "table_name string, row_count bigint")
        .join(rejected_by_reason.sum("row_count"), "table_name", "left")
        .fillna(0, _REJECTION_REASONS)
        .selectExpr(
            "table_name",
            f"row_count + {' + '.join(_REJECTION_REASONS)} AS rows_read",
            *_REJECTION_REASONS,
            "row_count AS loaded",
        )
    )


def copy_dataset(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rewrite every table into evenly sized files and return row counts per table.

    The copy shares no files with earlier versions or inputs, so those can then be removed.
    Publishing in place compacts the small files left by repeated appends.
    """
    dataset = open_dataset(spark, source)
    rebalanced = dataset.replace(
        **{name: dataset[name].hint("rebalance") for name in dataset.tables}
    )
    published = rebalanced.publish(output)
    return union_all(
        published[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in dataset.without_feeds().tables
    )


def id_high_water(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Record each serial key's high-water mark so new IDs continue after it; return ID stats per table."""
    dataset = open_dataset(spark, source)
    record_last_ids(dataset, last_ids(dataset, SERIAL_TABLES)).publish(output)
    return union_all(
        dataset[spec.name].selectExpr(
            f"'{spec.name}' AS table_name",
            f"coalesce(max({spec.key[0]}), 0) AS last_id",
            f"coalesce(max({spec.key[0]}), 0) + 1 AS next_id",
            f"count(DISTINCT {spec.key[0]}) AS ids_used",
        )
        for spec in SERIAL_TABLES
    )

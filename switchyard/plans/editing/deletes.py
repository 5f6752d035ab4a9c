"""Jobs that delete rows. Each publishes the full updated dataset without modifying its input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from switchyard.operators.edits.deletes import delete_each, truncate
from switchyard.operators.ids import get_table_stats
from switchyard.plans.editing.quarantine import publish_change
from switchyard.schema import ROUTES, with_dependents
from switchyard.sources.dataset import Source, open_dataset


def delete_by_key(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the submitted deletes to all tables and return each delete's ``outcome``.

    The outcome is ``bad_key``, ``not_found``, ``refused`` (``blockers`` counts the remaining
    references to the row) or ``deleted``. Route deletes cascade to stops, which never block them.
    """
    dataset = open_dataset(spark, source)
    result = delete_each(dataset, dataset["form_edits"])
    publish_change(result, output)
    return result.outcomes


def delete_routes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the submitted route deletes, cascading to their stops, and return the remaining stops."""
    dataset = open_dataset(spark, source)
    result = delete_each(dataset, dataset["form_edits"], [ROUTES])
    return publish_change(result, output)["route_data"]


def truncate_cascade(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = ("crews",),
) -> DataFrame:
    """Truncate ``tables`` and their dependents; return each table's row counts and ``next_id``."""
    dataset = open_dataset(spark, source)
    published = truncate(dataset, tables).publish(output)
    counts_before_df = get_table_stats(dataset).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    return counts_before_df.join(get_table_stats(published), "table_name").select(
        "table_name",
        col("table_name").isin(*with_dependents(tables)).alias("emptied"),
        "rows_before",
        col("row_count").alias("rows_after"),
        (col("last_id") + 1).alias("next_id"),
    )

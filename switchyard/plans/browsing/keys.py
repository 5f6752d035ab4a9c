"""Look up rows by an arbitrarily large set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from switchyard.operators.edits.typed import parse_edits
from switchyard.operators.frames import union_all
from switchyard.operators.skew import lookup_join, bloom_prefilter
from switchyard.schema import ALL_TABLES, get_column_types, get_table_spec
from switchyard.sources.dataset import Source, open_dataset
from switchyard.sources.scratch import materialize


def fetch_rows(
    spark: SparkSession, source: Source, table: str, keys: str | DataFrame
) -> DataFrame:
    """Return the distinct rows of a table that match ``keys``, a DataFrame or a Parquet path.

    ``requests`` counts how often each key was requested. An unmatched key yields one row with ``found``
    set to false and null non-key columns. Keys with a null or uncastable component are ignored.
    """
    spec = get_table_spec(table)
    keys = spark.read.parquet(keys) if isinstance(keys, str) else keys
    if missing_cols := [name for name in spec.key if name not in keys.columns]:
        raise ValueError(f"the keys of {table} need the columns {missing_cols}")
    typed_keys_df = keys.select(
        *(col(name).try_cast(spec.column(name).type) for name in spec.key)
    )
    key_counts_df = (
        typed_keys_df.dropna().groupBy(*spec.key).agg(count("*").alias("requests"))
    )
    table_df = open_dataset(spark, source)[table]
    # Spark may drop a planned broadcast once it knows the key count and shuffle the table instead.
    candidates_df = bloom_prefilter(table_df, typed_keys_df, always=True)
    matched_df = lookup_join(
        candidates_df, key_counts_df, spec.key, "inner", keys_from=table_df
    ).distinct()
    unmatched_df = key_counts_df.join(
        matched_df.select(*spec.key).distinct(), spec.key, "anti"
    )
    result_df = union_all(
        [
            matched_df.withColumn("found", lit(True)),
            unmatched_df.withColumn("found", lit(False)),
        ]
    )
    return result_df.select("found", "requests", *spec.names)


def rows_with_pending_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``fetch_rows`` on every table for the keys targeted by submitted updates and deletes."""
    dataset = open_dataset(spark, source)
    key_columns = dict.fromkeys(name for spec in ALL_TABLES for name in spec.key)
    edits_df = parse_edits(dataset["form_edits"], ALL_TABLES, ["update", "delete"])
    keys_df = materialize(edits_df.select("table_name", *key_columns))

    def fetch_table_rows(table_name: str) -> DataFrame:
        fetched_df = fetch_rows(
            spark, dataset, table_name, keys_df.where(col("table_name") == table_name)
        )
        return fetched_df.withColumn("table_name", lit(table_name))

    result_df = union_all(fetch_table_rows(spec.name) for spec in ALL_TABLES)
    return result_df.select(
        "table_name", "found", "requests", *get_column_types(ALL_TABLES)
    )

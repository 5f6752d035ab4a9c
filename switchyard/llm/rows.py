"""Helpers for reading corpus tables and isolating input columns from an operator's internal columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from switchyard.operators.skew import rows_with_keys, rows_without_keys
from switchyard.sources.scratch import materialize

_JSON_TIMESTAMP_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def read_documents(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Read a corpus's documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_path}/documents.parquet")


def read_pages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Read a corpus's pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{corpus_path}/pages.parquet")


def pack_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack each row into a single ``row`` struct to avoid name collisions with internal columns."""
    return df.select(struct("*").alias("row"), *alias_columns(columns))


def unpack_rows(packed_df: DataFrame, /, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing the given ``columns``."""
    names_by_alias = {
        f"row_{index}": name
        for index, name in enumerate(packed_df.schema["row"].dataType.names)
    }
    # Catalyst's nested-column pruning can drop fields of a wide struct if they are selected individually.
    flattened_df = packed_df.select("*", inline(array("row")).alias(*names_by_alias))
    new_columns = {name.lower(): column.alias(name) for name, column in columns.items()}
    fields = [
        new_columns.pop(name.lower(), col(alias).alias(name))
        for alias, name in names_by_alias.items()
    ]
    return flattened_df.select(*fields, *new_columns.values())


def packed_field(name: str) -> Column:
    """Return an input column from the packed ``row`` struct."""
    return col("row")[name]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that a smaller side that grows with the corpus is never broadcast.

    A run on a sample then has the same plan, and the same disk usage per input byte, as the full job.
    """
    return df.hint("shuffle_hash")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a compact document join key that handles null ids and ids shared by different texts."""
    # A nullable hash keeps its type through Parquet. A cast in a join would cost another shuffle.
    text_hash = when(col(text_column) != "", xxhash64(text_column))
    return struct(col(id_column).alias("id"), text_hash.alias("text"))


def with_row_hash(df: DataFrame, id_column: str) -> DataFrame:
    """Pack the rows and add ``identity``, a hash that seeds independent random draws for each row.

    The hash is computed from the id. Only rows with duplicate ids are shuffled, to count and number
    the copies of each row; their hash is computed from the full row and the copy number.
    """
    packed_df = pack_rows(df, identity=xxhash64(id_column))
    duplicate_ids = materialize(
        packed_df.groupBy("identity").count().where("count > 1").select("identity")
    )
    if duplicate_ids.isEmpty():
        return packed_df
    # Serialize to JSON because map columns cannot be hashed or compared.
    row_json = to_json("row", {"timeZone": "UTC", **_JSON_TIMESTAMP_OPTIONS})
    copy_counts = (
        rows_with_keys(packed_df, duplicate_ids)
        .groupBy(sha2(row_json, 256).alias("content"))
        .agg(first("row").alias("row"), count("*").alias("copies"))
    )
    numbered_df = replicate_rows(copy_counts, "content", "copies", "copy")
    return rows_without_keys(packed_df, duplicate_ids).union(
        numbered_df.select("row", xxhash64("content", "copy"))
    )


def replicate_rows(
    df: DataFrame, key_column: str, count_column: str, index_column: str
) -> DataFrame:
    """Replicate each row ``count_column`` times (at least 1), numbering copies from 0 in ``index_column``.

    The copies of a key are generated in chunks of 1024 spread across tasks, so this scales to billions.
    """
    chunk_size = 1024
    chunks_df = df.withColumn(
        index_column, expr(f"explode(sequence(0L, {count_column} - 1, {chunk_size}))")
    )
    last_index = f"least({index_column} + {chunk_size}, {count_column}) - 1"
    return chunks_df.repartition(key_column, index_column).withColumn(
        index_column, expr(f"explode(sequence({index_column}, {last_index}))")
    )

"""Read, search and sort a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from switchyard.functions.text import (
    matches_search,
    russian_sort_key,
    normalize_for_search,
    format_as_text,
)
from switchyard.operators.edits.typed import parse_edits
from switchyard.operators.frames import union_all
from switchyard.operators.ids import get_table_stats
from switchyard.operators.ordering import is_descending, number_rows, rank_rows
from switchyard.operators.skew import rows_with_keys
from switchyard.schema import ALL_TABLES, STOPS, TEXT, ColumnSpec, get_table_spec
from switchyard.sources.dataset import Source, open_dataset


def scan_table(
    spark: SparkSession, source: Source, table: str = "route_data"
) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return open_dataset(spark, source)[table]


def table_as_text(
    spark: SparkSession, source: Source, table: str = "routes"
) -> DataFrame:
    """Return a table with every value formatted as the text that searches match against."""
    df = open_dataset(spark, source)[table]
    return df.select(*(format_as_text(col(name)).alias(name) for name in df.columns))


def browse_table(
    spark: SparkSession,
    source: Source,
    table: str,
    search_column: str | None = None,
    search_text: str = "",
    sort_column: str | None = None,
    direction: str = "ascending",
    dictionary_order: bool = False,
) -> DataFrame:
    """Filter a table on one column and sort the matches by another, adding ``sort_rank``.

    Both default to the table's first column. The search is case-insensitive and supports ``%`` and
    ``_`` wildcards; empty text matches every row. Nulls sort as the largest value. Text sorts by code
    point unless ``dictionary_order`` is set, where case and the diaeresis of ё only break ties.
    """
    spec = get_table_spec(table)
    search_col_name = spec.column(search_column or spec.names[0]).name
    sort_col_spec = spec.column(sort_column or spec.names[0])
    descending = is_descending(direction)
    df = open_dataset(spark, source)[table]
    if search_text:
        df = df.where(
            matches_search(normalize_for_search(col(search_col_name)), search_text)
        )
    return rank_rows(
        *_prepare_sort_keys(df, sort_col_spec, dictionary_order),
        "sort_rank",
        descending,
    ).drop("sort_key")


def browse_dictionary_order(
    spark: SparkSession,
    source: Source,
    table: str | None = None,
    column: str | None = None,
    direction: str = "descending",
) -> DataFrame:
    """Return every text column's values in dictionary order, with ``row_key`` and ``sort_rank``.

    ``table`` and ``column`` restrict the selection. Columns share one sort but are ranked separately.
    """
    descending = is_descending(direction)
    specs = [get_table_spec(table)] if table else ALL_TABLES
    text_cols = [
        (spec, col_spec.name)
        for spec in specs
        for col_spec in spec.columns
        if col_spec.type == TEXT
    ]
    selected_cols = [(spec, name) for spec, name in text_cols if column in (None, name)]
    if not selected_cols:
        raise ValueError(
            f"{table or 'the dataset'} has no text column {column or 'at all'}"
        )
    dataset = open_dataset(spark, source)
    row_counts = get_table_stats(dataset, list(dict(selected_cols))).select(
        "table_name", "row_count"
    )
    row_counts = dict(row_counts.collect())
    column_dfs = []
    offset = 0
    for spec, name in selected_cols:
        column_dfs.append(
            dataset[spec.name].selectExpr(
                f"'{spec.name}' AS table_name",
                f"'{name}' AS column_name",
                f"string({spec.names[0]}) AS row_key",
                f"{name} AS value",
                f"{-offset if descending else offset}L AS section",
            )
        )
        offset += row_counts[spec.name]
    values_df = union_all(column_dfs).withColumn(
        "sort_key", russian_sort_key(col("value"))
    )
    ranked_df = rank_rows(
        values_df, ["section", "sort_key", "value"], "sort_rank", descending
    )
    return ranked_df.selectExpr(
        *values_df.columns[:4], "sort_rank - abs(section) AS sort_rank"
    )


def browse_staff_by_crew(
    spark: SparkSession, source: Source, name: str = "ОВ_А"
) -> DataFrame:
    """Return employees whose name matches a pattern, sorted by crew descending with nulls first."""
    return browse_table(
        spark, source, "staff", "full_name", name, "crew_id", "descending"
    )


def sort_by_column(
    spark: SparkSession,
    source: Source,
    table: str = "routes",
    column: str = "departure_time",
    direction: str = "ascending",
    dictionary_order: bool = False,
) -> DataFrame:
    """Sort a table's distinct rows by one column and add a 1-based ``row_position``.

    Ties are broken by ascending key; otherwise the ordering matches ``browse_table``.
    """
    spec = get_table_spec(table)
    tiebreak_cols = spec.key if spec.serial else spec.names
    df, sort_cols = _prepare_sort_keys(
        open_dataset(spark, source)[table].distinct(),
        spec.column(column),
        dictionary_order,
    )
    return number_rows(
        df, sort_cols, "row_position", is_descending(direction), tiebreak_cols
    ).drop("sort_key")


def sort_russian_names(spark: SparkSession, source: Source) -> DataFrame:
    """Sort staff by name in Russian dictionary order and add ``sort_rank``."""
    names_df = open_dataset(spark, source)["staff"].select(
        "inn", "full_name", russian_sort_key(col("full_name")).alias("sort_key")
    )
    return rank_rows(names_df, ["sort_key", "full_name"], "sort_rank").drop("sort_key")


def stops_with_pending_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stops whose key is targeted by a submitted update or delete."""
    dataset = open_dataset(spark, source)
    edit_keys_df = parse_edits(
        dataset["form_edits"], [STOPS], ["update", "delete"]
    ).select(*STOPS.key)
    return rows_with_keys(dataset["route_data"], edit_keys_df)


def _prepare_sort_keys(
    df: DataFrame, col_spec: ColumnSpec, dictionary_order: bool
) -> tuple[DataFrame, list[str]]:
    if dictionary_order and col_spec.type == TEXT:
        return df.withColumn("sort_key", russian_sort_key(col(col_spec.name))), [
            "sort_key",
            col_spec.name,
        ]
    return df, [col_spec.name]

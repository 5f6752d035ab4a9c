"""Evaluate searches in batches, scanning each searched table once per batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, stack, when

from switchyard.functions.text import (
    matches_search,
    normalize_for_search,
    format_as_text,
)
from switchyard.operators.frames import create_literal_df, union_all
from switchyard.operators.skew import lookup_join
from switchyard.schema import TABLES
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize

_SEARCH_COLUMNS = ["table_name", "column_name", "search_text"]
_SEARCH_SCHEMA = "table_name string, column_name string, search_text string, search int"
_SEARCHES_PER_PASS = 256


def filter_text_search(spark: SparkSession, source: Source) -> DataFrame:
    """Count the matching rows and distinct values for each request in ``search_requests``.

    Both counts are null if the requested column is not in one of the eight tables. Patterns are embedded
    in the query plan so each is compiled once, and are batched to support any number of requests.
    """
    dataset = open_dataset(spark, source)
    requests_df = dataset["search_requests"]
    batch_results = [
        materialize(_answers(dataset, batch))
        for batch in iter_search_batches(requests_df)
    ]
    result_df = lookup_join(
        requests_df,
        union_all(batch_results or [_answers(dataset, [])]),
        _SEARCH_COLUMNS,
    )
    return result_df.select("request_id", "matching_rows", "matching_values")


def iter_search_batches(requests_df: DataFrame) -> Iterator[list[Row]]:
    """Yield distinct searches on existing columns in batches of up to ``_SEARCHES_PER_PASS``."""
    searches = (
        search
        for search in requests_df.select(*_SEARCH_COLUMNS)
        .dropna()
        .distinct()
        .toLocalIterator()
        if search.table_name in TABLES
        and search.column_name in TABLES[search.table_name].names
    )
    while batch := sorted(islice(searches, _SEARCHES_PER_PASS)):
        yield batch


def _answers(dataset: Dataset, batch: Sequence[Row]) -> DataFrame:
    """Count matches per search, filtering during the scan so that only matching values are shuffled."""
    indexed_searches = [
        {**search.asDict(), "search": index} for index, search in enumerate(batch)
    ]
    searches_df = create_literal_df(dataset.spark, indexed_searches, _SEARCH_SCHEMA)
    match_dfs = [create_literal_df(dataset.spark, [], "search int, value string")]
    for table, table_searches in groupby(
        indexed_searches, key=lambda search: search["table_name"]
    ):
        match_dfs.append(_find_matches(dataset[table], list(table_searches)))
    counts_df = (
        union_all(match_dfs)
        .groupBy("search")
        .agg(
            count("*").alias("matching_rows"),
            count_distinct("value").alias("matching_values"),
        )
    )
    return searches_df.join(counts_df, "search", "left").fillna(0)


def _find_matches(df: DataFrame, searches: Sequence[dict]) -> DataFrame:
    """Return one (``search``, ``value``) row per match, formatting each column as text only once."""
    columns = dict.fromkeys(search["column_name"] for search in searches)
    text_df = df.select(*(format_as_text(col(name)).alias(name) for name in columns))
    normalized_df = text_df.withColumns(
        {f"form_of_{name}": normalize_for_search(col(name)) for name in columns}
    )
    stack_args = []
    for search in searches:
        name, pattern = search["column_name"], search["search_text"]
        is_match = (
            matches_search(col(f"form_of_{name}"), pattern) if pattern else lit(True)
        )
        stack_args += [when(is_match, search["search"]), name]
    return normalized_df.select(
        stack(lit(len(searches)), *stack_args).alias("search", "value")
    ).where("search IS NOT NULL")

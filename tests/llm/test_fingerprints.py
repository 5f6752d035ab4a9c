"""Tests for threshold-scaled sketches, validated against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from switchyard.llm.fingerprints import (
    containment,
    containment_in_pool,
    merge,
    merge_sketches,
    downsample_sketch,
    sketch_documents,
    compute_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    generate_text,
    extract_shingles,
    with_conflicting_columns,
)


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    rows = sketch_documents(
        documents(
            spark, [*EDGE_CASE_TEXTS, generate_text(0, 200_000), "A b C", "a B c"]
        ).coalesce(1)
    )
    rows = rows.withColumn("all", compute_sketch(spark, "text", scale=1)).withColumn(
        "cut", downsample_sketch("all", 8)
    )
    rows = rows.collect()
    for row in rows:
        assert len(row.all) == len(extract_shingles(row.text))
        assert (
            row.sketch == row.cut == sorted(value for value in row.all if value < 2**60)
        )
    assert rows[-1].all == rows[-2].all
    assert len(rows[-3].sketch) == pytest.approx(200_000 / 8, rel=0.03)


def test_containment_between_texts_of_very_different_lengths(spark):
    quoted_text = generate_text(1, 1500)
    original_text = generate_text(2, 500)
    book_text = generate_text(3, 100_000)
    sketches_df = spark.range(1).select(
        compute_sketch(spark, lit(f"{quoted_text} {original_text}")).alias("essay"),
        compute_sketch(spark, lit(f"{book_text} {quoted_text}")).alias("book"),
        compute_sketch(spark, lit(original_text)).alias("own"),
        compute_sketch(spark, lit("")).alias("empty"),
    )
    containment_df = sketches_df.select(
        containment("essay", "book"),
        containment("book", "essay"),
        containment("essay", merge("book", "own")),
        containment("empty", "book"),
        containment("empty", "empty"),
    )
    assert list(containment_df.first()) == pytest.approx(
        [0.75, 0.015, 1, 0, 1], rel=0.15
    )


def test_containment_in_merged_pool(spark):
    passages = [generate_text(seed, 800) for seed in range(4)]
    pool = merge_sketches(
        sketch_documents(
            documents(spark, [passages[0], passages[1], passages[1], None])
        )
    )
    query_df = documents(
        spark,
        [
            f"{passages[0]} {passages[1]}",
            f"{passages[1]} {passages[2]}",
            passages[3],
            None,
        ],
        [0, 1, None, 3],
    )
    containment_by_id = dict(
        containment_in_pool(sketch_documents(query_df), pool).collect()
    )
    assert containment_by_id == pytest.approx({0: 1, 1: 0.5, None: 0, 3: 0}, abs=0.1)


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_preserves_columns(
        sketch_documents(with_conflicting_columns(documents(spark, ["a"]))), {"sketch"}
    )
    assert sketch_documents(documents(spark, [])).isEmpty()

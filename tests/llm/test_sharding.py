"""Tests for the two-pass shuffle, validated against a sequential Fisher-Yates implementation."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from switchyard.llm.jobs import shard_documents
from switchyard.llm.rows import read_documents
from switchyard.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {shard_sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_fisher_yates_matches_sequential_swaps(spark):
    buckets_df = spark.range(60).withColumn("length", expr("int(IF(id = 0, 3000, id))"))
    swap_targets_expr = "transform(sequence(0, length - 1), i -> pmod(xxhash64('5:swap', id, i), i + 1))"
    for order, swap_targets in (
        fisher_yates(buckets_df, "length", "id", 5)
        .selectExpr("order", swap_targets_expr)
        .collect()
    ):
        expected = list(range(len(swap_targets)))
        for i in reversed(range(len(swap_targets))):
            expected[i], expected[swap_targets[i]] = (
                expected[swap_targets[i]],
                expected[i],
            )
        assert order == expected


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = fisher_yates(
        spark.range(24_000).withColumn("length", lit(4)), "length", "id", 0
    )
    assert [
        count for _, count in permutations_df.groupBy("order").count().collect()
    ] == pytest.approx([1000] * 24, rel=0.13)


def test_shuffle_is_native_seeded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "long " * 400_000, *["copy"] * 1990])
    sharded_df = shuffle_into_shards(docs_df, shards=7, bucket_bytes=100_000)
    assert not any(
        operator in get_physical_plan(sharded_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )
    sharded_rows = sharded_df.drop("text").collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    ids = [
        row.doc_id
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert (
        sorted(ids) == list(range(2001))
        and abs(np.corrcoef(ids, range(2001))[0, 1]) < 0.1
    )
    assert_same_rows(
        shuffle_into_shards(docs_df.repartition(3), 7, bucket_bytes=100_000).drop(
            "text"
        ),
        sharded_rows,
    )
    reseeded_rows = (
        shuffle_into_shards(docs_df, 7, seed=1, bucket_bytes=100_000)
        .drop("text")
        .collect()
    )
    assert len(set(sharded_rows) & set(reseeded_rows)) < 10


def test_duplicate_rows_and_null_ids_are_evenly_distributed(spark):
    ids = [7] * 400 + [None] * 400 + list(range(100, 500))
    sharded_rows = shuffle_into_shards(
        documents(spark, ["same"] * 1200, ids), 4, bucket_bytes=10_000
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 4)
    assert Counter(row.doc_id for row in sharded_rows) == Counter(ids)
    assert (
        min(
            Counter(
                (row.doc_id, row.shard)
                for row in sharded_rows
                if row.doc_id in (7, None)
            ).values()
        )
        > 65
    )


def test_job_writes_files_sorted_by_slot(spark, small_export, output):
    manifest_rows = shard_documents(spark, small_export, output).collect()
    assert_shards_balanced_and_contiguous(manifest_rows, 16)
    texts_by_id = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, small_export).collect()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest_rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in texts_by_id.items()
    }
    for path in Path(output).glob("shard=*/*.parquet"):
        assert (np.diff(pq.read_table(path)["slot"]) > 0).all()


def test_handles_conflicting_columns_and_fewer_rows_than_shards(spark, output):
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, ["a", "a", None], [1, 1, 2]))
    )
    assert_preserves_columns(sharded_df, {"shard", "slot"})
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 16)
    assert write_shards(shuffle_into_shards(documents(spark, [])), output).isEmpty()

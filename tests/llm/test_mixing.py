"""Tests for Poisson resampling, validated against the distribution and the target weights."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from switchyard.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    with_conflicting_columns,
)

SOURCES = ["web"] * 6400 + ["books"] * 400 + [None] * 100 + ["spam"] * 100


@pytest.fixture
def corpus(spark):
    return documents(spark, ["nine byte"] * len(SOURCES), sources=SOURCES)


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.3, 32.0])
def test_poisson_quantile_inverts_cdf(spark, mean):
    cdf = list(
        accumulate(math.exp(-mean) * mean**n / math.factorial(n) for n in range(120))
    )
    draws_df = spark.range(1000).select((col("id") / 1000).alias("draw"))
    for draw, count in draws_df.select(
        "draw", poisson_quantile(lit(mean), col("draw"))
    ).collect():
        assert count == sum(probability <= draw for probability in cdf)


@pytest.mark.parametrize("mean", [0.3, 900.0])
def test_copy_counts_have_poisson_mean_and_variance(spark, mean):
    mixed_df = mix_sources(documents(spark, [""] * 3000), epochs=mean)
    counts = [count for _, count in mixed_df.groupBy("doc_id").count().collect()]
    counts += [0] * (3000 - len(counts))
    assert [statistics.mean(counts), statistics.variance(counts)] == pytest.approx(
        [mean, mean], rel=0.08
    )


def test_mix_matches_weights_and_shuffles_deterministically(corpus, as_if_large):
    weights = {"web": 1, "books": 2, None: 1, "absent": 9}
    mixed_df = mix_sources(corpus, weights, epochs=2)
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )
    rows = mixed_df.collect()
    for subset, base_count in ((rows, 3500), (rows[:4000], 1000)):
        expected = {"web": base_count, "books": 2 * base_count, None: base_count}
        assert Counter(row.source for row in subset) == pytest.approx(expected, rel=0.1)
    assert [row.mix_key for row in rows] == sorted({row.mix_key for row in rows})
    assert mix_sources(corpus.repartition(3), weights, epochs=2).collect() == rows
    assert mix_sources(corpus, weights, epochs=2, seed=1).collect() != rows


def test_default_weights_upsample_small_sources(corpus):
    shares_df = compute_sampling_rates(corpus).select("source", "share")
    assert_same_rows(
        shares_df,
        [("web", 8 / 12), ("books", 2 / 12), (None, 1 / 12), ("spam", 1 / 12)],
    )
    with pytest.raises(ValueError, match="positive weight"):
        compute_sampling_rates(corpus, {"absent": 1})


def test_duplicate_rows_with_null_ids_are_sampled_independently(spark):
    mixed_df = mix_sources(
        documents(spark, [None] * 3000, ids=[None] * 3000), epochs=0.5
    )
    assert mixed_df.select("mix_key").distinct().count() == pytest.approx(
        1500, rel=0.08
    )


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000]
    mixed_df = mix_sources(with_conflicting_columns(documents(spark, texts)), epochs=12)
    assert_preserves_columns(mixed_df, {"mix_key"})
    assert {row.text for row in mixed_df.select("text").distinct().collect()} == set(
        texts
    )
    assert mix_sources(documents(spark, [])).isEmpty()

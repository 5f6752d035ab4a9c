"""Tests for the quality rule cascade: text metrics, filtering results and rule evaluation order."""

from __future__ import annotations

import time

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from switchyard.llm.__main__ import main
from switchyard.llm.jobs import document_quality
from switchyard.llm.quality import (
    BASE_COUNTS,
    STANDARD_RULES,
    TextMetrics,
    QualityRule,
    drop_low_quality,
    find_first_failed_rule,
    evaluate_quality,
    profile_rules,
)
from switchyard.llm.rows import read_documents
from switchyard.llm.texts import TextBatch
from switchyard.plans.equivalent_sql import load_equivalent_sql
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 11)} {generate_text(3, 78)} {generate_text(2, 11)}",
    "word_length": " ".join(word * 9 for word in generate_text(4, 30).split()),
    "symbols": generate_text(5, 30).replace(" ", "# "),
    "few_letters": " ".join(map(str, range(100, 140))),
    "repeated_lines": "\n".join(
        f"menu\n{generate_text(seed, 12)}" for seed in range(6, 12)
    ),
    "echoed_words": " ".join(
        f"{word} {word}" for word in generate_text(13, 20).split()
    ),
}


def run_quality_sql(table: pa.Table) -> list[tuple]:
    connection = duckdb.connect().register("documents", table)
    return connection.execute(load_equivalent_sql(document_quality)).fetchall()


def test_job_matches_sql_and_keeps_high_quality_documents(spark, medium_export, output):
    main(["document_quality", medium_export, "--save", output])
    result_df = spark.read.parquet(output)
    assert_same_rows(
        result_df, run_quality_sql(read_documents(spark, medium_export).toArrow())
    )
    labelled_df = result_df.where("NOT base_failed").join(
        spark.read.parquet(f"{medium_export}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.where("kept != (quality = 1)").count() <= 0.01 * labelled_df.count()
    )


def test_metrics_match_sql_for_edge_cases_and_long_texts(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            *EDGE_CASE_TEXTS,
            f"{generate_text(0, 90_000)}\n" * 2,
        ],
    ).coalesce(1)
    evaluated_df = evaluate_quality(docs_df, report=BASE_COUNTS)
    expected = [
        (*counts, kept) for *counts, _, kept in run_quality_sql(docs_df.toArrow())
    ]
    assert_same_rows(evaluated_df.select("doc_id", *BASE_COUNTS, "kept"), expected)


@pytest.mark.parametrize("rules", [STANDARD_RULES, STANDARD_RULES[::-1]])
def test_each_rule_detects_its_violation_regardless_of_order(rules):
    boundary_texts = [
        generate_text(20, 10),
        f"{generate_text(21, 10)} {generate_text(22, 80)} {generate_text(21, 10)}",
    ]
    metrics = TextMetrics(
        TextBatch.of(pa.array([*LOW_QUALITY_TEXTS.values(), *boundary_texts]))
    )
    assert find_first_failed_rule(metrics, rules).to_pylist() == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]


def test_rule_only_evaluates_texts_that_passed_earlier_rules():
    evaluated_texts = []

    def record_texts(metrics):
        evaluated_texts.extend(metrics.texts.to_arrow().to_pylist())
        return np.zeros(len(metrics.texts), bool)

    rules = [
        QualityRule("short", lambda metrics: metrics.n_words < 2),
        QualityRule("watch", record_texts),
    ]
    find_first_failed_rule(
        TextMetrics(TextBatch.of(pa.array(["one", "two words", None]))), rules
    )
    assert evaluated_texts == [b"two words"]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(metrics):
        start_time = time.thread_time()
        while time.thread_time() < start_time + 0.3:
            pass
        return metrics.n_words < 60

    rules = [
        QualityRule("idle", lambda metrics: metrics.n_words < 0),
        QualityRule("costly", slow_predicate),
        QualityRule("cheap", lambda metrics: metrics.n_words < 30),
    ]
    profiles = profile_rules(
        documents(spark, [generate_text(n, n) for n in range(100)]).coalesce(1), rules
    )
    assert [(profile.rule.name, profile.rejected_share) for profile in profiles] == [
        ("cheap", 0.3),
        ("costly", 0.6),
        ("idle", 0),
    ]


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    valid_text = generate_text(0, 40)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [valid_text, valid_text, valid_text, None, ""],
            ids=[1, 1, None, 2, 3],
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (1,), (None,)])
    assert_preserves_columns(evaluate_quality(docs_df), {"kept", "rejected_by"})
    assert drop_low_quality(documents(spark, [])).isEmpty()

"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from switchyard.llm.pieces import decode_pieces
from switchyard.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, edited, generate_text, with_conflicting_columns

FOOTER = generate_text(1000, 12)
CLEAN_TEXTS = [
    generate_text(0, 80_000),
    *(generate_text(seed, 150) for seed in range(1, 100)),
]
# Synthetic texts to reject: null, empty, too short, symbol-heavy, exact duplicate, near duplicate and footer only.
REJECTED_TEXTS = [
    None,
    "",
    "too short",
    generate_text(100, 50).replace(" ", "$ "),
    CLEAN_TEXTS[50],
    edited(CLEAN_TEXTS[51], 0, 2),
    FOOTER,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        f"{text}\n{FOOTER}" if index < 20 else text
        for index, text in enumerate(CLEAN_TEXTS)
    ] + REJECTED_TEXTS
    docs_df = with_conflicting_columns(documents(spark, texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = [
        docs_df := materialize(stage(spark, docs_df, str(tmp_path)))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(
        stage_df.dtypes == documents(spark, []).dtypes
        for stage_df in stage_outputs[:-1]
    )

    filtered_df, stripped_df, deduplicated_df, mixed_df, tokenized_df = stage_outputs
    for stage_df, extra_ids in (
        (filtered_df, [104, 105, 106]),
        (stripped_df, [104, 105]),
    ):
        assert_same_rows(
            stage_df.select("doc_id"),
            [(doc_id,) for doc_id in (*range(100), *extra_ids)],
        )
    assert_same_rows(deduplicated_df, documents(spark, CLEAN_TEXTS))
    assert (
        mixed_df.subtract(deduplicated_df).isEmpty()
        and mixed_df.distinct().count() < mixed_df.count()
    )
    assert_same_rows(
        decode_pieces(tokenized_df.where("lossless")).select(mixed_df.columns), mixed_df
    )
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), tokenized_df)


def test_keeps_one_copy_of_text_duplicated_across_a_third_of_its_source(spark):
    distinct_texts = CLEAN_TEXTS[1:61]
    docs_df = documents(
        spark, distinct_texts + [distinct_texts[7]] * 30, sources=["site"] * 90
    )
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, materialize(corpus_pipeline.strip_boilerplate(spark, docs_df, "")), ""
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), list(enumerate(distinct_texts))
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        (corpus_pipeline.filter_quality, {2}),
        (corpus_pipeline.strip_boilerplate, {4}),
        (corpus_pipeline.deduplicate, {3}),
        (corpus_pipeline.mix, range(1, 12)),
        (corpus_pipeline.tokenize, {4}),
    ],
)
def test_stage_handles_nulls_duplicate_rows_and_empty_input(spark, stage, rows):
    edge_case_df = documents(
        spark,
        [CLEAN_TEXTS[1], CLEAN_TEXTS[1], None, ""],
        [None, None, 1, 2],
        [None] * 4,
        [None] * 4,
    )
    assert (
        len(stage(spark, with_conflicting_columns(edge_case_df), "").collect()) in rows
    )
    assert not stage(spark, documents(spark, []), "").collect()

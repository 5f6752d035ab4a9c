"""Tests for hierarchical language identification, evaluated by accuracy on held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from switchyard.llm import languages
from switchyard.llm.jobs import document_languages
from switchyard.llm.languages import (
    SparseVectors,
    identify_languages,
    train_language_model,
)
from switchyard.llm.rows import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    measure_peak_bytes,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "north-a": "sk rud vel orm hag tind",
    "north-b": "sk rud vel orm hag fjo",
    "north-c": "sk rud vel orm hag ulf",
    "south-a": "ла ми то ре зу ча",
    "south-b": "ла ми то ре зу бо",
}


def generate_language_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def generate_language_documents(spark, seeds: range):
    langs = [language for language in SYLLABLES for _ in seeds]
    return documents(
        spark,
        [
            generate_language_text(language, seed)
            for language in SYLLABLES
            for seed in seeds
        ],
        langs=langs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        generate_language_documents(spark, range(80)), rows_per_language=50
    )


def test_infers_families_and_distinguishes_related_languages(spark, model):
    assert model.families == [("north-a", "north-b", "north-c"), ("south-a", "south-b")]
    assert len(model.machines) == 1 + 3 + 1
    assert (
        identify_languages(generate_language_documents(spark, range(100, 140)), model)
        .where("lang_pred != lang")
        .count()
        <= 2
    )


def test_uses_explicit_families(spark):
    model = train_language_model(
        generate_language_documents(spark, range(5)),
        families=[["south-b", "south-a", "unseen"]],
    )
    assert model.families == [
        ("north-a",),
        ("north-b",),
        ("north-c",),
        ("south-a", "south-b"),
    ]


def test_job_is_accurate_without_leaking_held_out_labels(
    spark, medium_export, tmp_path
):
    docs_df = read_documents(spark, medium_export)
    predictions = document_languages(spark, medium_export).collect()
    labels_by_id = dict(docs_df.select("doc_id", "lang").collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels_by_id[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    mislabelled_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 3 = 1, 'zz', lang) AS lang"
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_language_text("north-a", 0, 5000)
        + generate_language_text("south-b", 0, 100_000),
    ]
    rows = identify_languages(
        documents(spark, texts * 2, ids=[None] * 2 * len(texts)), model
    ).collect()
    assert len(set(rows)) == len(texts) and rows[-1].lang_pred == "south-b"
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES and 0 < row.score <= 1
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_handles_conflicting_columns_and_minimal_or_empty_training_data(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, ["abc", "def", None, "123"], langs=["one", None, "two", "two"])
    )
    assert_preserves_columns(identify_languages(docs_df, model), {"lang_pred", "score"})
    assert (
        identify_languages(docs_df, train_language_model(docs_df)).first().lang_pred
        == "one"
    )
    assert (
        identify_languages(docs_df, train_language_model(documents(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("block_bytes", [3, 500])
def test_vectors_are_independent_of_block_size(monkeypatch, block_bytes):
    column = pa.array(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            generate_language_text("south-a", 0),
        ]
    )
    expected = SparseVectors.of_texts(column)
    monkeypatch.setattr(languages, "_BLOCK_BYTES", block_bytes)
    np.testing.assert_equal(vars(SparseVectors.of_texts(column)), vars(expected))


def test_vectorizing_long_text_uses_bounded_memory():
    column = pa.array([generate_language_text("north-a", 0, 10_000) * 120])
    assert (
        measure_peak_bytes(lambda: SparseVectors.of_texts(column)) < 4 * column.nbytes
    )

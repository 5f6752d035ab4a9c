"""Tests for SentencePiece encoding: parity with the library and a reference BPE encoder, and round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from switchyard.llm import pieces
from switchyard.llm.jobs import tokenize_documents
from switchyard.llm.pieces import (
    SPACE_MARK,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from switchyard.llm.rows import read_documents
from switchyard.llm.texts import GOLDEN_RATIO_64, mix64
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    measure_peak_bytes,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " " * 700 + "x",
    "-" * 256,
    "=" * 257,
    generate_text(1, 200).replace(" ", ""),
    generate_text(2, 60),
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def reference_bpe_encode(
    processor, text: str, dropout_key: int, dropout: float
) -> list[int]:
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARK), 1))
    while True:
        merge_candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            piece_id = processor.piece_to_id(left + right)
            draw = mix64(
                np.array(
                    [
                        (dropout_key + position * int(GOLDEN_RATIO_64) + piece_id)
                        % 2**64
                    ],
                    np.uint64,
                )
            )[0]
            if not processor.is_unknown(piece_id) and draw / 2**64 >= dropout:
                merge_candidates.append(
                    (-processor.get_score(piece_id), index, (position, left + right))
                )
        if not merge_candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, index, merged = min(merge_candidates)
        symbols[index : index + 2] = [merged]


def test_ids_match_sentencepiece_without_dropout(spark, small_export, library):
    plain_texts = [text and text.replace(SPACE_MARK, "") for text in TEXTS]
    docs_df = read_documents(spark, small_export).union(
        documents(spark, plain_texts).coalesce(1)
    )
    for row in encode_pieces(docs_df, dropout=0).collect():
        assert row.piece_ids == library.encode(row.text or "")


def test_bpe_dropout_matches_reference(spark, library):
    docs_df = documents(
        spark,
        [generate_text(3, 25), "the internationalisation of  timetables", "a" * 270],
    ).coalesce(1)
    keyed_df = docs_df.withColumn("key", xxhash64(lit("7:dropout"), "doc_id"))
    for row in encode_pieces(keyed_df, dropout=0.3, seed=7).collect():
        assert row.piece_ids == reference_bpe_encode(library, row.text, row.key, 0.3)


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_segmentations_decode_to_original_text(spark, library, dropout):
    texts = [*TEXTS, generate_text(4, 150_000)]
    encoded_df = encode_pieces(documents(spark, texts).coalesce(2), dropout=dropout)
    for row in decode_pieces(encoded_df.drop("text")).collect():
        assert row.lossless and row.text == library.decode(row.piece_ids or [1]) == (
            texts[row.doc_id] or ""
        )


@pytest.mark.parametrize("dropout", [0, 0.3])
@pytest.mark.parametrize("characters", [1, 50])
def test_encoding_is_independent_of_passage_size(
    library, monkeypatch, characters, dropout
):
    vocabulary = load_vocabulary(library.serialized_model_proto())
    column = pa.array([text or "" for text in TEXTS])
    keys = mix64(np.arange(len(TEXTS), dtype=np.uint64))
    expected = vocabulary.encode(column, keys, dropout)
    monkeypatch.setattr(pieces, "_PASSAGE_CHARACTERS", characters)
    monkeypatch.setattr(pieces, "CHUNK_BYTES", 100)
    assert vocabulary.encode(column, keys, dropout).equals(expected)


def test_encoding_long_text_uses_bounded_memory(library):
    vocabulary = load_vocabulary(library.serialized_model_proto())
    column = pa.array([generate_text(6, 10_000) * 120])
    assert (
        measure_peak_bytes(
            lambda: vocabulary.encode(column, np.ones(1, np.uint64), 0.1)
        )
        < 12 * column.nbytes
    )


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(spark):
    docs_df = documents(spark, [generate_text(5, 100)] * 5, ids=[1, 1, 2, None, None])
    baseline_df = encode_pieces(docs_df.coalesce(1))
    assert_same_rows(baseline_df, encode_pieces(docs_df.repartition(3)))
    assert (
        baseline_df.union(encode_pieces(docs_df, seed=1))
        .select("piece_ids")
        .distinct()
        .count()
        == 6
    )


def test_decode_handles_null_control_and_out_of_range_ids_and_invalid_utf8(
    spark, library
):
    id_lists = [
        None,
        [],
        [1, *library.encode("rail"), None, -5, 10**6, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "piece_ids array<int>"
    )
    assert [row.text for row in decode_pieces(encoded_df.coalesce(1)).collect()] == [
        "",
        "",
        "rail",
        "�",
    ]


def test_job_is_lossless_and_encoding_handles_conflicting_columns_and_empty_input(
    spark, small_export
):
    assert (
        tokenize_documents(spark, small_export)
        .where("lossless AND n_pieces > 0")
        .count()
        == 200
    )
    docs_df = with_conflicting_columns(documents(spark, ["some text"]))
    assert_preserves_columns(encode_pieces(docs_df), {"piece_ids", "lossless"})
    assert decode_pieces(encode_pieces(documents(spark, []))).isEmpty()

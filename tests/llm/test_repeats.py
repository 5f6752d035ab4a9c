"""Tests for induced suffix sorting and duplicate substring removal, validated against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from switchyard.llm.induced_sorting import PADDING, iter_sorted_suffixes
from switchyard.llm.jobs import repeated_passages
from switchyard.llm.repeats import remove_duplicate_substrings
from switchyard.llm.rows import read_documents
from switchyard.llm.spill import SpillWorkspace
from tests.compare import capture_job_plans, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)


def to_padded_array(text: bytes) -> np.ndarray:
    return np.frombuffer(text + bytes(PADDING), np.uint8)


def reference_remove_repeats(texts, length: int):
    """Yield each text's duplicate spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_removal_matches_reference(
    spark, texts, length: int, ids=None, **options
) -> None:
    result_df = remove_duplicate_substrings(
        documents(spark, texts, ids).coalesce(2), length, **options
    )
    expected = [
        (text, *reference)
        for text, reference in zip(texts, reference_remove_repeats(texts, length))
    ]
    assert_same_rows(result_df.select("text", "spans", "kept_bytes"), expected)


@settings(max_examples=120, deadline=None)
@given(
    st.one_of(
        st.binary(max_size=60),
        st.lists(st.sampled_from(b"\0ab"), max_size=90).map(bytes),
    ),
    st.integers(1, 3),
    st.sampled_from([1, 5, 400]),
    st.sampled_from([2, 16, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, pattern, num_repeats, max_lcp, block_size
):
    text = pattern * num_repeats
    workspace = SpillWorkspace(str(tmp_path_factory.getbasetemp()), 64, block_size)
    blocks = iter_sorted_suffixes(to_padded_array(text), max_lcp, workspace)
    suffix_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_order], suffix_order)
    ]
    actual = [pair for positions, lengths in blocks for pair in zip(positions, lengths)]
    assert actual == [
        (start, min(length, max_lcp))
        for start, length in zip(suffix_order, lcp_lengths)
    ]


def test_sorting_shard_uses_less_memory_than_its_suffix_array(tmp_path):
    text = to_padded_array(bytes(random.Random(0).choices(b"acgt", k=400_000)))
    tracemalloc.start()
    blocks = iter_sorted_suffixes(
        text, 50, SpillWorkspace(str(tmp_path), memory_bytes=50_000, block_size=4096)
    )
    position_sum = sum(int(positions.sum()) for positions, _ in blocks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert position_sum == sum(range(400_000)) and peak_bytes < 8 * 400_000 * 0.7


def test_job_matches_reference(spark, small_export):
    rows = read_documents(spark, small_export).collect()
    expected = [
        (
            row.doc_id,
            size := len(row.text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, reference_remove_repeats([row.text for row in rows], 400)
        )
    ]
    assert_same_rows(repeated_passages(spark, small_export), expected)
    assert any(0 < removed_size < size for _, size, removed_size, _, _ in expected)


def test_handles_length_boundary_edge_cases_long_text_and_duplicate_rows(spark):
    at_threshold = generate_text(1, 99)[:400]
    below_threshold = generate_text(2, 99)[:399]
    split_text = generate_text(3, 99)[:500]
    accented_text = "é" + generate_text(4, 99)
    texts = [
        f"A{at_threshold}B{below_threshold}C",
        f"D{below_threshold}E{at_threshold}",
        split_text[:250],
        split_text[250:],
        split_text,
        accented_text,
        "©" + accented_text[1:],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "b" * 400,
        "c" * 401,
        generate_text(5, 70),
        generate_text(5, 70),
        generate_text(6, 60_000) + generate_text(6, 900),
    ]
    assert_removal_matches_reference(
        spark, texts, 400, ids=[None] * 3 + [1] * (len(texts) - 3)
    )


@pytest.mark.parametrize("length", [1, 12])
def test_handles_repetitive_texts_with_hot_anchors_and_spilling(
    spark, tmp_path, length
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(0, 70))) + chr(200 + n)
        for n in range(60)
    ]
    workspace = SpillWorkspace(str(tmp_path), memory_bytes=100, block_size=64)
    assert_removal_matches_reference(
        spark, texts, length, shard_bytes=2000, workspace=workspace
    )


def test_removes_passage_shared_by_a_third_of_documents(spark, as_if_large):
    passage = generate_text(0, 90)
    texts = [
        f"{generate_text(n, 40)} {passage * (n % 3 == 0)} {generate_text(-n - 1000, 40)}"
        for n in range(1, 150)
    ]
    assert_removal_matches_reference(spark, texts, 400, shard_bytes=15_000)


def test_handles_conflicting_columns_and_empty_input(spark):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, ["short"]))
    )
    assert_preserves_columns(result_df, {"spans", "kept_bytes"})
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_avoids_extra_shuffle_from_key_cast(spark):
    plans = capture_job_plans(
        lambda: remove_duplicate_substrings(documents(spark, ["short"]))
    )
    assert "hashpartitioning(cast(" not in "".join(plans)

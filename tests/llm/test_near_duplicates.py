"""Tests for HyperMinHash and near-duplicate grouping, validated against all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from switchyard.llm import hyperminhash, near_duplicates
from switchyard.llm.jobs import near_duplicate_documents
from switchyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from switchyard.llm.rows import read_documents
from switchyard.llm.texts import counts_to_offsets
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    edited,
    generate_text,
    extract_shingles,
    with_conflicting_columns,
)


def reference_group_near_duplicates(df) -> list[tuple]:
    shingles_by_id = {row.doc_id: extract_shingles(row.text) for row in df.collect()}
    group_ids = {doc_id: doc_id for doc_id in shingles_by_id}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 85 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in shingles_by_id
    ]


def generate_sketch_pairs(
    num_shared: int, num_unique: int, num_pairs: int
) -> np.ndarray:
    """Return registers for pairs of sets with ``num_shared`` hashes in common and ``num_unique`` unique to each."""
    hashes = np.random.default_rng(num_shared).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    hash_sets = np.sort(
        np.stack([hashes[:, : num_shared + num_unique], hashes[:, num_unique:]], axis=1)
    )
    registers = hyperminhash.compute_registers(
        hash_sets.ravel(), counts_to_offsets([num_shared + num_unique] * 2 * num_pairs)
    )
    return registers.reshape(num_pairs, 2, -1)


def test_register_encodes_leading_zeros_and_mantissa():
    hashes = np.array([0x03_16 << 48, 0x03_F0 << 48, 0x05 << 56, 2**64 - 1], np.uint64)
    (registers,) = hyperminhash.compute_registers(hashes, np.array([0, 4]))
    non_empty = {
        bucket: value
        for bucket, value in enumerate(registers)
        if value != hyperminhash.EMPTY_REGISTER
    }
    assert non_empty == {3: 3 << 4 | 0b0110, 5: 15 << 4, 255: 0b1110}


@pytest.mark.parametrize(("common", "own"), [(1000, 4500), (3000, 1500), (34, 3)])
def test_corrected_estimates_are_unbiased(common, own):
    probabilities = hyperminhash.register_probabilities(np.array([common + own]))
    pairs = generate_sketch_pairs(common, own, 400)
    estimates = [
        hyperminhash.estimate_jaccard(
            pair[0], pair[1:], probabilities[0], probabilities
        )
        for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(common / (common + 2 * own), abs=0.004)


@pytest.mark.parametrize(("common", "own"), [(12, 1), (34, 3), (170, 15), (680, 60)])
def test_pairs_at_threshold_share_an_lsh_band(common, own):
    registers = generate_sketch_pairs(common, own, 2000).reshape(4000, -1)
    band_keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.choose_rows_per_band(0.85, 1e-5)
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert not (band_keys[2::2] == band_keys[:-2:2]).any()


def test_job_matches_reference(spark, medium_export):
    expected = reference_group_near_duplicates(read_documents(spark, medium_export))
    assert_same_rows(near_duplicate_documents(spark, medium_export), expected)


def test_handles_threshold_boundary_transitive_matches_edge_cases_and_long_texts(spark):
    words = generate_text(1, 300).split()
    long_text = generate_text(2, 100_000)
    chain = [" ".join(words[start : start + 104]) for start in range(0, 190, 8)]
    boundary_texts = [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 24),
        generate_text(4, 20),
        generate_text(5, 10),
        generate_text(5, 11),
        generate_text(5, 9),
    ]
    case_variants = ["Ab Ç", "aB\tÇ", "ab ç"]
    docs_df = documents(
        spark,
        [
            *chain[::2],
            *EDGE_CASE_TEXTS * 2,
            *boundary_texts,
            *case_variants,
            long_text,
            edited(long_text, 0, 900),
            *chain[1::2],
        ],
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df, 0.85),
        reference_group_near_duplicates(docs_df),
    )


def test_finds_all_matches_in_groups_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SKETCHES_PER_TILE", 10)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_TILE", 2000)
    base_text = generate_text(6, 140)
    variants = [edited(base_text, seed, 1 + seed % 3) for seed in range(90)]
    docs_df = documents(
        spark,
        [
            *variants,
            *(edited(text, 500, 2) for text in variants[2::9]),
            *[variants[5]] * 50,
        ],
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df, 0.85),
        reference_group_near_duplicates(docs_df),
    )


def test_pages_that_only_share_a_template_are_never_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SKETCHES_PER_TILE", 1)
    template = generate_text(10, 120)
    pages = [f"{template} {generate_text(seed, 60)}" for seed in range(100, 250)]
    docs_df = documents(
        spark,
        [*pages, edited(pages[7], 0, 2), generate_text(3, 24), generate_text(3, 21)],
    )
    with patch.object(
        near_duplicates, "link_groups", wraps=near_duplicates.link_groups
    ) as link_groups_spy:
        assert_same_rows(
            find_near_duplicate_groups(docs_df, 0.85),
            reference_group_near_duplicates(docs_df),
        )
    assert_same_rows(
        link_groups_spy.call_args.args[0].groupBy("group").count().select("count"),
        [(2,), (2,)],
    )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(7, 10))
    texts = [text_a, edited(text_a, 0, 1), text_b, text_b, text_c, None, ""]
    ids = [1, None, 2, 2, 2, 3, 4]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    assert "hashpartitioning(cast(" not in get_physical_plan(deduplicated_df)
    assert_preserves_columns(deduplicated_df, set())
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), set(list(zip(ids, texts))[1:])
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()

"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in floating-point notation.

A hash's first byte selects one of 256 buckets. Each bucket stores the minimum of the remaining bits in
a one-byte register: four bits for the leading-zero count and four for the mantissa after the first set bit.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from switchyard.llm.texts import GOLDEN_RATIO_64, mix64, owners, run_start_mask

BUCKETS = 256
EMPTY_REGISTER = 0x0F

_MANTISSA_BITS = 4
_MAX_LEADING_ZEROS = 15


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set. Each set's hashes must be sorted in ascending order."""
    register_indices = owners(offsets) * BUCKETS + (hashes >> np.uint64(56)).view(
        np.int64
    )
    min_indices = np.flatnonzero(run_start_mask(register_indices))
    remainders = (
        (hashes[min_indices] >> np.uint64(24)).astype(np.uint32).astype(np.int64)
    )
    leading_zeros = np.minimum(32 - np.frexp(remainders)[1], _MAX_LEADING_ZEROS)
    mantissas = (
        remainders
        >> 32 - _MANTISSA_BITS - np.minimum(leading_zeros + 1, _MAX_LEADING_ZEROS)
        & 0x0F
    )
    values = leading_zeros << _MANTISSA_BITS | mantissas
    registers = np.full((len(offsets) - 1, BUCKETS), EMPTY_REGISTER, np.uint8)
    # Map the largest remainders to the adjacent value to reserve a sentinel for empty buckets.
    registers.ravel()[register_indices[min_indices]] = values - (
        values == EMPTY_REGISTER
    )
    return registers


def register_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each of the 256 register values for each set size."""
    leading_zeros, mantissas = np.divmod(np.arange(256), 1 << _MANTISSA_BITS)
    step = 0.5 ** (np.minimum(leading_zeros + 1, _MAX_LEADING_ZEROS) + _MANTISSA_BITS)
    low = (mantissas + ((leading_zeros < _MAX_LEADING_ZEROS) << _MANTISSA_BITS)) * step
    high = low + step
    high[EMPTY_REGISTER - 1] = low[EMPTY_REGISTER] = 1
    survival_low, survival_high = (
        np.exp(np.outer(set_sizes, np.log1p(-bound / BUCKETS))) for bound in (low, high)
    )
    return (survival_low - survival_high).astype(np.float32)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_probs: np.ndarray,
    candidate_probs: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity as the match rate of non-empty buckets, corrected for expected collisions."""
    num_nonempty = BUCKETS - np.count_nonzero(
        candidates[:, query == EMPTY_REGISTER] == EMPTY_REGISTER, axis=1
    )
    num_matches = num_nonempty - np.count_nonzero(candidates != query, axis=1)
    expected_collisions = BUCKETS * (candidate_probs @ query_probs)
    return np.maximum(num_matches - expected_collisions, 0) / np.maximum(
        num_nonempty - expected_collisions, 1e-9
    )


def choose_rows_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate within ``max_miss_rate`` at ``similarity``."""
    valid_sizes = (
        n
        for n in range(1, BUCKETS + 1)
        if (1 - similarity**n) ** (BUCKETS // n) <= max_miss_rate
    )
    return max(valid_sizes, default=1)


def compute_band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` registers. All sets must be non-empty.

    Short texts would all collide on their empty buckets, so sketches are densified: each empty bucket
    copies the first non-empty bucket in its own fixed random probe sequence (Shrivastava, 2017).
    """
    densified = registers + (np.arange(BUCKETS) << 8)
    set_indices, empty_buckets = np.nonzero(registers == EMPTY_REGISTER)
    for attempt in count(1):
        if not len(set_indices):
            break
        probes = (
            mix64(np.arange(BUCKETS, dtype=np.uint64) + np.uint64(attempt * BUCKETS))
            % BUCKETS
        )
        source_buckets = probes.view(np.int64)[empty_buckets]
        can_fill = registers[set_indices, source_buckets] != EMPTY_REGISTER
        densified[set_indices[can_fill], empty_buckets[can_fill]] = densified[
            set_indices[can_fill], source_buckets[can_fill]
        ]
        set_indices = set_indices[~can_fill]
        empty_buckets = empty_buckets[~can_fill]
    num_bands = BUCKETS // rows_per_band
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(
            keys * GOLDEN_RATIO_64
            + densified.view(np.uint64)[
                :, row : num_bands * rows_per_band : rows_per_band
            ]
        )
    return keys.view(np.int64)

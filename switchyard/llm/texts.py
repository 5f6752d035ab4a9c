"""Text batches stored as a single UTF-8 byte array, for vectorized processing inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# The increment and the two multipliers of SplitMix64 (Steele et al., 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text ``i`` are at indices ``firsts[i]:firsts[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """A batch of concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def words(self) -> Spans:
        """Word spans, delimited by ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix64(
            uint64_view[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) >> 3
        block_offsets = (segment_positions(extra_block_counts) + 1) << 3
        blocks = uint64_view[
            np.repeat(spans.starts[long_spans], extra_block_counts) + block_offsets
        ]
        blocks &= _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(lengths[long_spans], extra_block_counts) - block_offsets, 8
            )
        ]
        hashes[long_spans] += segment_sums(
            mix64(blocks ^ mix64(block_offsets.view(np.uint64))),
            counts_to_offsets(extra_block_counts),
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and each text's offset into them.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        word_counts = np.diff(self.words.firsts)
        # Zero-pad each text to fill out short ones and keep shingles from crossing text boundaries.
        starts = self.words.firsts[:-1] + np.arange(len(self)) * (width - 1)
        padded = np.zeros(
            len(self.words.starts) + (len(self) + 1) * (width - 1), np.uint64
        )
        padded[concat_ranges(starts, word_counts)] = self.hashes(self.words)
        rolling_hashes = padded[width - 1 :].copy()
        for shift in range(width - 1):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - (width - 1), word_counts > 0)
        return mix64(
            rolling_hashes[concat_ranges(starts, shingle_counts)]
        ), counts_to_offsets(shingle_counts)


def compute_shingle_sets(
    column: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, after ASCII lowercasing."""
    return deduplicate_segments(*TextBatch.of(pc.ascii_lower(column)).shingles(width))


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment in place, and return the distinct values per segment with their new offsets."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros(len(counts), np.int64), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

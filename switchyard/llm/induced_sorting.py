"""Suffix sorting of one shard by external induced sorting, with longest common prefix (LCP) lengths.

This follows SA-IS (Nong et al., 2009) and its external-memory variant (Bingmann et al., 2013). An
*LMS* (leftmost S-type) suffix is smaller than the suffixes just before and after it. Given the sorted
LMS suffixes, one ascending and one descending sweep induce the order of all other suffixes. The LMS
suffixes are sorted by naming the LMS substrings between them and recursively sorting the reduced text.

The suffix array is never fully held in memory. Suffixes pass through disk-backed priority queues as
tuples of (first symbol, position, LCP with the previous tuple) and are streamed out. An LCP of 0 can
also mean "unknown", such as at the boundary between two runs; it is then computed from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np

from switchyard.llm.spill import BucketQueue, SpillWorkspace
from switchyard.llm.texts import run_start_mask

# Padding elements required after a text, so that eight bytes can be read at any position in it.
PADDING = 8


def iter_sorted_suffixes(
    padded_text: np.ndarray, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte text in descending order, as blocks of positions and LCP lengths.

    Each LCP is relative to the previous suffix and is capped at ``max_lcp``.
    """
    if len(padded_text) > PADDING:
        yield from _RecursionLevel(padded_text, np.arange(257), workspace).sort(max_lcp)


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. ``bounds`` delimits buckets of one symbol or about a block of suffixes."""

    text: np.ndarray
    bounds: np.ndarray
    workspace: SpillWorkspace

    @property
    def size(self) -> int:
        return len(self.text) - PADDING

    @property
    def integer(self) -> type:
        return np.int32 if len(self.text) < 2**31 else np.int64

    def sort(self, max_lcp: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seeds = self._queue(1)
        lms_positions = self._valleys()
        if len(lms_positions) > 1:
            # Each name covers at least two symbols, so the LCP cap can be halved for the reduced text.
            for lms_indices, reduced_lcp in self._reduced(lms_positions).sort(
                (max_lcp + 1) // 2
            ):
                positions = lms_positions[lms_indices]
                lcp = np.minimum(
                    lms_positions[lms_indices + reduced_lcp] - positions, max_lcp
                )
                tail_starts = positions[:-1] + lcp[1:], positions[1:] + lcp[1:]
                lcp[1:] += self._common_prefixes(*tail_starts, max_lcp - lcp[1:])
                seeds.push(
                    _reverse_with_lcp(
                        self._tuples(self.text[positions], positions, lcp)
                    ),
                    in_front=True,
                )
        for (_, positions, lcp), _, _ in self._induce(seeds, max_lcp):
            yield positions, lcp

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length."""
        lms_positions = self.workspace.array(self.size // 2 + 1, self.integer)
        count = 0
        run_starts = np.zeros(0, int)
        for block in self.workspace.blocks(self.size - 1):
            differs = self.text[block] != self.text[block.start + 1 : block.stop + 1]
            run_starts = np.append(
                run_starts[-1:], block.start + 1 + np.flatnonzero(differs)
            )
            is_descent = self.text[run_starts] < self.text[run_starts - 1]
            block_lms = run_starts[np.flatnonzero(is_descent[:-1] > is_descent[1:])]
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        lms_positions[count] = self.size
        return lms_positions[: count + 1]

    def _reduced(self, lms_positions: np.ndarray) -> _RecursionLevel:
        """Build the reduced text of LMS substring names, inducing their order from the unsorted LMS suffixes."""
        count = len(lms_positions) - 1
        seeds = self._queue(1)
        lms_lookup = self.workspace.array(self.size // 2 + 1, self.integer)
        for block in self.workspace.blocks(count):
            lms_lookup[lms_positions[block] >> 1] = np.arange(block.start, block.stop)
            symbols, indices = _stable_sort(
                self.text[lms_positions[block]], np.arange(block.stop - block.start)
            )
            seeds.push(self._tuples(symbols, lms_positions[block][indices], 0))

        names = self.workspace.array(count + PADDING, self.integer)
        bounds = {0, count}
        name = count
        prev_position = lms_positions[-2]
        for (_, positions, _), is_seed, induces in self._induce(seeds, 0):
            positions = np.append(
                prev_position,
                positions[np.flatnonzero(~(is_seed | induces) & (positions > 0))],
            )
            if len(positions) > 1:
                lms_indices = lms_lookup[positions >> 1]
                lengths = lms_positions[lms_indices + 1] - positions + 1
                limits = lengths[1:] * (lengths[1:] == lengths[:-1])
                is_new = (
                    self._common_prefixes(positions[:-1], positions[1:], limits)
                    < lengths[1:]
                )
                names[lms_indices[1:]] = assigned_names = name - np.cumsum(is_new)
                name = int(assigned_names[-1])
                prev_position = positions[-1]
                if count > self.workspace.block_size:
                    bounds |= {name, name + 1}
        return _RecursionLevel(names, np.array(sorted(bounds)), self.workspace)

    def _induce(
        self, seeds: BucketQueue, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Induce L-type suffixes in an ascending sweep, then use them to seed the descending sweep."""
        ascending_queue = self._queue(1)
        l_type_queue = self._queue(-1)
        # The empty suffix is the smallest, and induces the suffix starting at the last symbol.
        ascending_queue.push(self._tuples(self.text[self.size - 1], [self.size - 1], 0))
        for tuples, is_seed, _ in self._sweep(ascending_queue, seeds, 1, max_lcp):
            if not is_seed.all():
                induced = _reverse_with_lcp(
                    tuples.take(np.flatnonzero(~is_seed), axis=1)
                )
                induced[0] *= -1
                l_type_queue.push(induced, in_front=True)
        return self._sweep(self._queue(-1), l_type_queue, -1, max_lcp)

    def _sweep(
        self, queue: BucketQueue, seeds: BucketQueue, sign: int, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan suffixes in order of ``sign`` times their first symbol, enqueuing the predecessors they induce.

        Yields blocks of tuples, with masks marking which are seeds and which induce another suffix.
        """
        last_tuple = self._tuples(queue.bounds[0] - 1, [0], 0)
        with closing(queue), closing(seeds):
            for tuples, is_seed, min_enqueue_key in self._visits(queue, seeds, sign):
                keys, positions, lcp = tuples
                if max_lcp:
                    previous = np.concatenate([last_tuple[:2], tuples[:2, :-1]], axis=1)
                    unknown = np.flatnonzero((lcp == 0) & (keys == previous[0]))
                    lcp[unknown] = self._common_prefixes(
                        previous[1, unknown], positions[unknown], max_lcp
                    )
                    last_tuple = tuples[:, -1:].copy()
                predecessor_keys, induces = self._predecessors(
                    keys, positions, is_seed, sign
                )
                if len(
                    indices := np.flatnonzero(
                        induces & (predecessor_keys >= min_enqueue_key)
                    )
                ):
                    predecessor_keys, indices = _stable_sort(
                        predecessor_keys[indices], indices
                    )
                    induced = self._tuples(predecessor_keys, positions[indices] - 1, 0)
                    if max_lcp:
                        same_key = np.flatnonzero(
                            predecessor_keys[1:] == predecessor_keys[:-1]
                        )
                        min_lcp = _range_minima(
                            lcp, indices[same_key] + 1, indices[same_key + 1]
                        )
                        induced[2][same_key + 1] = np.minimum(min_lcp + 1, max_lcp)
                    queue.push(induced)
                yield tuples, is_seed, induces

    def _visits(
        self, queue: BucketQueue, seeds: BucketQueue, sign: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield sorted blocks, each with its seed mask and the minimum predecessor key still to enqueue."""
        for bucket, (low, high) in queue.lanes():
            if high - low == 1:
                for source in (queue, seeds):
                    for tuples in source.drain(bucket):
                        yield tuples, np.full(tuples.shape[1], source is seeds), low
            else:
                empty = self._tuples(0, [], 0)
                queued, seeded = (
                    np.hstack([empty, *source.drain(bucket)])
                    for source in (queue, seeds)
                )
                if queued.size or seeded.size:
                    yield *self._settle_lane(queued, seeded, sign, high), high

    def _settle_lane(
        self, queued: np.ndarray, seeded: np.ndarray, sign: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a bucket of many rare symbols in memory, including suffixes induced into the same bucket.

        For each symbol, queued suffixes come first, then newly induced suffixes, then seeds. Newly
        induced suffixes are ranked by their inducer chains, doubling the compared length each round.
        """
        frontiers = [np.hstack([queued, seeded])]
        inducers = []
        num_initial = frontiers[0].shape[1]
        is_seed = np.arange(num_initial) >= queued.shape[1]
        count = 0
        while frontiers[-1].size:
            keys, positions, _ = frontiers[-1]
            predecessor_keys, induces = self._predecessors(
                keys, positions, is_seed if not count else False, sign
            )
            indices = np.flatnonzero(induces & (predecessor_keys < high))
            frontiers.append(
                self._tuples(predecessor_keys[indices], positions[indices] - 1, 0)
            )
            inducers.append(count + indices)
            count += len(keys)
        tuples = np.hstack(frontiers)
        inducer = np.concatenate([np.arange(num_initial), *inducers])
        kinds = np.append(2 * is_seed, np.ones(count - num_initial, int))
        sort_keys, order = _stable_sort(
            3 * tuples[0].astype(int) + kinds, np.arange(count)
        )
        rank = np.empty(count, int)
        rank[order] = np.arange(count)
        tied = np.flatnonzero(order >= num_initial)
        sort_keys = sort_keys[tied]
        while len(tied):
            is_run_start = run_start_mask(sort_keys)
            rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            unresolved = order[tied]
            sort_keys = rank[unresolved] * count + rank[inducer[unresolved]]
            inducer[unresolved] = inducer[inducer[unresolved]]
            permutation = np.argsort(sort_keys)
            order[tied], sort_keys = unresolved[permutation], sort_keys[permutation]
        return tuples.take(order, axis=1), kinds[order] == 2

    def _predecessors(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        is_seed: np.ndarray | bool,
        sign: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the suffixes one position earlier, and a mask of those this sweep induces."""
        predecessor_keys = sign * self.text.take(positions - 1).astype(self.integer)
        return predecessor_keys, (predecessor_keys >= keys + is_seed) & (positions > 0)

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute LCP lengths up to ``limit``, comparing the text eight bytes at a time in growing strides."""
        width = self.text.itemsize
        words = np.ndarray(self.size * width + 1, "<u8", self.text, strides=(1,))
        limits = (
            np.minimum(limit, self.size - np.maximum(left, right)).astype(int) * width
        )
        left = left.astype(int) * width
        right = right.astype(int) * width
        lcp_bytes = np.zeros(len(left), int)
        active = np.flatnonzero(limits)
        stride = 8
        while len(active):
            steps = np.arange(0, stride, 8)[:, None]
            offsets = np.minimum(lcp_bytes[active] + steps, limits[active])
            diff_bits = words[left[active] + offsets] ^ words[right[active] + offsets]
            equal_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            matched_bytes = np.where(diff_bits, steps + equal_bytes, stride).min(axis=0)
            lcp_bytes[active] += matched_bytes
            active = active[matched_bytes == stride]
            active = active[lcp_bytes[active] < limits[active]]
            stride = min(4 * stride, 256)
        return (np.minimum(lcp_bytes, limits) // width).astype(self.integer)

    def _queue(self, sign: int) -> BucketQueue:
        return BucketQueue(
            self.workspace, self.bounds if sign > 0 else 1 - self.bounds[::-1]
        )

    def _tuples(self, keys, positions, lcp) -> np.ndarray:
        tuples = np.empty((3, len(positions)), self.integer)
        tuples[0], tuples[1], tuples[2] = keys, positions, lcp
        return tuples


def _reverse_with_lcp(tuples: np.ndarray) -> np.ndarray:
    """Reverse the tuples, shifting the LCP lengths so that each still refers to the previous tuple."""
    reversed_tuples = tuples[:, ::-1].copy()
    reversed_tuples[2, 1:], reversed_tuples[2, 0] = tuples[2, :0:-1], 0
    return reversed_tuples


def _stable_sort(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and their indices in a block, stably sorted by key. ``indices`` must be ascending."""
    index_bits = int(indices[-1]).bit_length()
    packed = keys.astype(int) << index_bits | indices
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(int) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        step = 1 << level
        np.minimum(
            table[level, :-step], table[level, step:], out=table[level + 1, :-step]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )

"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class SpillWorkspace:
    """Spill settings. If ``folder`` is set, each array or queue keeps at most ``memory_bytes`` in memory.

    Spill files are anonymous, so they are cleaned up even if the task fails. ``block_size`` is the
    number of elements processed at a time.
    """

    folder: str | None = None
    memory_bytes: int = 16 << 20
    block_size: int = 1 << 15

    def array(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if ``folder`` is set and it exceeds ``memory_bytes``."""
        if self.folder is None or size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block_size, size))
            for start in range(0, size, self.block_size)
        )


class BucketQueue:
    """A monotone priority queue of tuples, stored as columns of an array whose first row is the key.

    Bucket (lane) ``i`` holds the keys in ``[bounds[i], bounds[i + 1])`` in insertion order. The spill
    file is append-only, and tuples are read back once, a run at a time.
    """

    def __init__(self, workspace: SpillWorkspace, bounds: np.ndarray):
        self.bounds = bounds
        self._workspace = workspace
        self._held_bytes = 0
        self._file = None
        self._lanes: list[deque] = [deque() for _ in bounds[1:]]

    def push(self, tuples: np.ndarray, in_front: bool = False) -> None:
        """Append tuples to their buckets, or prepend them if ``in_front``. They must be sorted by key."""
        offsets = np.searchsorted(tuples[0], self.bounds.astype(tuples.dtype))
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self.add_run(
                bucket, tuples[:, offsets[bucket] : offsets[bucket + 1]], in_front
            )

    def add_run(self, bucket: int, run: np.ndarray, in_front: bool = False) -> None:
        if (
            self._workspace.folder is None
            or self._held_bytes + run.nbytes <= self._workspace.memory_bytes
        ):
            self._held_bytes += run.nbytes
            entry = run.copy()
        else:
            self._file = self._file or tempfile.TemporaryFile(
                dir=self._workspace.folder
            )
            entry = (self._file.seek(0, 2), run.shape, run.dtype)
            self._file.write(run.tobytes())
        (self._lanes[bucket].appendleft if in_front else self._lanes[bucket].append)(
            entry
        )

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Remove and yield a bucket's tuples in blocks, including any pushed during iteration."""
        entries = self._lanes[bucket]
        while entries:
            runs, size = [], 0
            while entries and size < self._workspace.block_size:
                runs.append(self._load(entries.popleft()))
                size += runs[-1].shape[-1]
            yield np.concatenate(runs, axis=-1)

    def lanes(self) -> Iterator[tuple[int, tuple[int, int]]]:
        return enumerate(pairwise(self.bounds.tolist()))

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _load(self, entry: np.ndarray | tuple) -> np.ndarray:
        if isinstance(entry, np.ndarray):
            self._held_bytes -= entry.nbytes
            return entry
        offset, shape, dtype = entry
        run = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(run)
        return run

"""Deterministic per-row random values.

``rand(seed)`` depends on how rows are partitioned. Hashing the seed, a label and the row id
gives the same values on any cluster and after any retry; different labels give independent values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    get,
    lit,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates deterministic random values keyed by the ``row_id`` column."""

    seed: int
    row_id: Column | str

    def uniform(self, label: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        row_hash = xxhash64(lit(f"{self.seed}:{label}"), self.row_id)
        return shiftrightunsigned(row_hash, 11) / float(1 << 53)

    def pick(self, label: str, max_value: int) -> Column:
        """Return a random integer in [1, ``max_value``]; rounding makes both endpoints half as likely."""
        return round_to_integer(self.uniform(label) * (max_value - 1) + 1)

    def word(self, label: str, words: Sequence[str]) -> Column:
        """Sample one of ``words`` uniformly at random."""
        return word_at(words, floor(self.uniform(label) * len(words)) + 1)


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. A plain cast would truncate."""
    return rint(value).cast("bigint")


def word_at(words: Sequence[str], position: Column) -> Column:
    """Return the word at a 1-based position, or null if the position is out of range."""
    index = when(position.between(1, len(words)), position - 1).cast("int")
    return get(lit(list(words)), index)

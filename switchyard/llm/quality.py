"""Rule-based quality filtering with short-circuit evaluation.

A document is kept if no rule rejects it, so rule order affects cost but not which documents pass.
Each rule's cost and selectivity are profiled on a sample. The rules then run in descending order of
rejections per second, each on only the documents that passed the previous rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from switchyard.llm.rows import null_to_empty, pack_rows, unpack_rows
from switchyard.llm.texts import (
    GOLDEN_RATIO_64,
    SHINGLE_WORDS,
    Spans,
    TextBatch,
    counts_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from switchyard.llm.workers import (
    chunked_udf,
    iter_chunks,
    prepare_executors,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class TextMetrics:
    """Per-text metrics for a batch, computed lazily and cached."""

    texts: TextBatch

    def of_rows(self, rows: np.ndarray) -> TextMetrics:
        """Return the metrics for a subset of rows, reusing cached values."""
        texts = TextBatch.of(self.texts.to_arrow().take(rows))
        if words := vars(self.texts).get("words"):
            word_counts = np.diff(words.firsts)[rows]
            indices = concat_ranges(words.firsts[rows], word_counts)
            shifts = np.repeat(
                texts.offsets[:-1] - self.texts.offsets[rows], word_counts
            )
            spans = Spans(
                words.starts[indices] + shifts,
                words.ends[indices] + shifts,
                counts_to_offsets(word_counts),
            )
            vars(texts)["words"] = spans
        subset = TextMetrics(texts)
        vars(subset).update(
            {
                name: cached[rows]
                for name, cached in vars(self).items()
                if name != "texts"
            }
        )
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.texts.words.firsts)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total number of code points in words."""
        words = self.texts.words
        n_continuation_bytes = segment_sums(
            self.texts.data & 0xC0 == 0x80, self.texts.offsets
        )
        return (
            segment_sums(words.ends - words.starts, words.firsts) - n_continuation_bytes
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        is_symbol = np.logical_or.reduce(
            [self.texts.data == symbol for symbol in SYMBOLS]
        )
        return segment_sums(is_symbol, self.texts.offsets)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing a letter. All non-ASCII characters count as letters."""
        data, words = self.texts.data, self.texts.words
        non_letters = np.flatnonzero(((data | 32) - np.uint8(97) > 25) & (data < 128))
        # A word has no letters if all of its byte offsets appear in ``non_letters``.
        candidates = np.flatnonzero(np.isin(words.starts, non_letters, kind="table"))
        starts = words.starts[candidates]
        ends = words.ends[candidates]
        has_no_letters = (
            np.searchsorted(non_letters, ends) - np.searchsorted(non_letters, starts)
            == ends - starts
        )
        return self.n_words - np.diff(
            np.searchsorted(candidates[has_no_letters], words.firsts)
        )

    @cached_property
    def n_echo_words(self) -> np.ndarray:
        """Number of words identical to the preceding word."""
        words = self.texts.words
        hashes = self.texts.hashes(words)
        equals_previous = np.zeros(len(hashes) + 1, bool)
        equals_previous[1:-1] = hashes[1:] == hashes[:-1]
        equals_previous[words.firsts] = False
        return segment_sums(equals_previous, words.firsts)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines (lines with at least one word)."""
        return np.diff(self._lines().firsts)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        spans = self._lines()
        data = self.texts.data.tobytes()
        lines = [
            data[start:end]
            for start, end in zip(spans.starts.tolist(), spans.ends.tolist())
        ]
        offsets = spans.firsts.tolist()
        distinct_counts = [
            len(set(lines[start:end])) for start, end in zip(offsets, offsets[1:])
        ]
        return np.diff(spans.firsts) - np.array(distinct_counts, np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by 5-grams that repeat within the text, including first occurrences."""
        hashes, offsets = self.texts.shingles()
        text_indices = owners(offsets)
        hashes += text_indices.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(hashes)
        duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
        repeated = order[np.concatenate([duplicates, duplicates + 1])]
        first_words = (
            repeated + (self.texts.words.firsts - offsets)[text_indices[repeated]]
        )
        covered = np.zeros(len(self.texts.words.starts), bool)
        for word_offset in range(SHINGLE_WORDS):
            covered[first_words + word_offset] = True
        return segment_sums(covered, self.texts.words.firsts)

    def _lines(self) -> Spans:
        newlines = np.flatnonzero(self.texts.data == ord("\n"))
        starts = np.sort(np.concatenate([self.texts.offsets[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([self.texts.offsets[1:], newlines]))
        word_starts = self.texts.words.starts
        has_words = np.searchsorted(word_starts, ends) > np.searchsorted(
            word_starts, starts
        )
        return Spans(
            starts[has_words],
            ends[has_words],
            np.searchsorted(starts[has_words], self.texts.offsets),
        )


@dataclass(frozen=True)
class QualityRule:
    """A named quality check. ``rejects`` returns a boolean mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's cost and rejection rate, measured in isolation on a sample."""

    rule: QualityRule
    seconds_per_document: float
    rejected_share: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejected_share / max(self.seconds_per_document, 1e-12)


BASE_RULES = (
    QualityRule("too_few_words", lambda m: m.n_words < 10),
    QualityRule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
# Adapted from Rae et al. (2021), omitting the English-specific rules.
STANDARD_RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
    ),
    QualityRule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    QualityRule("few_letters", lambda m: 100 * m.n_letter_words < 60 * m.n_words),
    QualityRule(
        "repeated_lines",
        lambda m: (m.n_dup_lines > 1) & (100 * m.n_dup_lines > 30 * m.n_lines),
    ),
    QualityRule("echoed_words", lambda m: 100 * m.n_echo_words > 30 * m.n_words),
)


def profile_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_rows: int = 2000,
    text_column: str = "text",
) -> list[RuleProfile]:
    """Profile the rules on about ``sample_rows`` documents and sort by descending rejections per second.

    Ties, such as between rules that reject nothing, are broken by lowest cost. If the input is
    empty, the original rule order is preserved.
    """
    prepare_executors(documents.sparkSession)

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for column in (
            batch[0][rows] for batch in batches for rows in iter_chunks(batch[0])
        ):
            measurements = []
            for index, rule in enumerate(rules):
                metrics = TextMetrics(TextBatch.of(column))
                start_time = time.thread_time()
                n_rejected = int(rule.rejects(metrics).sum())
                seconds = time.thread_time() - start_time
                measurements.append(
                    dict(
                        rule=index,
                        seen=len(column),
                        rejected=n_rejected,
                        seconds=seconds,
                    )
                )
            yield pa.RecordBatch.from_pylist(measurements)

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    rule_stats = (
        documents.sample(fraction, seed=0)
        .select(null_to_empty(text_column))
        .mapInArrow(
            profile_partition, "rule long, seen long, rejected long, seconds double"
        )
        .groupBy("rule")
        .agg(expr("sum(seconds) / sum(seen)"), expr("sum(rejected) / sum(seen)"))
    )
    stats_by_rule = {index: stats for index, *stats in rule_stats.collect()}
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(index, (0, 0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejections_per_second,
            profile.seconds_per_document,
        ),
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each ``TextMetrics`` metric listed in ``report``.

    Sampling only determines the rule order, and therefore which rule ``rejected_by`` reports when a
    document fails several. Each document is evaluated independently and in full. Null or empty text
    has no words, so the standard rules reject it. Reported metrics are also computed for rejected
    documents, so they don't benefit from short-circuiting.
    """
    ordered_rules = [
        profile.rule
        for profile in profile_rules(documents, rules, sample_rows, text_column)
    ]

    def evaluate_batch(column: pa.Array) -> pa.Array:
        metrics = TextMetrics(TextBatch.of(column))
        reported_metrics = {name: getattr(metrics, name) for name in report}
        return to_struct_array(
            **reported_metrics,
            rejected_by=find_first_failed_rule(metrics, ordered_rules),
        )

    return_type = ", ".join(
        [*(f"{name} long" for name in report), "rejected_by string"]
    )
    result = chunked_udf(documents.sparkSession, evaluate_batch, return_type)(
        null_to_empty(text_column)
    )
    return unpack_rows(
        pack_rows(documents, verdict=result),
        **{name: col("verdict")[name] for name in (*report, "rejected_by")},
        kept=col("verdict.rejected_by").isNull(),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by ``evaluate_quality``, with only their original columns."""
    return unpack_rows(
        evaluate_quality(pack_rows(documents, text=col(text_column)), rules).where(
            "kept"
        )
    )


def find_first_failed_rule(
    metrics: TextMetrics, rules: Sequence[QualityRule]
) -> pa.Array:
    """Return the name of the first rule each text fails, or null. Rejected texts skip the remaining rules."""
    rejected_by = np.full(len(metrics.texts), None, object)
    passing_rows = np.arange(len(rejected_by))
    for rule in rules:
        rejected = rule.rejects(metrics)
        rejected_by[passing_rows[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            passing_rows = passing_rows[~rejected]
            metrics = metrics.of_rows(np.flatnonzero(~rejected))
    return pa.array(rejected_by, pa.string())

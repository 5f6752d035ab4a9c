"""Exact substring deduplication with sharded suffix arrays (Lee et al., 2022).

A *window* is a byte string of the given length, and its *anchor* is its minimizer: the minimum hash
of its shorter substrings. Equal windows have equal anchors, so splitting texts into segments of
windows with the same anchor and partitioning by it puts all duplicates in the same shard. Each shard
is suffix-sorted by ``induced_sorting``. Adjacent suffixes whose longest common prefix (LCP) covers a
full window are duplicates.

Segments are first counted by hash to reduce the data to sort. Those whose anchor occurs only once
cannot contain a duplicate and are dropped, and identical segments are deduplicated. Segments of a
hot anchor, one too frequent for a single shard, are split again using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
)

from switchyard.llm.induced_sorting import PADDING, iter_sorted_suffixes
from switchyard.llm.rows import (
    document_key,
    packed_field,
    null_to_empty,
    pack_rows,
    hint_shuffle_join,
    unpack_rows,
)
from switchyard.llm.spill import BucketQueue, SpillWorkspace
from switchyard.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    segment_positions,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from switchyard.llm.workers import CHUNK_BYTES, prepare_executors
from switchyard.sources.scratch import (
    get_application_folder,
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
)


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = 4 << 20,
    workspace: SpillWorkspace | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents with their removed ``spans`` (``start``, ``end``) and ``kept_bytes``.

    A byte of UTF-8 text is removed if it is part of a substring of ``length`` bytes that also occurs
    elsewhere in the input, including in the same document or overlapping itself. Every occurrence is
    removed, so duplicate rows of at least ``length`` bytes lose all their text. Substrings never cross
    documents. Spans are maximal and sorted; they may split a character, so ``kept_bytes`` is binary.

    By default a shard spills to the shared folder if that is a mounted disk. On HDFS or an object
    store it stays in memory, at roughly 30x its size, unless ``workspace`` specifies a spill folder.
    """
    if length < 1 or shard_bytes < 1:
        raise ValueError("length and shard_bytes must be positive")
    spark = documents.sparkSession
    prepare_executors(spark)
    if workspace is None:
        scheme, _, path = get_application_folder(spark).partition(":")
        workspace = SpillWorkspace(path if scheme == "file" else None)
    keyed_df = pack_rows(documents, key=document_key(id_column, text_column))
    text_bytes = null_to_empty(packed_field(text_column)).cast("binary")
    with freeing_shuffles(spark):
        search = _SubstringSearch(length, 3 * length // 4 + 1, shard_bytes, workspace)
        spans = materialize(
            _merge_overlapping_spans(
                search.repeated_spans(keyed_df.select("key", text_bytes.alias("data")))
            )
        )

    joined_df = keyed_df.join(hint_shuffle_join(spans), "key", "left").withColumns(
        {"spans": coalesce("spans", array())}
    )
    # Use explode to evaluate the bytes once; a projection would copy them for every span.
    joined_df = joined_df.withColumn("data", explode(array(text_bytes)))
    kept_parts_expr = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(data))),
        (start, end) -> string(substring(data, start + 1, end - start)))"""
    return unpack_rows(
        joined_df,
        spans=col("spans"),
        kept_bytes=array_join(expr(kept_parts_expr), "").cast("binary"),
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("apart", col("start") > max_previous_end)
    runs = runs.withColumn("run", count_if("apart").over(window)).groupBy("key", "run")
    merged = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("key").agg(sort_array(collect_list("span")).alias("spans"))


@dataclass(frozen=True)
class _SubstringSearch:
    """Duplicate window search. ``reach`` is the number of candidate anchor substrings per window."""

    length: int
    reach: int
    shard_bytes: int
    workspace: SpillWorkspace

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return spans (``key``, ``start``, ``end``) covering exactly the duplicate windows in ``data``."""
        segment_schema = (
            "start long, size int, anchor long, digest long, periodic boolean"
        )
        segments = materialize(
            texts.mapInArrow(
                self._cut, f"{texts.select('key').schema.toDDL()}, {segment_schema}"
            )
        )
        anchors = segments.groupBy("anchor").agg(
            expr("count(*) > 1 OR any(periodic) AS recurs")
        )
        candidates = materialize(
            segments.join(
                hint_shuffle_join(materialize(anchors.where("recurs"))),
                "anchor",
                "semi",
            )
        )
        distinct_segments = materialize(
            candidates.groupBy("anchor", "digest", "size", "periodic").agg(
                count("*").alias("copies"),
                F.min(struct("key", "start")).alias("example"),
            )
        )
        # An anchor needs suffix sorting if a segment with no exact duplicate may contain duplicate windows.
        needs_sort_expr = (
            "min(copies) = 1 AND (count(*) > 1 OR any(periodic)) AS undecided"
        )
        is_hot_expr = f"{self.reach} > 1 AND sum(size) > {self.shard_bytes} AS hot"
        anchor_stats = distinct_segments.groupBy("anchor").agg(
            F.sum("size").alias("bytes"), expr(needs_sort_expr), expr(is_hot_expr)
        )
        anchor_stats, metrics = materialize_with_metrics(
            anchor_stats.where("undecided"),
            hot=count_if("hot"),
            bytes=expr("sum(IF(hot, 0, bytes))"),
        )
        segments_to_sort = distinct_segments.join(anchor_stats, "anchor").select(
            "anchor", "digest", "size", "hot", "example.*"
        )
        segment_data = materialize(
            segments_to_sort.join(texts.dropDuplicates(["key"]), "key").selectExpr(
                "struct(anchor, digest) AS key",
                "substring(data, start + 1, size) AS data",
                "hot",
            )
        )

        num_shards = math.ceil((metrics["bytes"] or 0) / self.shard_bytes)
        num_shards = max(num_shards, texts.sparkSession.sparkContext.defaultParallelism)
        sharded_df = segment_data.where("NOT hot").repartition(num_shards, "key.anchor")
        matched_spans = sharded_df.mapInArrow(
            self._sort_shard,
            "key struct<anchor long, digest long>, start long, end long",
        )
        if metrics["hot"]:
            refined_search = replace(self, reach=max(1, self.reach // 8))
            matched_spans = matched_spans.union(
                refined_search.repeated_spans(segment_data.where("hot").drop("hot"))
            )
        exact_duplicates = distinct_segments.where("copies > 1").selectExpr(
            "anchor", "digest", "0L AS first", "bigint(size) AS last"
        )
        relative_spans = materialize(
            exact_duplicates.union(matched_spans.select("key.*", "start", "end"))
        )
        occurrences = candidates.join(relative_spans, ["anchor", "digest"])
        return occurrences.selectExpr(
            "key", "start + first AS start", "start + last AS end"
        ).distinct()

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBatch.of(batch["data"])
            for chunk_start in range(0, len(texts.data) - self.length + 1, CHUNK_BYTES):
                chunk = texts.data[
                    chunk_start : chunk_start + CHUNK_BYTES + self.length - 1
                ]
                row_indices, starts, sizes, anchors, is_periodic = self._segments(
                    chunk, texts.offsets - chunk_start
                )
                buffer = chunk.data
                digests = [
                    xxhash.xxh3_64_intdigest(buffer[start : start + size])
                    for start, size in zip(starts.tolist(), sizes.tolist())
                ]
                columns = {
                    "key": batch["key"].take(row_indices),
                    "start": chunk_start + starts - texts.offsets[row_indices],
                    "size": sizes.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "periodic": is_periodic,
                }
                yield pa.record_batch(columns)

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split each text into segments of up to ``reach`` consecutive windows with the same anchor.

        A segment is periodic if its anchor occurs twice in it, so it may contain duplicates internally.
        """
        hashes = _substring_hashes(data, self.length - self.reach + 1)
        anchors = _reduce_sliding_windows(hashes, 1, self.reach, np.minimum)
        is_start = run_start_mask(anchors)
        boundaries = np.concatenate([offsets, offsets - self.length + 1])
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        segments_per_run = -(-np.diff(starts, append=len(is_start)) // self.reach)
        starts = (
            np.repeat(starts, segments_per_run)
            + segment_positions(segments_per_run) * self.reach
        )
        last_windows = np.append(starts[1:], len(is_start)) - 1
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.length <= offsets[row_indices + 1]
        row_indices = row_indices[in_bounds]
        starts = starts[in_bounds]
        last_windows = last_windows[in_bounds]
        anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
        is_periodic = np.searchsorted(anchor_positions, last_windows) > np.searchsorted(
            anchor_positions, starts
        )
        return (
            row_indices,
            starts,
            last_windows - starts + self.length,
            anchors[starts],
            is_periodic,
        )

    def _sort_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, offsets, text, is_window_start = self._lay_out(batches)
        # Suffixes starting with the same window are adjacent, ignoring windows that cross a segment's end.
        is_duplicate = self.workspace.array(len(text), bool)
        last_group_id = 0
        last_window = np.array([[-1], [0]])
        for positions, lcp in iter_sorted_suffixes(text, self.length, self.workspace):
            group_ids = last_group_id + np.cumsum(lcp < self.length)
            window_indices = np.flatnonzero(is_window_start.take(positions))
            windows = np.hstack(
                [last_window, [group_ids[window_indices], positions[window_indices]]]
            )
            matches = np.flatnonzero(windows[0, 1:] == windows[0, :-1])
            is_duplicate[windows[1, matches] + 1] = is_duplicate[
                windows[1, matches + 1] + 1
            ] = True
            last_group_id = group_ids[-1]
            last_window = windows[:, -1:]

        # ``is_duplicate`` is shifted by one so that np.diff also detects a run starting at position 0.
        boundaries = np.zeros(0, int)
        for block in self.workspace.blocks(offsets[-1] + 1):
            changes = block.start + np.flatnonzero(
                np.diff(is_duplicate[block.start : block.stop + 1])
            )
            boundaries = np.append(boundaries[len(boundaries) & ~1 :], changes)
            starts, ends = boundaries[: len(boundaries) & ~1].reshape(-1, 2).T
            if len(row_indices := np.searchsorted(offsets, starts, "right") - 1):
                spans = (
                    starts - offsets[row_indices],
                    ends - offsets[row_indices] + self.length - 1,
                )
                yield pa.record_batch(
                    [keys.take(row_indices), *spans], ["key", "start", "end"]
                )

    def _lay_out(self, batches: Iterator[pa.RecordBatch]) -> tuple:
        """Return the segments' keys, offsets and concatenated bytes, and a mask of valid window starts."""
        keys, sizes = [], [np.zeros(0, int)]
        with closing(BucketQueue(self.workspace, np.arange(2))) as queue:
            for batch in batches:
                # A separator byte after each segment keeps windows of different segments from being adjacent.
                texts = TextBatch.of(batch["data"])
                padded = np.zeros((2, len(texts.data) + len(texts)), np.uint8)
                starts, lengths = texts.offsets[:-1] + np.arange(len(texts)), np.diff(
                    texts.offsets
                )
                padded[0] = np.insert(texts.data, texts.offsets[1:], 0)
                padded[1, concat_ranges(starts, lengths - self.length + 1)] = True
                queue.add_run(0, padded)
                keys.append(pa.concat_arrays([batch["key"]]))
                sizes.append(lengths + 1)
            offsets, write_offset = counts_to_offsets(np.concatenate(sizes)), 0
            buffer = self.workspace.array(
                2 * (offsets[-1] + PADDING), np.uint8
            ).reshape(2, -1)
            for block in queue.drain(0):
                buffer[:, write_offset : write_offset + block.shape[1]] = block
                write_offset += block.shape[1]
        return keys and pa.concat_arrays(keys), offsets, *buffer


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left * GOLDEN_RATIO_64
        return (product ^ product >> np.uint64(29)) + right

    block_bytes = min(size, 8)
    uint64_view = np.ndarray(
        len(data) - block_bytes + 1,
        "<u8",
        np.append(data, np.zeros(8, np.uint8)),
        strides=(1,),
    )
    return mix64(
        _reduce_sliding_windows(
            uint64_view & np.uint64((1 << 8 * block_bytes) - 1),
            block_bytes,
            size,
            combine_hashes,
        )
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values

"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case after an aggregation or deduplication. ``lookup_join`` salts hot keys instead.

Hot keys are detected by sampling. Where a function takes ``keys_from``, it is a DataFrame that is
cheaper to scan than the input and has a similar key distribution, such as the source table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from switchyard.operators.frames import create_literal_df

# Session config for the maximum rows of one key per task. Overrides the heuristic below.
SLICE_ROWS_SETTING = "spark.switchyard.sliceRows"

_MIN_SLICE_ROWS = 20_000
_MAX_SLICE_ROWS = 4_000_000
_SLICES_PER_CORE = 4
_SAMPLED_ROWS_PER_SLICE = 40

# Maximum number of slices per input. Bounds the size of everything collected or broadcast.
_MAX_SLICES = 20_000

# Operators that share a shuffle each hold the task's rows in memory at the same time.
_CLUSTERED_TASK_ROWS = 250_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20

# Hot keys, most frequent first, each with the number of tasks it needs.
HotKeys = list[tuple[dict, int]]


class _SkewEstimate(NamedTuple):
    """The estimated row count, and the hot keys for each set of key columns."""

    total_rows: int
    hot: list[HotKeys]


def target_slice_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the target rows per task for ``total_rows``, balancing task overhead and parallelism."""
    configured_rows = spark.conf.get(SLICE_ROWS_SETTING, None)
    balanced_rows = total_rows // (
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    target_rows = (
        int(configured_rows)
        if configured_rows
        else min(max(balanced_rows, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    )
    return max(target_rows, math.ceil(total_rows / _MAX_SLICES))


def target_partition_count(spark: SparkSession, total_rows: int) -> int:
    """Return the partition count for ``total_rows``, assuming a task buffers several copies of its rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_rows / _CLUSTERED_TASK_ROWS),
    )


def sample_fraction(rows_per_slice: int) -> float:
    """Return the sampling fraction for estimating the boundaries of slices of the given size."""
    return min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_slice)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Return the keys that exceed the per-task row target, most frequent first, with their task counts.

    The estimates come from a sample. They affect only how work is distributed, never the results.
    """
    return _estimate_skew(rows, (tuple(keys),)).hot[0]


def repartition_unless_skewed(
    rows: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition the rows by ``keys``, unless there is a hot key.

    Downstream deduplication, joins, windows and aggregations on those keys then share a single
    shuffle. With a hot key, each shuffles separately, so duplicates are collapsed map-side first.

    The partition count is based on the row count. AQE would use compressed bytes, which expand
    twentyfold in a chain of hash tables and sorts. DataFrames with the same ``keys_from`` are
    co-partitioned, so joining them needs no further shuffle.
    """
    total_rows, (hot,) = _estimate_skew(keys_from or rows, (tuple(keys),))
    return (
        rows
        if hot
        else rows.repartition(
            target_partition_count(rows.sparkSession, total_rows), *keys
        )
    )


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
) -> list[DataFrame]:
    """Split into the unshuffled hot-key rows, if any, followed by the rest repartitioned by ``keys``.

    Each key is in exactly one split, so per-key operations can process the splits independently.
    The rest of the table then keeps its small partitions despite a hot key.
    """
    total_rows, (hot,) = _estimate_skew(keys_from or rows, (tuple(keys),))
    if not hot:
        return [repartition_unless_skewed(rows, keys, keys_from)]
    hot_keys_df = broadcast(_build_hot_keys_df(keys_from or rows, keys, hot))
    is_hot = struct(*keys) == col("_hot")
    unskewed_df = rows.join(hot_keys_df, is_hot, "anti").repartition(
        target_partition_count(rows.sparkSession, total_rows), *keys
    )
    return [rows.join(hot_keys_df, is_hot, "semi"), unskewed_df]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per join key (left, inner, semi or anti).

    Spark broadcasts the table if it is small enough. Otherwise, each hot key is salted across
    several tasks and only that key's lookup row is replicated.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _salted_join(
        rows,
        table,
        keys,
        how,
        [] if can_broadcast(table) else hot_keys(keys_from or rows, keys),
    )


def lookup_join_all(rows: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Left ``lookup_join`` each table on its first column, detecting all hot keys in one pass."""
    key_sets = tuple(
        (table.columns[0],) for table in tables if not can_broadcast(table)
    )
    hot_by_key_set = (
        dict(zip(key_sets, _estimate_skew(rows, key_sets).hot)) if key_sets else {}
    )
    for table in tables:
        join_key = table.columns[0]
        rows = _salted_join(
            rows, table, [join_key], "left", hot_by_key_set.get((join_key,), [])
        )
    return rows


def rows_with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``. Nulls never match."""
    return lookup_join(
        bloom_prefilter(rows, keys),
        keys.distinct(),
        keys.columns,
        "semi",
        keys_from=rows,
    ).select(*rows.columns)


def rows_without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys``, returning the complement of ``rows_with_keys``."""
    return lookup_join(rows, keys.distinct(), keys.columns, "anti").select(
        *rows.columns
    )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, always: bool = False
) -> DataFrame:
    """Return a superset of ``rows_with_keys``, to reduce the shuffle in the exact join that follows.

    The Bloom filter has a bounded size, so its false positive rate grows with the number of keys.
    Unless ``always`` is set, it is skipped when the keys themselves can be broadcast.
    """
    should_filter = _key_types_match(rows, keys) and (always or not can_broadcast(keys))
    return _join_bloom_filter(rows, keys, "semi") if should_filter else rows


def stored_rows_without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``rows_without_keys``, for input that is cheap to scan twice. Shuffles only Bloom filter matches."""
    if not _key_types_match(rows, keys) or can_broadcast(keys):
        return rows_without_keys(rows, keys)
    false_positives_df = lookup_join(
        _join_bloom_filter(rows, keys, "semi"),
        keys.distinct(),
        keys.columns,
        "anti",
        keys_from=rows,
    )
    return _join_bloom_filter(rows, keys, "anti").unionByName(false_positives_df)


def can_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the auto-broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _key_types_match(rows: DataFrame, keys: DataFrame) -> bool:
    """Check that key types match. Different types hash differently, causing Bloom filter false negatives."""
    return set(keys.dtypes) <= set(rows.dtypes)


def _join_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = xxhash64(*keys.columns)

    def bit_mask(offset: int) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, offset).bitwiseAND(63),
        )

    word_index = pmod(key_hash, lit(_SIEVE_WORDS))
    mask = bit_mask(52).bitwiseOR(bit_mask(58))
    bloom_df = (
        keys.dropna()
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    return rows.join(
        broadcast(bloom_df),
        (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _build_hot_keys_df(rows: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    return create_literal_df(
        rows.sparkSession,
        ({"_hot": key, "_salts": salt_count} for key, salt_count in hot),
        f"_hot {rows.select(*keys).schema.simpleString()}, _salts int",
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return rows.join(table, keys, how)

    hot_keys_df = _build_hot_keys_df(rows, keys, hot)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys_df), struct(*keys) == col("_hot"), "left"
        )
        return joined_df.selectExpr(*df.columns, f"{salt_sql} AS _salt")

    # Salting by source partition id spreads even identical rows, and is stable across task retries.
    left_df = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
    right_df = add_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")


@lru_cache(maxsize=64)
def _estimate_skew(
    rows: DataFrame, key_sets: tuple[tuple[str, ...], ...]
) -> _SkewEstimate:
    """Estimate skew for all key sets in one pass. Cached, as a job's steps often need the same estimate."""
    spark = rows.sparkSession
    fraction = sample_fraction(target_slice_rows(spark))
    sample_df = rows.select(*dict.fromkeys(chain(*key_sets))).sample(fraction, seed=0)
    # The first entry counts all rows. Each key set can have at most _MAX_SLICES hot keys.
    entries = array(lit(""), *(to_json(struct(*keys)) for keys in key_sets))
    top_keys = (
        sample_df.select(posexplode(entries).alias("entry", "key"))
        .groupBy("entry", "key")
        .agg((count("*") / fraction).alias("size"))
        .where(col("size") > target_slice_rows(spark))
        .orderBy(desc("size"), "entry", "key")
        .take(1 + len(key_sets) * _MAX_SLICES)
    )
    hot_by_key_set: list[HotKeys] = [[] for _ in key_sets]
    total_rows = int(top_keys[0]["size"]) if top_keys else 0
    threshold = target_slice_rows(spark, total_rows)
    for entry_index, key_json, row_count in top_keys[1:]:
        if row_count > threshold:
            hot_by_key_set[entry_index - 1].append(
                (json.loads(key_json), math.ceil(2 * row_count / threshold))
            )
    return _SkewEstimate(total_rows, hot_by_key_set)

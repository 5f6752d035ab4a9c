"""Test that the skew-handling operators split hot keys without changing results."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, collect_list, count, desc, expr, last, zeroifnull

from switchyard.operators import skew
from switchyard.operators.folding import busy_keys, fold_in_order
from switchyard.operators.medians import exact_medians
from switchyard.operators.ordering import is_descending, number_rows, rank_rows
from switchyard.operators.skew import hot_keys, lookup_join, lookup_join_all
from switchyard.operators.slices import SLICE_COLUMN
from switchyard.operators.windows import (
    RunningMax,
    NearestNonNull,
    RunningSum,
    ordered_groups,
)
from switchyard.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return 600 rows: a third have the key "hub", a sixth a null key, and many a null value."""
    rng = random.Random(5)
    keys = ["hub"] * 200 + [None] * 100 + [f'к"{rng.randrange(60)}' for _ in range(300)]
    rng.shuffle(keys)
    records = [
        (key, n, rng.choice([None, rng.randrange(-5, 20)]))
        for n, key in enumerate(keys)
    ]
    return materialize(
        spark.createDataFrame(records, "key string, id long, value long")
    )


def test_hot_key_detection_includes_null_keys(rows):
    assert [key for key, _ in hot_keys(rows, ["key"])] == [{"key": "hub"}, {}]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, how):
    lookup_df = rows.where("id % 2 = 0").groupBy("key").count()
    joined_df = lookup_join(rows, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


def test_each_lookup_is_salted_on_its_own_join_key(rows):
    lookup_dfs = [
        rows.groupBy(key).agg(count("*").alias(f"per_{key}"))
        for key in ("key", "value")
    ]
    joined_df = lookup_join_all(rows, lookup_dfs)
    assert all(
        "_salt" in line
        for line in get_physical_plan(joined_df).splitlines()
        if "SortMergeJoin" in line
    )
    assert_same_rows(
        joined_df,
        rows.join(lookup_dfs[0], "key", "left").join(lookup_dfs[1], "value", "left"),
    )


def test_split_isolates_hot_keys_and_repartitions_other_rows(rows, monkeypatch):
    monkeypatch.setattr(skew, "_CLUSTERED_TASK_ROWS", 10)
    hot_df, other_df = skew.split_by_hot_keys(rows, ["key"])
    hot_rows = collect_tuples(hot_df)
    other_rows = collect_tuples(other_df)
    assert_same_rows(hot_rows + other_rows, rows)
    isolated_keys = {key for key, _, _ in hot_rows}
    assert {"hub", None} <= isolated_keys and isolated_keys.isdisjoint(
        key for key, _, _ in other_rows
    )
    assert other_df.rdd.getNumPartitions() >= 60


def test_sliced_window_partition_count_scales_with_input_size(rows, monkeypatch):
    monkeypatch.setattr(skew, "_CLUSTERED_TASK_ROWS", 10)
    groups = ordered_groups(rows, ["key"], ["id"])
    assert (
        groups.sliced
        and groups.before(earlier=RunningSum("1")).rows.rdd.getNumPartitions() >= 60
    )


def test_median_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "_CLUSTERED_TASK_ROWS", 10)
    medians_df = exact_medians(
        spark.range(300).selectExpr("id div 3 AS key", "id AS value"), ["key"], "value"
    )
    assert get_physical_plan(medians_df).count("Exchange") == 1
    assert medians_df.rdd.getNumPartitions() >= 30
    assert_same_rows(
        medians_df,
        [(key, 3, 3 * key, 3 * key + 1.0, 3 * key + 2) for key in range(100)],
    )


def test_hot_group_slice_size_is_bounded(rows):
    sliced_df = ordered_groups(rows, ["key"], ["id"]).rows_with_slices
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        <= 24
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_plain_window(rows, backwards):
    groups = ordered_groups(rows, ["key"], ["value", "id"])
    add_aggregates = groups.after if backwards else groups.before
    result = add_aggregates(
        total=RunningSum("value"),
        most=RunningMax("id"),
        near=NearestNonNull("IF(id % 40 = 0, id, NULL)"),
    )
    order = map(desc if backwards else asc, ["value", "id"])
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "*",
        zeroifnull(F.sum("value").over(window)).alias("total"),
        F.max("id").over(window).alias("most"),
        last(expr("IF(id % 40 = 0, id, NULL)"), True).over(window).alias("near"),
    )
    assert_same_rows(result.rows, expected_df)


@pytest.mark.parametrize("column", ["key", "value"])
@pytest.mark.parametrize("descending", [False, True])
def test_ranks_and_row_numbers_match_global_sort(rows, column, descending):
    index = rows.columns.index(column)
    sorted_by_id = sorted(collect_tuples(rows), key=lambda row: row[1])
    sorted_rows = sorted(
        sorted_by_id,
        key=lambda row: (row[index] is None, row[index]),
        reverse=descending,
    )
    values = [row[index] for row in sorted_rows]

    numbered_df = number_rows(
        rows.repartition(7), [column], "n", descending, ["id"], after=10
    )
    assert collect_tuples(numbered_df) == [
        (*row, n) for n, row in enumerate(sorted_rows, start=11)
    ]
    ranked_rows = collect_tuples(rank_rows(rows, [column], "rank", descending))
    assert [row[index] for row in ranked_rows] == values
    assert_same_rows(
        ranked_rows, [(*row, values.index(row[index]) + 1) for row in sorted_rows]
    )


def test_sort_shuffles_once_and_avoids_single_partition(rows):
    plan = get_physical_plan(number_rows(rows, ["value"], "n", ties_by=["id"]))
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan
    assert "rangepartitioning" not in plan


def test_invalid_sort_direction_is_rejected():
    assert is_descending("DESC") and not is_descending("ascending")
    with pytest.raises(ValueError, match="direction"):
        is_descending("sideways")


def test_medians_are_exact(rows):
    grouped_df = rows.dropna(subset="value").groupBy("key").agg(collect_list("value"))
    expected = [
        (key, len(values), min(values), float(statistics.median(values)), max(values))
        for key, values in collect_tuples(grouped_df)
    ]
    assert_same_rows(exact_medians(rows, ["key"], "value"), expected)


def test_fold_is_exact_when_state_depends_on_full_history(rows):
    events_df = (
        rows.where("id < 150 AND key IS NOT NULL")
        .fillna(0)
        .selectExpr("*", "struct(1L AS h) start")
    )
    step_exprs = {
        "mixed": "before.h * 31 + event.value",
        "after": "struct(pmod(mixed, 1000003) AS h)",
    }
    folded_df = fold_in_order(
        events_df, "key", ["id"], step_exprs, busy_keys(events_df, "key")
    )

    states, expected = {}, []
    for key, event_id, value in collect_tuples(events_df.drop("start").orderBy("id")):
        states[key] = (states.get(key, 1) * 31 + value) % 1000003
        expected.append((event_id, states[key]))
    assert_same_rows(folded_df.select("id", "after.h"), expected)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_filter_preserves_join_results_even_when_saturated(
    rows, monkeypatch, words
):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    keys_df = materialize(rows.where("id % 10 = 0").select("key", "value"))
    for filter_fn, how in [
        (skew.rows_with_keys, "semi"),
        (skew.stored_rows_without_keys, "anti"),
    ]:
        assert_same_rows(
            filter_fn(rows, keys_df),
            rows.join(keys_df, keys_df.columns, how).select(*rows.columns),
        )


def test_bloom_filter_drops_unmatched_rows_and_tolerates_key_type_mismatch(spark, rows):
    keys_df = spark.range(30)
    assert skew.bloom_prefilter(rows, keys_df).count() == 30
    assert skew.rows_with_keys(rows, keys_df.selectExpr("int(id) AS id")).count() == 30

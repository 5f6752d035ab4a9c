"""Traffic metrics from mergeable sketches, which stay small regardless of station volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from switchyard.functions.times import month_label, seconds_between
from switchyard.operators.calls import timed_stops
from switchyard.operators.skew import lookup_join
from switchyard.sources.dataset import Source, open_dataset, publish_table

# 2^13 HLL registers give a 1.2% standard error in at most 8 KB; low cardinalities are nearly exact.
_DISTINCT_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# Frequent-item sketches are pre-aggregated into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def approx_trains_calling(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct trains stopping at each station, per month and for ``all`` months.

    One HyperLogLog sketch per station and month is published to ``train_sketches``. All estimates
    come from these sketches, which can also be merged for any other range of months.
    """
    dataset = open_dataset(spark, source)
    stops_df = (
        dataset["route_data"].select("route_id", "station_id", "arrival_time").dropna()
    )
    route_trains_df = (
        dataset["routes"].select("route_id", "train_id").dropna().distinct()
    )
    monthly_df = (
        lookup_join(stops_df, route_trains_df, "route_id", "inner")
        .groupBy("station_id", month_label(col("arrival_time")).alias("period"))
        .agg(hll_sketch_agg("train_id", _DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    published_df = publish_table("train_sketches", monthly_df, output)
    overall_df = published_df.groupBy("station_id").agg(
        lit("all"), hll_union_agg("sketch")
    )
    return published_df.union(overall_df).selectExpr(
        "station_id", "period", "hll_sketch_estimate(sketch) AS trains_estimate"
    )


def approx_dwell_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile dwell time at each station."""
    dwell_seconds = seconds_between("arrival_time", "departure_time")
    return (
        timed_stops(open_dataset(spark, source)["route_data"])
        .groupBy("station_id")
        .agg(
            count("*").alias("total_stops"),
            percentile_approx(
                dwell_seconds, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "station_id",
            "total_stops",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def frequent_stop_stations(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find the stations that account for at least ``min_share`` of all stops, in a single pass.

    The count error is under a tenth of that share. There are no false negatives, but stations
    below the share by less than a third of it may also be returned.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total row count.
    max_items_tracked = math.ceil(35 / min_share)
    threshold = 0.8 * min_share
    stops_df = open_dataset(spark, source)["route_data"].select("station_id").dropna()
    partial_sketches_df = (
        stops_df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(station_id, {max_items_tracked}) AS sketch"),
            expr("count(*) AS stops"),
        )
    )
    # Combining sketches fails on empty input; grouping by a constant returns no rows instead.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(stops) AS all_stops"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})"
    return (
        merged_df.selectExpr("all_stops", f"inline({top_k_expr})")
        .where(col("count") >= threshold * col("all_stops"))
        .selectExpr("item AS station_id", "count AS stops_estimate", "all_stops")
    )

"""Detect routes that satisfy the constraints but are outliers within their peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr, greatest, least

from switchyard.functions.times import seconds_between
from switchyard.operators.median_model import MedianModel
from switchyard.operators.ordering import rank_rows
from switchyard.plans.learning.features import get_routes_with_train_type
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize

_PEER_GROUP_KEYS = (
    ("measure", "departure_station_id", "arrival_station_id", "train_type_id"),
    ("measure", "train_type_id"),
    ("measure",),
)
_MIN_PEERS = 4

# Deviations are roughly log ratios. The cap limits how much outliers inflate the spread, and the
# floor prevents small deviations from getting huge scores in a perfectly regular timetable.
_DEVIATION_CAP = 1.0
_MIN_SPREAD = 0.05


def schedule_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Rank routes with a positive duration by anomaly score, highest first, to find likely typos.

    A route's journey time, time to the first stop and from the last, longest dwell time and stop
    count are each compared with the median of its peer group: routes with the same endpoints and
    train type or, if there are too few, all routes of that type. ``score`` is the route's largest
    deviation as a multiple of the typical deviation; ``measure``, ``observed`` and ``expected``
    describe that deviation.
    """
    route_measures = materialize(_compute_route_measures(open_dataset(spark, source)))
    fitted = MedianModel.fit(route_measures, "observed", _PEER_GROUP_KEYS, _MIN_PEERS)
    model = MedianModel(_PEER_GROUP_KEYS, materialize(fitted.medians))
    # asinh behaves like a logarithm for large values but is also defined for zero and negatives.
    deviations = materialize(
        model.predict(route_measures, "expected", level="peers").selectExpr(
            "route_id",
            "measure",
            "peers",
            "observed",
            "expected",
            "CAST(abs(asinh(observed) - asinh(expected)) AS decimal(8, 6)) AS deviation",
        )
    )
    # One row per measure and peer group level.
    spreads = deviations.groupBy("measure", "peers").agg(
        expr(
            f"greatest(avg(least(deviation, {_DEVIATION_CAP})), {_MIN_SPREAD}) AS spread"
        )
    )
    finding_sql = "struct(CAST(deviation / spread AS double) AS score, measure, observed, expected)"
    route_scores = (
        deviations.join(broadcast(spreads), ["measure", "peers"])
        .groupBy("route_id")
        .agg(expr(f"max({finding_sql}) AS finding"))
        .select("route_id", "finding.*")
    )
    return rank_rows(route_scores, ["score"], "anomaly_rank", descending=True)


def _compute_route_measures(dataset: Dataset) -> DataFrame:
    """Return one row per route and measure with a non-null ``observed`` value."""
    stop_stats = (
        dataset["route_data"]
        .groupBy("route_id")
        .agg(
            count_distinct("stop_number").alias("stop_count"),
            F.min(least("arrival_time", "departure_time")).alias("first_stop"),
            F.max(greatest("arrival_time", "departure_time")).alias("last_stop"),
            F.max(seconds_between("arrival_time", "departure_time")).alias(
                "longest_stand"
            ),
        )
    )
    measures = {
        "journey_minutes": seconds_between("departure_time", "arrival_time") / 60,
        "minutes_to_first_stop": seconds_between("departure_time", "first_stop") / 60,
        "minutes_from_last_stop": seconds_between("last_stop", "arrival_time") / 60,
        "longest_stand_minutes": expr(
            "IF(longest_stand > 0, longest_stand / 60, NULL)"
        ),
        "stops": expr("CAST(coalesce(stop_count, 0) AS double)"),
    }
    return (
        get_routes_with_train_type(dataset)
        .where("arrival_time > departure_time")
        .join(stop_stats, "route_id", "left")
        .withColumns(measures)
        .unpivot(
            ["route_id", *_PEER_GROUP_KEYS[0][1:]],
            list(measures),
            "measure",
            "observed",
        )
        .where("observed IS NOT NULL")
    )

"""Classify train types from timetable features."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    log,
    log1p,
)

from switchyard.functions.times import seconds_between
from switchyard.operators.calls import timed_stops
from switchyard.operators.skew import lookup_join
from switchyard.plans.learning.features import holdout_split
from switchyard.sources.dataset import Dataset, Source, open_dataset
from switchyard.sources.scratch import materialize, new_shared_path

# Features aggregated over each train's routes. Durations are log-transformed to be roughly normal,
# and the hour is cyclically encoded so that 23:00 is close to 01:00.
_FEATURE_EXPRS = {
    "runs": "ln(count(*))",
    "journey": "avg(log_journey)",
    "stops": "avg(log_stops)",
    "leg": "avg(log_journey - log_stops)",
    "dwell": "avg(log_dwell)",
    "hour_x": "avg(cos(hour(departure_time) * pi() / 12))",
    "hour_y": "avg(sin(hour(departure_time) * pi() / 12))",
}


def classify_train_type(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return a ``predicted_type_id`` for each train with routes, to impute missing or unknown types.

    Unlabelled trains go in the ``fill`` split. Of the rest, every fifth id is held out as ``test``.
    The model is saved to ``output``; pass that directory as ``model`` to score without retraining.
    """
    trains = materialize(_build_train_features(open_dataset(spark, source)))
    if model:
        classifier = TypeClassifier.load(spark, model)
    else:
        classifier = TypeClassifier.fit(trains.where("split = 'train'"))
        classifier.save(spark, output)
    return classifier.predict(trains).select(
        "train_id", "known_type_id", "split", "predicted_type_id"
    )


@dataclass(frozen=True)
class TypeClassifier:
    """Deterministic, single-pass Gaussian naive Bayes classifier for train types.

    ``type_ids`` maps class indices to type ids, and ``means`` is used to impute missing features.
    """

    type_ids: list[int]
    means: dict[str, float]
    bayes: NaiveBayesModel | None

    @classmethod
    def fit(cls, trains: DataFrame) -> TypeClassifier:
        summary = trains.selectExpr(
            "sort_array(collect_set(known_type_id)) AS type_ids",
            *(
                f"coalesce(round(avg({name}), 9), 0D) AS {name}"
                for name in _FEATURE_EXPRS
            ),
        ).first()
        means = {name: summary[name] for name in _FEATURE_EXPRS}
        if len(summary.type_ids) < 2:
            return cls(summary.type_ids, means, None)
        label = array_position(
            lit(summary.type_ids).cast("array<bigint>"), col("known_type_id")
        )
        examples = _with_features(trains, means).withColumn(
            "label", (label - 1).cast("double")
        )
        return cls(
            summary.type_ids, means, NaiveBayes(modelType="gaussian").fit(examples)
        )

    def predict(self, trains: DataFrame) -> DataFrame:
        if self.bayes:
            predictions = self.bayes.transform(_with_features(trains, self.means))
        else:
            predictions = trains.withColumn("prediction", lit(0))
        type_id = get(
            lit(self.type_ids).cast("array<bigint>"), col("prediction").cast("int")
        )
        return predictions.withColumn("predicted_type_id", type_id)

    def save(self, spark: SparkSession, output: str | None) -> None:
        output = output or new_shared_path(spark, "output")
        model_dir = self.bayes and f"bayes-{uuid4().hex[:8]}"
        if self.bayes:
            self.bayes.save(f"{output}/{model_dir}")
        metadata = Dataset(spark).with_properties(
            type_ids=self.type_ids, means=self.means, bayes=model_dir
        )
        metadata.publish(output)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TypeClassifier:
        metadata = open_dataset(spark, path).properties
        bayes = metadata["bayes"] and NaiveBayesModel.load(
            f"{path}/{metadata['bayes']}"
        )
        return cls(metadata["type_ids"], metadata["means"], bayes)


def _with_features(trains: DataFrame, means: dict[str, float]) -> DataFrame:
    return trains.fillna(means).withColumn(
        "features", array_to_vector(array(*_FEATURE_EXPRS))
    )


def _build_train_features(dataset: Dataset) -> DataFrame:
    """Return the features, ``known_type_id`` and ``split`` for each train that has routes."""
    stop_stats = (
        timed_stops(dataset["route_data"])
        .groupBy("route_id")
        .agg(
            log1p(count("*")).alias("log_stops"),
            avg(log(seconds_between("arrival_time", "departure_time"))).alias(
                "log_dwell"
            ),
        )
    )
    features = (
        dataset["routes"]
        .select("route_id", "train_id", "departure_time", "arrival_time")
        .distinct()
        .join(stop_stats, "route_id", "left")
        .fillna(0.0, ["log_stops"])
        .withColumn(
            "log_journey", log(seconds_between("departure_time", "arrival_time"))
        )
        .groupBy("train_id")
        .agg(
            *(
                F.expr(f"round({expr}, 9) AS {name}")
                for name, expr in _FEATURE_EXPRS.items()
            )
        )
    )
    types = dataset["train_types"].selectExpr(
        "train_type_id", "train_type_id AS known_type_id"
    )
    labels = lookup_join(dataset["trains"], types, "train_type_id").select(
        "train_id", "known_type_id"
    )
    return labels.join(features, "train_id").withColumn(
        "split", holdout_split("known_type_id", "train_id")
    )

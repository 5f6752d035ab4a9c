"""Predict a value from per-group medians, falling back from specific groups to general ones.

Timetables repeat, so runs of the same line and train type are far better predictors than a fitted
curve, and medians are robust to mistyped times. The model is a table that grows with the network;
it is fitted with an aggregation, applied with joins, and fully deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from switchyard.operators.medians import exact_medians
from switchyard.operators.skew import lookup_join
from switchyard.sources.dataset import Dataset, open_dataset


@dataclass(frozen=True)
class MedianModel:
    """Per-group ``medians`` for each of the grouping ``levels``.

    A level is a list of feature columns. Levels are ordered from most specific to most general,
    and an empty level represents the global median.
    """

    levels: Sequence[Sequence[str]]
    medians: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        levels: Sequence[Sequence[str]],
        min_rows: int = 1,
    ) -> MedianModel:
        """Fit all levels in one pass, dropping groups below ``min_rows`` except at the last level."""
        features = list(dict.fromkeys(name for level in levels for name in level))

        def group_struct_sql(level_index: int, level: Sequence[str]) -> str:
            fields_sql = ", ".join(
                f"IF({name in level}, {name}, NULL) AS {name}" for name in features
            )
            not_null_sql = " AND ".join(
                ["true", *(f"{name} IS NOT NULL" for name in level)]
            )
            return (
                f"struct({level_index} AS level, {fields_sql}, {not_null_sql} AS known)"
            )

        groups_sql = ", ".join(
            group_struct_sql(level_index, level)
            for level_index, level in enumerate(levels)
        )
        exploded_df = df.selectExpr(target_col, f"inline(array({groups_sql}))").where(
            "known"
        )
        medians_df = exact_medians(exploded_df, ["level", *features], target_col)
        filtered_df = medians_df.where(
            f"count >= {min_rows} OR level = {len(levels) - 1}"
        )
        return cls(levels, filtered_df.select("level", *features, "count", "median"))

    def predict(
        self, df: DataFrame, prediction_col: str, level: str = "level"
    ) -> DataFrame:
        """Add the median and level index of each row's most specific matching group.

        Both are null if the model is empty.
        """
        scored_df, candidates = df, []
        for level_index, features in enumerate(self.levels):
            medians_df = self.medians.where(f"level = {level_index}").selectExpr(
                *features,
                f"struct(median AS {prediction_col}, level AS {level}) AS _choice_{level_index}",
            )
            if features:
                scored_df = lookup_join(scored_df, medians_df, features, keys_from=df)
            candidates.append(
                col(f"_choice_{level_index}") if features else medians_df.scalar()
            )
        predictions_df = scored_df.withColumn("_chosen", coalesce(*candidates))
        return predictions_df.select(*df.columns, "_chosen.*")

    def save(self, output_path: str | None) -> MedianModel:
        """Publish the model and return a copy backed by the written data."""
        dataset = Dataset(self.medians.sparkSession).replace(medians=self.medians)
        published = dataset.with_properties(levels=self.levels).publish(output_path)
        return MedianModel(self.levels, published["medians"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MedianModel:
        dataset = open_dataset(spark, path)
        return cls(medians=dataset["medians"], levels=dataset.properties["levels"])

"""Feature preparation and data splitting shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from switchyard.operators.skew import lookup_join
from switchyard.sources.dataset import Dataset


def get_routes_with_train_type(dataset: Dataset) -> DataFrame:
    """Return the deduplicated routes joined with their train's ``train_type_id``."""
    routes = dataset["routes"]
    type_lookup = dataset["trains"].select("train_id", "train_type_id")
    return lookup_join(routes.distinct(), type_lookup, "train_id", keys_from=routes)


def holdout_split(label_col: str, id_col: str) -> Column:
    """Assign a split: ``fill`` for null labels, ``test`` for every fifth id, otherwise ``train``."""
    return expr(
        f"CASE WHEN {label_col} IS NULL THEN 'fill' WHEN {id_col} % 5 = 0 THEN 'test' ELSE 'train' END"
    )

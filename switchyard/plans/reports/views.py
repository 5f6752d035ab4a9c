"""Register the dataset's tables and its two derived views as Spark SQL temp views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from switchyard.schema import UNKNOWN_ADDRESS
from switchyard.sources.dataset import Dataset, Source, open_dataset

KNOWN_ADDRESS_VIEW = "v_known_address_stations"
TRAIN_STATS_VIEW = "v_station_train_stats"


def view_known_address(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return a temp view of stations whose address is neither null nor the default."""
    stations = open_dataset(spark, source)["stations"]
    stations_with_address = stations.where(col("address") != UNKNOWN_ADDRESS).drop(
        "staff_count"
    )
    stations_with_address.createOrReplaceTempView(KNOWN_ADDRESS_VIEW)
    return stations_with_address


def view_station_train_stats(
    spark: SparkSession, source: Source, min_trains: int = 2
) -> DataFrame:
    """Register and return a temp view of station names with at least ``min_trains`` trains.

    Unlike the reports, this applies no name filter, so stations with a null name form their own group.
    """
    dataset = open_dataset(spark, source)
    stats = (
        dataset["stations"]
        .join(dataset["trains"].groupBy("station_id").count(), "station_id")
        .groupBy(col("name").alias("station_name"))
        .agg(F.sum("count").alias("total_trains"))
        .where(col("total_trains") >= min_trains)
    )
    stats.createOrReplaceTempView(TRAIN_STATS_VIEW)
    return stats


def register_views(dataset: Dataset) -> None:
    """Register every table in the dataset, plus the derived views, as temp views for ``spark.sql``."""
    for name in dataset.tables:
        dataset[name].createOrReplaceTempView(name)
    if "stations" in dataset:
        view_known_address(dataset.spark, dataset)
        if "trains" in dataset:
            view_station_train_stats(dataset.spark, dataset)


def run_sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the dataset's tables and views."""
    register_views(open_dataset(spark, source))
    return spark.sql(statement)

"""Track the high-water mark of each serial key.

The last assigned id is published with the dataset, so an id is not reused after its row has
been deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from switchyard.operators.frames import union_all
from switchyard.schema import ALL_TABLES, TableSpec
from switchyard.sources.dataset import Dataset

MAX_ID = 2**63 - 1

_LAST_IDS_PROPERTY = "last_ids"


def get_table_stats(
    dataset: Dataset, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return each table's ``row_count`` and ``last_id`` (0 if it is empty, null if it has no serial key)."""
    return union_all(
        dataset[spec.name].selectExpr(
            f"'{spec.name}' AS table_name", *_table_stats_exprs(spec)
        )
        for spec in specs
    )


def publish_with_counts(
    dataset: Dataset, output_path: str | None
) -> tuple[Dataset, dict[str, int]]:
    """Publish a dataset whose tables are all new, record their last ids, and return it with the row counts.

    Both statistics are observed during the write, which avoids a second scan.
    """
    observations = {spec: Observation() for spec in ALL_TABLES}
    observed_dfs = {
        spec.name: dataset[spec.name].observe(
            observations[spec], *map(expr, _table_stats_exprs(spec))
        )
        for spec in observations
    }
    staged = dataset.replace(**observed_dfs).write(output_path)
    max_ids = {
        spec.name: observations[spec].get["last_id"]
        for spec in observations
        if spec.serial
    }
    published = record_last_ids(
        staged, _clamp_to_recorded_ids(staged, max_ids)
    ).commit()
    return published, {
        spec.name: observations[spec].get["row_count"] for spec in observations
    }


def last_ids(dataset: Dataset, specs: Sequence[TableSpec]) -> dict[str, int]:
    """Return each serial table's high-water mark: the maximum of 0, its keys and its recorded last id."""
    serial_specs = [spec for spec in specs if spec.serial]
    if not serial_specs:
        return {}
    max_ids = (
        get_table_stats(dataset, serial_specs).select("table_name", "last_id").collect()
    )
    return _clamp_to_recorded_ids(dataset, dict(max_ids))


def get_recorded_last_ids(dataset: Dataset) -> Mapping[str, int]:
    return dataset.properties.get(_LAST_IDS_PROPERTY, {})


def record_last_ids(dataset: Dataset, ids: Mapping[str, int]) -> Dataset:
    return dataset.with_properties(
        **{_LAST_IDS_PROPERTY: {**get_recorded_last_ids(dataset), **ids}}
    )


def _table_stats_exprs(spec: TableSpec) -> list[str]:
    last_id_exprs = (
        [f"coalesce(max({spec.key[0]}), 0) AS last_id"] if spec.serial else []
    )
    return ["count(*) AS row_count", *last_id_exprs]


def _clamp_to_recorded_ids(dataset: Dataset, ids: Mapping[str, int]) -> dict[str, int]:
    recorded_ids = get_recorded_last_ids(dataset)
    return {
        table: max(0, last_id, recorded_ids.get(table, 0))
        for table, last_id in ids.items()
    }

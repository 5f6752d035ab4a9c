"""Helpers for running NumPy code on the executors over bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchyard.llm.texts import run_start_mask
from switchyard.sources.files import Folder
from switchyard.sources.scratch import get_application_folder

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

# Intermediate arrays are roughly 50x the size of their text. This size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18

_ship_lock = Lock()
_shipped_to: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Make this library importable on the executors, and limit the Arrow batch size for long texts.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext not in _shipped_to:
            _ship_library(spark)
            _shipped_to.add(spark.sparkContext)


def chunked_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, sized by ``iter_chunks`` on the first column."""
    prepare_executors(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0])
        ]
        return pa.concat_arrays(results)

    # The UDF is deterministic, but Catalyst would otherwise re-evaluate it in a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields one tuple per output row."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while rows := list(islice(results, 4096)):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_chunks(column: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_size`` bytes or list elements each. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    sizes = pc.fill_null(length_func(column), 0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // chunk_size)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key_column`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if (
            last_group_start
            or pending
            and pending[-1][key_column][0] != batch[key_column][0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_application_folder(spark))
    folder.create_file(f"{package_dir.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{package_dir.name}.zip")

"""Versioned datasets: named tables that are read with declared schemas and published atomically.

A dataset directory is either a plain export, with one ``<table>.parquet`` file or directory per
table, or the output of ``Dataset.publish``::

    _versions/00000002.json              manifest of each table's files; the highest version is current
    v00000002-3f9c01ab/staff.parquet     data written by that version

The manifest is written last, so commits are atomic and a job that fails partway leaves the previous
version intact. Files are never overwritten or deleted. Tables that are unchanged or only appended to
reuse their existing files instead of being copied, as do tables already in the target directory.
Input feeds are not published with the change they produced, which prevents accidentally applying
them twice.
"""

from __future__ import annotations

import dataclasses
import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.frames import create_literal_df
from switchyard.schema import DECLARED_SCHEMAS, FEED_SCHEMAS
from switchyard.session import map_in_parallel
from switchyard.sources.files import Folder
from switchyard.sources.layouts import Layout
from switchyard.sources.scratch import new_shared_path

_VERSIONS_DIR = "_versions"


class MissingTable(LookupError):
    """Raised when a required table is missing from the source dataset."""


@dataclass(frozen=True)
class Table:
    """A table made up of stored Parquet ``paths`` plus ``pending`` rows that are not yet written.

    With a ``layout``, each path is a partition directory that can be read or replaced independently.
    """

    schema: str | None = None
    paths: Sequence[str] = ()
    layout: Layout | None = None
    pending: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return (
                create_literal_df(spark, [], self.schema)
                if self.pending is None
                else self.pending
            )
        stored_df = spark.read.schema(self.schema).parquet(*self.paths)
        return (
            stored_df if self.pending is None else stored_df.unionByName(self.pending)
        )

    def in_folders(self, predicate: Callable[[str], bool]) -> Table:
        """Prune stored paths to partitions whose value matches ``predicate``. Pending rows are kept."""
        paths = [path for path in self.paths if predicate(_parse_partition_value(path))]
        return dataclasses.replace(self, paths=paths)

    def write(self, path: str) -> Table:
        if self.layout:
            partition_column = self.layout.folder_column
            self.layout.arrange(self.pending).write.partitionBy(
                partition_column
            ).parquet(path)
            written_paths = [
                f"{path}/{name}"
                for name in Folder(self.pending.sparkSession, path).names(
                    f"{partition_column}=*"
                )
            ]
        else:
            self.pending.write.parquet(path)
            written_paths = [path]
        schema = self.schema or self.pending.schema.toNullable().toDDL()
        return Table(schema, [*self.paths, *written_paths], self.layout)


@dataclass(frozen=True)
class Dataset:
    """An immutable collection of named tables. Changes are not written until ``publish`` is called.

    On the dataset returned by ``publish``, ``written`` holds the newly created directories.
    """

    spark: SparkSession
    tables: Mapping[str, Table] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    folder: str | None = None
    version: int = 0
    written: frozenset[str] = frozenset()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTable(f"{self.folder or 'the dataset'} has no table {name!r}")
        return self.tables[name].read(self.spark)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def last_written(self, name: str) -> DataFrame:
        """Return the rows written to the table when this dataset was published."""
        table = self.tables[name]
        paths = [path for path in table.paths if path in self.written]
        return dataclasses.replace(table, paths=paths).read(self.spark)

    def replace(self, layout: Layout | None = None, **dfs: DataFrame) -> Dataset:
        """Replace the contents of the given tables. Each keeps its layout unless ``layout`` is set."""
        replacements = {
            name: Table(
                layout=layout or self.tables.get(name, Table()).layout, pending=df
            )
            for name, df in dfs.items()
        }
        return dataclasses.replace(self, tables={**self.tables, **replacements})

    def append(self, layout: Layout | None = None, **dfs: DataFrame) -> Dataset:
        """Append rows to the given tables. Missing tables are created with ``layout``."""
        tables = dict(self.tables)
        for name, df in dfs.items():
            table = tables.get(name, Table(layout=layout))
            pending = df if table.pending is None else table.pending.unionByName(df)
            tables[name] = dataclasses.replace(table, pending=pending)
        return dataclasses.replace(self, tables=tables)

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the table partitions that ``keys`` map to, plus any pending rows."""
        table = self.tables[name]
        partitions = table.layout.folders_of(keys) if table.paths else ()
        return table.in_folders(lambda partition: partition in partitions).read(
            self.spark
        )

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Dataset:
        """Apply ``transform`` to the rows ``near`` returns for ``keys``. Other partitions keep their files."""
        table = self.tables[name]
        partitions = table.layout.folders_of(keys) if table.paths else ()
        return self._rewrite(name, lambda partition: partition in partitions, transform)

    def compact(self, name: str, most_parts: int = 32) -> Dataset:
        """Compact partitions that appends have fragmented into at least ``most_parts`` directories."""
        part_counts = Counter(map(_parse_partition_value, self.tables[name].paths))
        return self._rewrite(
            name, lambda partition: part_counts[partition] >= most_parts, lambda df: df
        )

    def _rewrite(
        self,
        name: str,
        predicate: Callable[[str], bool],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Dataset:
        table = self.tables[name]
        transformed_df = transform(table.in_folders(predicate).read(self.spark))
        updated_table = dataclasses.replace(
            table.in_folders(lambda partition: not predicate(partition)),
            pending=transformed_df,
        )
        return dataclasses.replace(self, tables={**self.tables, name: updated_table})

    def without_feeds(self) -> Dataset:
        tables = {
            name: table
            for name, table in self.tables.items()
            if name not in FEED_SCHEMAS
        }
        return dataclasses.replace(self, tables=tables)

    def with_files(self, **paths: str) -> Dataset:
        """Add or override tables or feeds with external Parquet paths, such as today's ``form_edits``."""
        if unknown := sorted(set(paths) - set(DECLARED_SCHEMAS)):
            raise ValueError(
                f"there is no table {unknown[0]!r}; choose from {list(DECLARED_SCHEMAS)}"
            )
        external_tables = {
            name: Table(DECLARED_SCHEMAS[name], [Folder(self.spark, path).uri])
            for name, path in paths.items()
        }
        return dataclasses.replace(self, tables={**self.tables, **external_tables})

    def with_properties(self, **properties: Any) -> Dataset:
        """Set small JSON-serializable metadata values to publish with the tables."""
        return dataclasses.replace(self, properties={**self.properties, **properties})

    def publish(self, output: str | None = None) -> Dataset:
        """Write and commit a new version of ``output``, and return the dataset as read from there.

        Tables and properties that exist only in ``output`` are preserved. ``output`` defaults to a
        new directory under ``spark.checkpoint.dir``. Publishing back to the source directory uses
        optimistic concurrency control and fails if another writer has committed first.
        """
        return self.write(output).commit()

    def write(self, output: str | None = None) -> Dataset:
        """Stage the data files without exposing them to readers of ``output`` (step one of ``publish``)."""
        existing = open_dataset(
            self.spark, output or new_shared_path(self.spark, "output")
        )
        version = 1 + (self if existing.folder == self.folder else existing).version
        version_dir = f"{existing.folder}/v{version:08d}-{uuid4().hex[:8]}"
        tables = {
            name: table for name, table in existing.tables.items() if name not in self
        }
        tables |= self.without_feeds().tables
        changed_names = [
            name for name, table in tables.items() if table.pending is not None
        ]
        written_tables = map_in_parallel(
            self.spark,
            lambda name: tables[name].write(f"{version_dir}/{name}.parquet"),
            changed_names,
        )
        written_paths = frozenset(
            path
            for table in written_tables
            for path in table.paths
            if path.startswith(version_dir)
        )
        properties = {**existing.properties, **self.properties}
        return Dataset(
            self.spark,
            tables | dict(zip(changed_names, written_tables)),
            properties,
            existing.folder,
            version,
            written_paths,
        )

    def commit(self) -> Dataset:
        """Commit the dataset returned by ``write`` as the current version (step two of ``publish``)."""
        manifest_dir = Folder(self.spark, f"{self.folder}/{_VERSIONS_DIR}")
        manifest_dir.create_file(
            _format_version_filename(self.version), _serialize_manifest(self).encode()
        )
        return self


# Job input: the path of a dataset directory, or a dataset that is already open.
Source = str | Dataset


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Open the current version of a published dataset, or the tables of a plain export."""
    if isinstance(source, Dataset):
        return source
    root = Folder(spark, source)
    manifest_dir = Folder(spark, f"{root.uri}/{_VERSIONS_DIR}")
    version = _get_current_version(manifest_dir)
    if not version:
        exported_tables = {
            name: Table(schema, [f"{root.uri}/{name}.parquet"])
            for name, schema in DECLARED_SCHEMAS.items()
            if root.has(f"{name}.parquet")
        }
        return Dataset(spark, exported_tables, folder=root.uri)

    manifest = json.loads(manifest_dir.read_file(_format_version_filename(version)))
    tables = {
        name: Table(
            table["schema"],
            [
                root.uri + path[1:] if path.startswith("./") else path
                for path in table["paths"]
            ],
            table["layout"] and Layout(**table["layout"]),
        )
        for name, table in manifest["tables"].items()
    }
    return Dataset(spark, tables, manifest["properties"], root.uri, version)


def publish_table(name: str, df: DataFrame, output: str | None) -> DataFrame:
    """Create or replace a single derived table in ``output`` and return the written data."""
    return Dataset(df.sparkSession).replace(**{name: df}).publish(output)[name]


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]


def _format_version_filename(version: int) -> str:
    return f"{version:08d}.json"


def _get_current_version(manifest_dir: Folder) -> int:
    latest_filename = manifest_dir.last_name("[0-9]*.json")
    return int(latest_filename.removesuffix(".json")) if latest_filename else 0


def _serialize_manifest(dataset: Dataset) -> str:
    """Serialize the manifest to JSON. Paths under the dataset root are relative, so it can be moved."""

    def relativize_path(path: str) -> str:
        is_under_root = path.startswith(f"{dataset.folder}/")
        return "." + path.removeprefix(dataset.folder) if is_under_root else path

    tables = {
        name: {
            "schema": table.schema,
            "paths": list(map(relativize_path, table.paths)),
            "layout": table.layout and dataclasses.asdict(table.layout),
        }
        for name, table in dataset.tables.items()
    }
    return json.dumps(
        {"tables": tables, "properties": dict(dataset.properties)}, indent=2
    )

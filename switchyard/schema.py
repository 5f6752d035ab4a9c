"""Schemas and constraints for the eight tables, and schemas for their input feeds.

Validation, loads and edits are all generated from these specs, so each constraint is defined once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ID = "bigint"
INTEGER = "int"
TEXT = "string"
TIME = "timestamp_ntz"

# Default station address when none is entered (Russian for "address not given").
UNKNOWN_ADDRESS = "Адрес не указан"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    ``parent`` is the table that a foreign key references. With ``cascade``, deleting the parent row
    also deletes this row (ON DELETE CASCADE); otherwise the delete is blocked (ON DELETE RESTRICT).
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    tax_id_lengths: tuple[int, ...] = ()
    default: str | int | None = None
    parent: str | None = None
    cascade: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first ``key_size`` columns form the primary key.

    A ``serial`` key is auto-generated for rows that lack one. ``time_order`` names two timestamp
    columns, where the second must be strictly later than the first.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key_size: int = 1
    serial: bool = True
    time_order: tuple[str, str] | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> list[str]:
        return self.names[: self.key_size]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def unique_columns(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.unique]

    def column(self, name: str) -> ColumnSpec:
        if name not in self.names:
            raise ValueError(
                f"{self.name} has no column {name!r}; choose from {self.names}"
            )
        return self.columns[self.names.index(name)]


TRAIN_TYPES = TableSpec(
    "train_types",
    (
        ColumnSpec("train_type_id", ID),
        ColumnSpec("type_name", TEXT, required=True, unique=True, max_length=100),
    ),
)
POSITIONS = TableSpec(
    "positions",
    (
        ColumnSpec("position_id", ID),
        ColumnSpec("position_name", TEXT, required=True, unique=True, max_length=100),
    ),
)
CREWS = TableSpec(
    "crews",
    (
        ColumnSpec("crew_id", ID),
        ColumnSpec("crew_name", TEXT, required=True, unique=True, max_length=100),
    ),
)
STATIONS = TableSpec(
    "stations",
    (
        ColumnSpec("station_id", ID),
        ColumnSpec("name", TEXT, required=True, max_length=150),
        ColumnSpec("inn", TEXT, unique=True, max_length=12, tax_id_lengths=(10, 12)),
        ColumnSpec("address", TEXT, default=UNKNOWN_ADDRESS),
        ColumnSpec("staff_count", INTEGER, default=0),
    ),
)
TRAINS = TableSpec(
    "trains",
    (
        ColumnSpec("train_id", ID),
        ColumnSpec("station_id", ID, required=True, parent="stations"),
        ColumnSpec("train_type_id", ID, required=True, parent="train_types"),
        ColumnSpec("name", TEXT, required=True, max_length=100),
    ),
)
STAFF = TableSpec(
    "staff",
    (
        ColumnSpec("inn", TEXT, max_length=12, tax_id_lengths=(12,)),
        ColumnSpec("station_id", ID, required=True, parent="stations"),
        ColumnSpec("full_name", TEXT, required=True, max_length=200),
        ColumnSpec("position_id", ID, required=True, parent="positions"),
        ColumnSpec("crew_id", ID, parent="crews"),
    ),
    serial=False,
)
ROUTES = TableSpec(
    "routes",
    (
        ColumnSpec("route_id", ID),
        ColumnSpec("owner_station_id", ID, required=True, parent="stations"),
        ColumnSpec("train_id", ID, required=True, parent="trains"),
        ColumnSpec("departure_station_id", ID, required=True, parent="stations"),
        ColumnSpec("arrival_station_id", ID, required=True, parent="stations"),
        ColumnSpec("departure_time", TIME, required=True),
        ColumnSpec("arrival_time", TIME, required=True),
        ColumnSpec("crew_id", ID, parent="crews"),
    ),
    time_order=("departure_time", "arrival_time"),
)
STOPS = TableSpec(
    "route_data",
    (
        ColumnSpec("route_id", ID, required=True, parent="routes", cascade=True),
        ColumnSpec("stop_number", INTEGER, required=True),
        ColumnSpec("station_id", ID, required=True, parent="stations"),
        ColumnSpec("arrival_time", TIME),
        ColumnSpec("departure_time", TIME),
    ),
    key_size=2,
    serial=False,
    time_order=("arrival_time", "departure_time"),
)

# Topologically ordered: parent tables come before their children.
TABLES = {
    spec.name: spec
    for spec in (TRAIN_TYPES, POSITIONS, CREWS, STATIONS, TRAINS, STAFF, ROUTES, STOPS)
}
ALL_TABLES = tuple(TABLES.values())
SERIAL_TABLES = tuple(spec for spec in ALL_TABLES if spec.serial)


def get_table_spec(name: str) -> TableSpec:
    if name not in TABLES:
        raise ValueError(f"there is no table {name!r}; choose from {list(TABLES)}")
    return TABLES[name]


def get_column_types(specs: Iterable[TableSpec]) -> dict[str, str]:
    """Map column names to types across the given tables. A name has the same type in every table."""
    return {column.name: column.type for spec in specs for column in spec.columns}


def get_dependency_levels() -> list[list[TableSpec]]:
    """Group tables into levels that depend only on earlier ones, so a level's tables can load in parallel."""
    depth: dict[str, int] = {}
    for spec in ALL_TABLES:
        depth[spec.name] = max(
            (depth[key.parent] + 1 for key in spec.foreign_keys), default=0
        )
    levels = sorted(set(depth.values()))
    return [
        [spec for spec in ALL_TABLES if depth[spec.name] == level] for level in levels
    ]


def get_parent_tables(specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the tables directly referenced by the given tables' foreign keys."""
    parent_names = {key.parent for spec in specs for key in spec.foreign_keys}
    return [spec for spec in ALL_TABLES if spec.name in parent_names]


def with_dependents(names: Iterable[str]) -> set[str]:
    """Return the given table names plus their direct and transitive dependents."""
    table_names = {get_table_spec(name).name for name in names}
    for spec in ALL_TABLES:
        if any(key.parent in table_names for key in spec.foreign_keys):
            table_names.add(spec.name)
    return table_names


def get_referencing_columns(parent: str) -> dict[str, list[str]]:
    """Return the foreign key columns that reference ``parent``, grouped by table."""
    columns_by_table = {
        spec.name: [key.name for key in spec.foreign_keys if key.parent == parent]
        for spec in ALL_TABLES
    }
    return {table: columns for table, columns in columns_by_table.items() if columns}


FEED_SCHEMAS = {
    "staff_changes": (
        "change_id bigint, changed_at timestamp_ntz, op string, inn string, "
        "old_station_id bigint, old_full_name string, old_position_id bigint, old_crew_id bigint, "
        "new_station_id bigint, new_full_name string, new_position_id bigint, new_crew_id bigint"
    ),
    "station_forms": (
        "form_id bigint, submitted_at timestamp_ntz, name string, inn string, address string, "
        "train_list array<struct<train_type_id bigint, name string>>"
    ),
    "form_edits": (
        "edit_id bigint, batch_id bigint, submitted_at timestamp_ntz, table_name string, "
        "op string, "
        + ", ".join(f"{name} string" for name in get_column_types(ALL_TABLES))
    ),
    "search_requests": (
        "request_id bigint, table_name string, column_name string, search_text string"
    ),
}

DECLARED_SCHEMAS = {spec.name: spec.ddl for spec in ALL_TABLES} | FEED_SCHEMAS

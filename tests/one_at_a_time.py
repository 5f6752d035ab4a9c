"""Sequential, pure-Python reference implementation of the editing rules, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime

from switchyard.schema import ID, TABLES, TEXT, TIME, ColumnSpec, TableSpec
from tests.compare import query_duckdb

UNREADABLE = object()


@dataclass
class Edit:
    """A form edit. ``values`` holds the parsed non-empty fields; ``unreadable`` names those that failed to parse."""

    edit_id: int
    batch_id: int
    op: str
    spec: TableSpec
    values: dict
    unreadable: list[str]

    @property
    def table(self) -> str:
        return self.spec.name

    @property
    def key(self) -> tuple | None:
        return get_primary_key(self.spec, self.values)

    def new_row(self) -> dict:
        return {
            column.name: self.values.get(column.name, column.default)
            for column in self.spec.columns
        }


def read_text(text: str, column: ColumnSpec):
    if column.type == TEXT:
        while column.max_length and len(text) > column.max_length and text[-1] == " ":
            text = text[:-1]
        return text
    trimmed = text.strip(" ")
    if column.type == TIME:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?", trimmed, re.ASCII
        ):
            return UNREADABLE
        try:
            return (
                UNREADABLE
                if trimmed[11:13] == "24"
                else datetime.fromisoformat(trimmed)
            )
        except ValueError:
            return UNREADABLE
    bound = 2**63 if column.type == ID else 2**31
    is_valid = (
        re.fullmatch(r"[+-]?\d+", trimmed, re.ASCII) and -bound <= int(trimmed) < bound
    )
    return int(trimmed) if is_valid else UNREADABLE


def get_primary_key(spec: TableSpec, row: dict) -> tuple | None:
    key = tuple(row.get(name) for name in spec.key)
    return None if None in key else key


def find_violated_rule(spec: TableSpec, row: dict) -> str | None:
    non_null_fields = [
        (column, row[column.name])
        for column in spec.columns
        if row[column.name] is not None
    ]
    required_columns = [
        c.name
        for c in spec.columns
        if c.required or (c.name in spec.key and not spec.serial)
    ]
    if any(row[name] is None for name in required_columns):
        return "not_null"
    if any(
        c.max_length and len(value.rstrip(" ")) > c.max_length
        for c, value in non_null_fields
    ):
        return "max_length"
    if any(
        c.tax_id_lengths and len(value) not in c.tax_id_lengths
        for c, value in non_null_fields
    ):
        return "tax_id"
    times = [row[name] for name in spec.time_order or ()]
    return (
        "time_order" if times and None not in times and times[1] <= times[0] else None
    )


def get_unique_keys(spec: TableSpec, row: dict) -> set:
    """Return the row's non-null primary key and unique column values."""
    column_keys = {(spec.name, c.name, row.get(c.name)) for c in spec.unique_columns}
    return {
        key
        for key in column_keys | {(spec.name, get_primary_key(spec, row))}
        if key[-1] is not None
    }


def get_foreign_keys(spec: TableSpec, row: dict) -> set:
    """Return the (parent table, key) pairs that the row references."""
    return {
        (c.parent, (row[c.name],))
        for c in spec.foreign_keys
        if row.get(c.name) is not None
    }


class Database:
    """A deduplicated in-memory copy of a dataset, with methods that apply edits and return their outcomes."""

    def __init__(self, folder: str):
        self.rows = {
            name: query_duckdb(folder, f"SELECT DISTINCT * FROM {name}")
            for name in TABLES
        }
        self.log = query_duckdb(folder, "SELECT * FROM form_edits ORDER BY edit_id")
        self.added, self.removed = Counter(), Counter()

    def edits(self, *ops: str, tables=TABLES) -> list[Edit]:
        edits = []
        for entry in self.log:
            if entry["op"] in ops and entry["table_name"] in tables:
                spec = TABLES[entry["table_name"]]
                parsed = {
                    c.name: read_text(entry[c.name], c)
                    for c in spec.columns
                    if entry[c.name]
                }
                values = {
                    name: value
                    for name, value in parsed.items()
                    if value is not UNREADABLE
                }
                unparseable = [name for name in parsed if name not in values]
                edits.append(
                    Edit(
                        entry["edit_id"],
                        entry["batch_id"],
                        entry["op"],
                        spec,
                        values,
                        unparseable,
                    )
                )
        return edits

    def all_claims(self) -> set:
        return {
            key
            for name, rows in self.rows.items()
            for row in rows
            for key in get_unique_keys(TABLES[name], row)
        }

    def find(self, edit: Edit) -> list[dict]:
        key = edit.key
        return [
            row
            for row in self.rows[edit.table]
            if get_primary_key(edit.spec, row) == key
        ]

    def blockers(self, edit: Edit) -> int:
        if edit.table == "routes":
            return 0
        parent_key = (edit.table, edit.key)
        return sum(
            parent_key in get_foreign_keys(TABLES[name], row)
            for name in TABLES
            for row in self.rows[name]
        )

    def count_move(self, station_id: int | None, delta: int) -> None:
        (self.added if delta > 0 else self.removed)[station_id] += 1
        for station in self.rows["stations"]:
            if (
                station["station_id"] == station_id
                and station["staff_count"] is not None
            ):
                station["staff_count"] += delta

    def add(self, table: str, row: dict) -> None:
        self.rows[table].append(row)
        if table == "staff":
            self.count_move(row["station_id"], 1)

    def change(self, edit: Edit, row: dict) -> None:
        old_station = row.get("station_id")
        new_station = edit.values.get("station_id")
        if (
            edit.table == "staff"
            and None not in (old_station, new_station)
            and old_station != new_station
        ):
            self.count_move(old_station, -1)
            self.count_move(new_station, 1)
        row.update(edit.values)

    def remove(self, edit: Edit) -> None:
        deleted_rows = self.find(edit)
        self.rows[edit.table] = [
            row for row in self.rows[edit.table] if row not in deleted_rows
        ]
        if edit.table == "staff":
            for station_id in {row["station_id"] for row in deleted_rows}:
                self.count_move(station_id, -1)
        if edit.table == "routes":
            stops = self.rows["route_data"]
            self.rows["route_data"] = [
                stop for stop in stops if stop["route_id"] != edit.key[0]
            ]

    def number(self, inserts: list[Edit]) -> None:
        """Assign sequential IDs to inserts that omit their serial key."""
        for spec in TABLES.values():
            if spec.serial:
                key_column, table_inserts = spec.key[0], [
                    edit for edit in inserts if edit.spec == spec
                ]
                rows = self.rows[spec.name] + [edit.values for edit in table_inserts]
                last_id = max([0, *(row.get(key_column, 0) for row in rows)])
                for edit in table_inserts:
                    if key_column not in edit.values:
                        last_id = edit.values[key_column] = last_id + 1

    def add_all(self, inserts: list[Edit]) -> None:
        self.number(inserts)
        for edit in sorted(inserts, key=lambda edit: list(TABLES).index(edit.table)):
            self.add(edit.table, edit.new_row())

    def insert_each(self) -> list[tuple]:
        reserved_keys = self.all_claims()
        existing_keys = set(reserved_keys)
        outcomes = []
        for table in TABLES:
            for edit in self.edits("insert", tables=[table]):
                outcome = _find_insert_violation(edit)
                if (
                    not outcome
                    and not get_foreign_keys(edit.spec, edit.values) <= existing_keys
                ):
                    outcome = "foreign_key"
                if not outcome:
                    outcome = (
                        "duplicate"
                        if get_unique_keys(edit.spec, edit.values) & reserved_keys
                        else "inserted"
                    )
                    reserved_keys |= get_unique_keys(edit.spec, edit.values)
                if outcome == "inserted":
                    existing_keys |= get_unique_keys(edit.spec, edit.values)
                outcomes.append((edit, outcome))
        self.add_all([edit for edit, outcome in outcomes if outcome == "inserted"])
        return [
            (
                e.edit_id,
                e.table,
                outcome,
                e.key[0] if outcome == "inserted" and e.spec.serial else None,
            )
            for e, outcome in outcomes
        ]

    def insert_batches(self) -> list[tuple]:
        existing_keys = self.all_claims()
        reserved_keys = set(existing_keys)
        inserts = self.edits("insert")
        keys_by_batch = defaultdict(set)
        for edit in inserts:
            keys_by_batch[edit.batch_id] |= get_unique_keys(edit.spec, edit.values)
        batch_sizes = Counter(edit.batch_id for edit in inserts)
        invalid_counts = Counter()
        for edit in inserts:
            missing_parents = (
                get_foreign_keys(edit.spec, edit.values)
                - existing_keys
                - keys_by_batch[edit.batch_id]
            )
            invalid_counts[edit.batch_id] += bool(
                _find_insert_violation(edit)
                or missing_parents
                or get_unique_keys(edit.spec, edit.values) & reserved_keys
            )
            reserved_keys |= get_unique_keys(edit.spec, edit.values)
        self.add_all([edit for edit in inserts if not invalid_counts[edit.batch_id]])
        return [
            (batch, size, invalid_counts[batch], not invalid_counts[batch])
            for batch, size in batch_sizes.items()
        ]

    def update_each(self, tables=TABLES) -> list[tuple]:
        existing_keys = self.all_claims()
        owners_by_key = defaultdict(set)
        for name in tables:
            for row in self.rows[name]:
                for unique_key in get_unique_keys(TABLES[name], row):
                    owners_by_key[unique_key].add(get_primary_key(TABLES[name], row))
        outcomes = []
        for edit in self.edits("update", tables=tables):
            outcome = self.update_fault(edit)
            unique_keys = get_unique_keys(edit.spec, edit.values)
            if (
                not outcome
                and not get_foreign_keys(edit.spec, _get_update_values(edit))
                <= existing_keys
            ):
                outcome = "foreign_key"
            if not outcome and any(
                owners_by_key[unique_key] - {edit.key} for unique_key in unique_keys
            ):
                outcome = "duplicate"
            if not outcome:
                self.change(edit, self.find(edit)[0])
            for unique_key in unique_keys if edit.key else ():
                owners_by_key[unique_key].add(edit.key)
            outcomes.append((edit.edit_id, edit.table, outcome or "updated"))
        return outcomes

    def key_fault(self, edit: Edit) -> str | None:
        if not edit.key:
            return "bad_key"
        if edit.unreadable and edit.op != "delete":
            return "unreadable"
        match_count = len(self.find(edit))
        return (
            "ambiguous"
            if match_count > 1
            else "not_found" if not match_count and edit.op != "insert" else None
        )

    def update_fault(self, edit: Edit) -> str | None:
        if violation := self.key_fault(edit):
            return violation
        if not _get_update_values(edit):
            return "empty"
        return find_violated_rule(edit.spec, {**self.find(edit)[0], **edit.values})

    def delete_each(self) -> list[tuple]:
        outcomes, accepted = [], []
        for edit in self.edits("delete"):
            matches = edit.key and self.find(edit)
            reference_count = self.blockers(edit) if matches else 0
            if matches:
                outcome = "refused" if reference_count else "deleted"
            else:
                outcome = "not_found" if edit.key else "bad_key"
            outcomes.append((edit.edit_id, edit.table, outcome, reference_count))
            accepted += [edit] * (outcome == "deleted")
        for edit in accepted:
            self.remove(edit)
        return outcomes

    def edit_staff(self) -> list[tuple]:
        existing_keys = self.all_claims()
        for edit in self.edits("insert", "update", "delete", tables=["staff"]):
            if self.key_fault(edit):
                continue
            matches = self.find(edit)
            row = (
                edit.new_row() if edit.op == "insert" else {**matches[0], **edit.values}
            )
            if edit.op == "delete":
                self.remove(edit)
            elif (
                not find_violated_rule(edit.spec, row)
                and get_foreign_keys(edit.spec, row) <= existing_keys
            ):
                if edit.op == "update":
                    self.change(edit, matches[0])
                elif not matches:
                    self.add("staff", row)
        return [
            (
                s["station_id"],
                self.added[s["station_id"]],
                self.removed[s["station_id"]],
                s["staff_count"],
            )
            for s in self.rows["stations"]
        ]

    def replay(self) -> list[tuple]:
        edits = self.edits("insert", "update", "delete")
        violations = {
            edit.edit_id: _find_insert_violation(edit)
            for edit in edits
            if edit.op == "insert"
        }
        self.number(
            [
                edit
                for edit in edits
                if edit.op == "insert" and not violations[edit.edit_id]
            ]
        )
        return [
            (
                edit.edit_id,
                edit.table,
                edit.op,
                edit.key and "/".join(map(str, edit.key)),
                violations.get(edit.edit_id) or self.apply(edit),
            )
            for edit in edits
        ]

    def apply(self, edit: Edit) -> str:
        """Apply one edit as a database would, validating it against the current rows."""
        if violation := (
            self.update_fault(edit) if edit.op == "update" else self.key_fault(edit)
        ):
            return violation
        if edit.op == "delete":
            if self.blockers(edit):
                return "refused"
            self.remove(edit)
            return "deleted"
        existing_keys = self.all_claims()
        target_row = self.find(edit)[0] if edit.op == "update" else {}
        if (
            not get_foreign_keys(
                edit.spec, _get_update_values(edit) if target_row else edit.values
            )
            <= existing_keys
        ):
            return "foreign_key"
        if (
            get_unique_keys(edit.spec, edit.values)
            - get_unique_keys(edit.spec, target_row)
        ) & existing_keys or self.shares(edit, target_row):
            return "duplicate"
        if target_row:
            self.change(edit, target_row)
            return "updated"
        self.add(edit.table, edit.new_row())
        return "inserted"

    def shares(self, edit: Edit, target_row: dict) -> bool:
        """Return whether the edit sets a unique column to a value that another row already has."""
        unique_columns = [
            column.name
            for column in edit.spec.unique_columns
            if column.name in edit.values
        ]
        other_rows = (row for row in self.rows[edit.table] if row is not target_row)
        return any(
            row[name] == edit.values[name]
            for row in other_rows
            for name in unique_columns
        )


def _find_insert_violation(insert: Edit) -> str | None:
    if insert.unreadable:
        return "unreadable"
    return (
        find_violated_rule(insert.spec, insert.new_row()) if insert.values else "empty"
    )


def _get_update_values(update: Edit) -> dict:
    return {
        name: value
        for name, value in update.values.items()
        if name not in update.spec.key
    }

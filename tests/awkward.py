"""A small synthetic dataset with a high rate of edge cases and invalid values.

IDs come from small ranges to force key collisions, and values are skewed so that one per domain covers
about a third of the rows. All names, tax numbers and malformed fields are invented for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchyard.schema import DECLARED_SCHEMAS, TABLES, TEXT, UNKNOWN_ADDRESS

Tables = dict[str, list[dict]]

NAMES = [
    "Узловая",
    "узловая ",
    "Ёлкино",
    "Елкино",
    "Лар",
    "Липов Алексей",
    "ёжикова Анна",
    "100%",
    "a_b\\",
    "",
    " ",
    "🚉 Лор",
    "Я" * 100 + "  ",
    "Я" * 101,
    "Я" * 150 + " ",
    "Я" * 151,
    "Я" * 201,
]
ADDRESSES = [
    UNKNOWN_ADDRESS,
    UNKNOWN_ADDRESS.upper(),
    "",
    "д. 1",
    " Д. 1",
    "д. 2\nкорп. 3",
]
STATION_INNS = [f"{n:010d}" for n in range(14)] + [
    "000000000001",
    "",
    "123",
    "0000000001     ",
]
STAFF_INNS = [f"{n:012d}" for n in range(40)] + ["", "123", "000000000002 ", "0" * 13]
BAD_INTEGERS = ["1.0", "1e3", "None", " ", "１", "9" * 20, "\t1", "1\n", "--1"]
BAD_TIMES = [
    "2025",
    "2025-02-30",
    "0000-01-01",
    "2025-03-01 24:00",
    "2025-03-01 1:00",
    "10:30",
]
SEARCHES = [
    "",
    "%",
    "_",
    "УЗЛ",
    "ёл",
    "\\%",
    "100\\",
    "\\\\",
    "🚉_л",
    "д%3",
    "1",
    ".",
    "02:",
    "a\\_b",
]
# Times near a month boundary, a New York DST transition, and the jobs' default cutoffs.
PEAK_TIMES = [
    datetime(2025, 1, 31, 22),
    datetime(2025, 3, 9),
    datetime(2025, 3, 31, 23),
]


class RandomDataGenerator(random.Random):
    def one_of(self, values, nulls=0.04):
        """Return null with probability ``nulls``, else a random value (the first about a third of the time)."""
        if self.random() < nulls:
            return None
        return values[0] if self.random() < 0.3 else self.choice(values)

    def time(self, nulls=0.04):
        if self.random() < nulls:
            return None
        microseconds = self.choice([0] * 8 + [1, 120_000])
        return self.choice(PEAK_TIMES) + timedelta(
            minutes=10 * self.randrange(60), microseconds=microseconds
        )

    def later(self, start_time):
        if start_time is None or self.random() < 0.12:
            return self.time(nulls=0.3)
        return start_time + timedelta(minutes=10 * self.randrange(15))

    def value(self, table, column):
        if column == "inn":
            return self.one_of(
                STAFF_INNS if table == "staff" else STATION_INNS, nulls=0.1
            )
        if column == "address":
            return self.one_of(ADDRESSES)
        if column.endswith("name"):
            return (
                self.one_of(NAMES)
                if self.random() < 0.5
                else f"Имя {self.randrange(25)}"
            )
        if column.endswith("time"):
            return self.time()
        cardinalities = {
            "train_type_id": 5,
            "position_id": 5,
            "crew_id": 10,
            "train_id": 24,
            "route_id": 70,
        }
        if column in ("stop_number", "staff_count"):
            return self.one_of([1, -1, 0, *range(2, 9)])
        return self.one_of(range(1, cardinalities.get(column, 32) + 1))

    def row(self, table):
        spec = TABLES[table]
        row = {name: self.value(table, name) for name in spec.names}
        if spec.time_order:
            row[spec.time_order[1]] = self.later(row[spec.time_order[0]])
        return row

    def typed(self, value, column):
        """Format the value as raw user input, occasionally malformed."""
        if value is None:
            return self.choice([None, ""])
        if column.type == TEXT:
            return value
        if self.random() < 0.03:
            return self.choice(
                BAD_TIMES if isinstance(value, datetime) else BAD_INTEGERS
            )
        if isinstance(value, datetime):
            return self.choice(
                [str(value), value.isoformat(), f" {value:%Y-%m-%d %H:%M} "]
            )
        return self.choice([str(value)] * 5 + [f" {value} ", f"{value:+04d}"])

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
        )
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int, num_edits: int = 900) -> Tables:
    rng = RandomDataGenerator(seed)
    tables = {}
    sizes = {
        "train_types": 4,
        "positions": 4,
        "crews": 8,
        "stations": 28,
        "trains": 20,
        "routes": 60,
    }
    for table, size in sizes.items():
        key = TABLES[table].key[0]
        tables[table] = [
            {**rng.row(table), key: n} for n in [*range(1, size), size + 2**33]
        ]
    for table, name in (("train_types", "type_name"), ("positions", "position_name")):
        for index, row in enumerate(tables[table]):
            row[name] = f"Имя {index}"
    tables["stations"][0].update(name="Узловая", inn="9999999999")
    tables["stations"] += [
        {"station_id": n, "name": f"Тупик {n}"} for n in range(40, 44)
    ]
    tables["routes"] = rng.with_copies(tables["routes"])
    tables["staff"] = rng.with_copies([rng.row("staff") for _ in range(40)])
    stops = [rng.row("route_data") for _ in range(200)]
    tables["route_data"] = rng.with_copies([stop for stop in stops if stop["route_id"]])
    tables["staff_changes"] = rng.with_copies(
        [_generate_staff_change(rng, n) for n in range(1, 150)]
    )
    tables["station_forms"] = [
        _generate_station_form(rng, n) for n in rng.sample(range(1, 200), 80)
    ]
    tables["form_edits"] = [
        _generate_edit(rng, n) for n in rng.sample(range(1, 2 * num_edits), num_edits)
    ]
    columns = [
        (spec.name, name) for spec in TABLES.values() for name in spec.names[1:3]
    ]
    columns += [
        ("stations", "address"),
        ("routes", "arrival_time"),
        ("Stations", "name"),
        ("crews", "x"),
    ]
    tables["search_requests"] = [
        {
            "request_id": n,
            "table_name": table,
            "column_name": name,
            "search_text": rng.choice(SEARCHES),
        }
        for n, (table, name) in enumerate(columns * 3 + [("stations", "name")] * 30)
    ]
    return tables


def write_tables(folder: Path, tables: Tables) -> str:
    """Write a plain Parquet export. Omitted tables are empty, and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in DECLARED_SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_file(path: Path, table: str, rows: list) -> None:
    """Write rows, given as dicts or as tuples of the leading columns, with the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(DECLARED_SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _generate_staff_change(rng: RandomDataGenerator, change_id: int) -> dict:
    op = rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "update"])
    inn = rng.one_of(STAFF_INNS[5:], nulls=0)
    change = {
        "change_id": change_id,
        "changed_at": rng.time(nulls=0),
        "op": op,
        "inn": inn,
    }
    defaults = {
        "station_id": 1,
        "full_name": "Имя 1",
        "position_id": 1,
        "crew_id": None,
    }
    for prefix in ("old", "new"):
        values = defaults if rng.random() < 0.5 else rng.row("staff")
        change.update({f"{prefix}_{name}": values[name] for name in defaults})
    return change


def _generate_station_form(rng: RandomDataGenerator, form_id: int) -> dict:
    def generate_train_entry():
        train_type_id = rng.one_of([1, 2, 3, 1, 2, 3, 0, 77])
        return rng.one_of(
            [{"train_type_id": train_type_id, "name": rng.value("trains", "name")}]
        )

    return {
        "form_id": form_id,
        "submitted_at": rng.time(nulls=0),
        "name": rng.value("stations", "name") or "",
        "inn": rng.one_of(
            [f"{n:010d}" for n in range(50, 70)] + STATION_INNS[8:], nulls=0
        ),
        "address": rng.choice(ADDRESSES),
        "train_list": [generate_train_entry() for _ in range(rng.randrange(4))],
    }


def _generate_edit(rng: RandomDataGenerator, edit_id: int) -> dict:
    table = rng.choice([*TABLES, "routes", "routes", "route_data", "staff"])
    op = rng.choice(["insert"] * 4 + ["update"] * 5 + ["delete"] * 2 + ["UPDATE"])
    spec, row = TABLES[table], rng.row(table)
    if table == "staff" and rng.random() < 0.4:
        row["inn"] = "000000000077"
    fields = {"address": "ignored unless it is a column", "stop_number": "x"}
    for column in spec.columns:
        is_key = column.name in spec.key
        blank_rates = {
            "insert": 0.5 if is_key and spec.serial else 0.03,
            "update": 0.02 if is_key else 0.6,
        }
        value = None if rng.random() < blank_rates.get(op, 0.02) else row[column.name]
        fields[column.name] = rng.typed(value, column)
    return {
        "edit_id": edit_id,
        "batch_id": rng.one_of([0, edit_id // 12], nulls=0),
        "submitted_at": rng.time(nulls=0),
        "table_name": table if rng.random() < 0.98 else "depots",
        "op": op,
        **fields,
    }

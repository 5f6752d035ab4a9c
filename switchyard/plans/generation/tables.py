"""Generate synthetic tables of any size that satisfy all constraints.

Each row is a function of the seed and its row number, so the tables are generated in parallel
without a shuffle and are reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from switchyard.functions.draws import RowRandomGenerator, word_at
from switchyard.functions.times import add_hours, moment
from switchyard.operators.frames import create_literal_df
from switchyard.schema import (
    POSITIONS,
    ROUTES,
    STAFF,
    STOPS,
    TRAIN_TYPES,
    TRAINS,
    TableSpec,
)

# Value pools for generated data: train types, job titles, cities and personal name parts.
TYPE_NAMES = (
    "Скорый",
    "Пассажирский",
    "Фирменный",
    "Скоростной",
    "Пригородный",
    "Международный",
)
POSITION_NAMES = (
    "Машинист",
    "Помощник машиниста",
    "Проводник",
    "Начальник поезда",
    "Диспетчер",
    "Старший кассир",
    "Техник путей",
    "Обходчик",
    "Охранник",
)
CITIES = (
    "Ижевск",
    "Москва",
    "Казань",
    "Екатеринбург",
    "Санкт-Петербург",
    "Новосибирск",
    "Нижний Новгород",
    "Челябинск",
    "Самара",
    "Омск",
    "Ростов-на-Дону",
    "Уфа",
    "Красноярск",
    "Пермь",
    "Воронеж",
    "Волгоград",
    "Краснодар",
    "Саратов",
    "Тюмень",
    "Тольятти",
)
SURNAMES = ("Иванов", "Петров", "Сидоров", "Смирнов", "Кузнецов", "Попов")
INITIALS = ("А.", "Б.", "В.", "Д.", "Е.", "М.")
PATRONYMICS = ("Иванович", "Петрович", "Сергеевич", "Алексеевич")

# Rows per unit of size for the tables that scale.
ROWS_PER_UNIT = {
    "stations": 20,
    "crews": 50,
    "trains": 100,
    "staff": 300,
    "routes": 200,
    "route_data": 100,
}

_CREW_MEMBER_FRACTION = 0.8
_JOURNEY_HOURS = 5
_STOP_OFFSET_HOURS = {"arrival_time": 2, "departure_time": 2.5}
# Routes depart hourly. Wrap around after 100 years to keep timestamps in range at any size.
_HORIZON_HOURS = 876_000


def build_stations(places: DataFrame) -> DataFrame:
    """Build a station for each input row of ``station_id`` and ``place``."""
    return places.selectExpr(
        "station_id",
        "concat(place, ' вокзал') AS name",
        "CAST(1000000000 + station_id AS string) AS inn",
        "concat('г. ', place, ', ул. Железнодорожная, ', station_id) AS address",
        "0 AS staff_count",
    )


@dataclass(frozen=True)
class DatasetGenerator:
    """Generates tables at scale factor ``size``, with the first departure an hour after ``start``."""

    spark: SparkSession
    size: int
    seed: int = 0
    start: str = "2025-01-01"

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"the size must be at least 1, not {self.size}")

    def row_count(self, table: str) -> int:
        fixed_counts = {
            "train_types": len(TYPE_NAMES),
            "positions": len(POSITION_NAMES),
        }
        return fixed_counts.get(table) or self.size * ROWS_PER_UNIT[table]

    def train_types(self) -> DataFrame:
        return self._listed(TRAIN_TYPES, TYPE_NAMES)

    def positions(self) -> DataFrame:
        return self._listed(POSITIONS, POSITION_NAMES)

    def stations(self, cities: Sequence[str] = CITIES) -> DataFrame:
        """Generate stations with cities assigned round-robin and ``staff_count`` set to zero."""
        city = word_at(cities, (col("id") - 1) % len(cities) + 1)
        return build_stations(
            self._series("stations").select("id", city).toDF("station_id", "place")
        )

    def crews(self) -> DataFrame:
        return self._series("crews").selectExpr(
            "id AS crew_id", "concat('Бригада №', id) AS crew_name"
        )

    def trains(self) -> DataFrame:
        return self._series("trains").select(
            col("id").alias("train_id"),
            *self._parents(TRAINS).values(),
            expr("concat('Поезд №', 100 + id) AS name"),
        )

    def staff(
        self, name_pools: Sequence[Sequence[str]] = (SURNAMES, INITIALS, PATRONYMICS)
    ) -> DataFrame:
        """Generate employees whose full name combines one random value from each name pool."""
        rng = RowRandomGenerator(self.seed, "id")
        foreign_keys = self._parents(STAFF)
        name_parts = [
            rng.word(f"staff.name_{index}", pool)
            for index, pool in enumerate(name_pools)
        ]
        has_crew = rng.uniform("staff.in_a_crew") < _CREW_MEMBER_FRACTION
        return self._series("staff").select(
            expr("CAST(100000000000 + id AS string) AS inn"),
            foreign_keys["station_id"],
            concat_ws(" ", *name_parts).alias("full_name"),
            foreign_keys["position_id"],
            when(has_crew, foreign_keys["crew_id"]).alias("crew_id"),
        )

    def departure_slots(self, table: str = "routes") -> DataFrame:
        """Generate a sequential ``id`` and an hourly departure ``slot`` for each row of a table."""
        hours = (col("id") - 1) % _HORIZON_HOURS + 1
        return self._series(table).withColumn(
            "slot", add_hours(moment(self.start), hours)
        )

    def routes(self) -> DataFrame:
        return self.departure_slots().withColumns(self._route()).select(*ROUTES.names)

    def stops(self) -> DataFrame:
        """Generate one stop per route for the first half of the routes."""
        return (
            self.departure_slots("route_data")
            .withColumns(self._stop())
            .select(*STOPS.names)
        )

    def routes_with_stops(self) -> DataFrame:
        """Generate routes with a ``stop`` struct, which is null for the second half of the routes."""
        stop = struct(*(self._stop()[name].alias(name) for name in STOPS.names[1:]))
        has_stop = col("id") <= self.row_count("route_data")
        columns = {**self._route(), "stop": when(has_stop, stop)}
        return self.departure_slots().withColumns(columns).select(*ROUTES.names, "stop")

    def _route(self) -> dict[str, Column]:
        times = {
            "departure_time": col("slot"),
            "arrival_time": add_hours(col("slot"), _JOURNEY_HOURS),
        }
        return {"route_id": col("id"), **self._parents(ROUTES), **times}

    def _stop(self) -> dict[str, Column]:
        times = {
            name: add_hours(col("slot"), hours)
            for name, hours in _STOP_OFFSET_HOURS.items()
        }
        return {
            **self._parents(STOPS),
            "route_id": col("id"),
            "stop_number": lit(1),
            **times,
        }

    def _series(self, table: str) -> DataFrame:
        return self.spark.range(
            1, self.row_count(table) + 1, numPartitions=self._tasks(table)
        )

    def _tasks(self, table: str) -> int:
        """Return the partition count: up to one per core, or more to target ten million rows each."""
        num_rows = self.row_count(table)
        cores = self.spark.sparkContext.defaultParallelism
        return max(1, min(cores, num_rows // 10_000), num_rows // 10_000_000)

    def _listed(self, spec: TableSpec, names: Sequence[str]) -> DataFrame:
        rows = (dict(zip(spec.names, row)) for row in enumerate(names, start=1))
        return create_literal_df(self.spark, rows, spec.ddl)

    def _parents(self, spec: TableSpec) -> dict[str, Column]:
        """Return an independently sampled parent id expression for each foreign key."""
        rng = RowRandomGenerator(self.seed, "id")
        return {
            key.name: rng.pick(
                f"{spec.name}.{key.name}", self.row_count(key.parent)
            ).alias(key.name)
            for key in spec.foreign_keys
        }

"""Declared schemas of the racing source tables and typed readers for them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(spec: str) -> str:
    return spec


# Source tables as the warehouse load receives them, as DDL; ids are 64-bit, text stays text.
SOURCE_SCHEMAS: dict[str, str] = {
    "circuits": _schema(
        "circuit_id bigint, circuit_ref string, name string, location string, country string, "
        "lat decimal(9,5), lng decimal(9,5), alt int, url string"),
    "constructors": _schema(
        "constructor_id bigint, constructor_ref string, name string, nationality string, url string"),
    "finish_statuses": _schema("status_id bigint, status string"),
    "drivers": _schema(
        "driver_id bigint, driver_ref string, number int, code string, forename string, "
        "surname string, dob date, nationality string, url string"),
    "races": _schema(
        "race_id bigint, series_id bigint, year int, round int, circuit_id bigint, name string, "
        "date date, time string, url string, fp1_date date, fp1_time string, fp2_date date, "
        "fp2_time string, fp3_date date, fp3_time string, quali_date date, quali_time string, "
        "sprint_date date, sprint_time string"),
    "results": _schema(
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, "
        "grid int, position int, position_text string, position_order int, points decimal(6,2), "
        "laps int, time string, milliseconds bigint, fastest_lap int, rank int, "
        "fastest_lap_time string, fastest_lap_speed decimal(7,3), status_id bigint"),
    "sprint_results": _schema(
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, "
        "grid int, position int, position_text string, position_order int, points decimal(6,2), "
        "laps int, time string, milliseconds bigint, fastest_lap int, fastest_lap_time string, "
        "status_id bigint"),
    "qualifying": _schema(
        "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, "
        "position int, q1 string, q2 string, q3 string"),
    "lap_times": _schema(
        "race_id bigint, driver_id bigint, lap int, position int, time string, "
        "milliseconds bigint, received_at timestamp"),
    "pit_stops": _schema(
        "race_id bigint, driver_id bigint, stop int, lap int, time string, duration string, "
        "milliseconds bigint"),
    "driver_standings": _schema(
        "driver_standings_id bigint, race_id bigint, driver_id bigint, points decimal(6,2), "
        "position int, position_text string, wins int"),
    "constructor_standings": _schema(
        "constructor_standings_id bigint, race_id bigint, constructor_id bigint, "
        "points decimal(6,2), position int, position_text string, wins int"),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def source_schema(name: str) -> T.StructType:
    """The declared schema of a source table (needs an active session to parse)."""
    return T.StructType.fromDDL(SOURCE_SCHEMAS[name])

# Declared keys: a table's first column, or the grain of the detail tables.
DECLARED_KEYS: dict[str, tuple[str, ...]] = {
    "circuits": ("circuit_id",),
    "constructors": ("constructor_id",),
    "finish_statuses": ("status_id",),
    "drivers": ("driver_id",),
    "races": ("race_id",),
    "results": ("result_id",),
    "sprint_results": ("result_id",),
    "qualifying": ("qualify_id",),
    "driver_standings": ("driver_standings_id",),
    "constructor_standings": ("constructor_standings_id",),
    "lap_times": ("race_id", "driver_id", "lap"),
    "pit_stops": ("race_id", "driver_id", "stop"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """The twelve typed source tables of one load, opened lazily on first use.

    Only the tables a job touches are opened, so a query over three tables never lists or
    reads the other nine. ``replace`` returns a copy with some tables swapped.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(SOURCE_TABLES)
        if unknown:
            raise ValueError(f"unknown source tables {sorted(unknown)}")
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in SOURCE_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        copy = Sources(self._loader, **self._frames)
        copy._frames.update(frames)
        return copy

    def items(self):
        return [(name, self.table(name)) for name in SOURCE_TABLES]


def _table_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The {name} source table.")


for _name in SOURCE_TABLES:
    setattr(Sources, _name, _table_property(_name))


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """The twelve source tables of a folder, each opened when first used."""
    return Sources(lambda name: read_table(spark, folder, name))

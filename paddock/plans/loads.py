"""Warehouse load jobs: full reloads of the basic and enriched stars and the audited
incremental load, writing tables under a warehouse folder on shared storage."""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import age_in_years
from paddock.operators.incremental import append_new, missing_rows, reload_members, scd1_merge, scd2_merge, upsert_changed
from paddock.operators.parallel import run_all
from paddock.operators.storage import StoredTable
from paddock.plans import dimensions as dims
from paddock.plans import facts, history
from paddock.plans.snapshot import SNAPSHOT_COLUMNS, race_weekend_from_facts
from paddock.session import checkpoint_root
from paddock.sources import SOURCE_TABLES, Sources
from paddock.sources.files import export_csv
from paddock.sources.jdbc import load_tables

BASIC_DIMENSIONS = ["dim_date", "dim_race", "dim_circuit", "dim_driver", "dim_constructor", "dim_status"]
BASIC_FACTS = ["fact_race_result", "fact_qualifying", "fact_lap_time", "fact_pit_stop", "fact_driver_standing"]
LAP_ORDER = ("driver_id", "lap")
ENRICHED_DIMENSIONS = BASIC_DIMENSIONS + ["dim_session_type"]
ENRICHED_FACTS = ["fact_result", "fact_qualifying", "fact_lap_time", "fact_pit_stop", "fact_driver_standing",
                  "fact_constructor_standing"]


def _replace(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a table by writing it as the table's next version (readers take the newest
    complete version), so a full reload never deletes or overwrites files in place."""
    return StoredTable(df.sparkSession, path).commit(df, partition_by)


def _keys(dim: DataFrame, natural: str, surrogate: str) -> DataFrame:
    return dim.select(natural, surrogate)


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every written table (Parquet footers answer these without a scan)."""
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ---------------------------------------------------------------- basic star


def basic_dimensions(spark: SparkSession, src: Sources, root: str) -> dict[str, DataFrame]:
    """Write the six dimensions of the basic star; keys restart at 1."""
    checkpoint_root(spark)
    return run_all({
        "dim_date": lambda: _replace(dims.calendar(spark, dt.date(1950, 1, 1), dt.date(2024, 12, 31)),
                                     f"{root}/dim_date"),
        "dim_race": lambda: _replace(dims.dim_race(src.races, src.sprint_results), f"{root}/dim_race"),
        "dim_circuit": lambda: _replace(dims.dim_circuit(src.circuits), f"{root}/dim_circuit"),
        "dim_driver": lambda: _replace(dims.dim_driver(src.drivers), f"{root}/dim_driver"),
        "dim_constructor": lambda: _replace(dims.dim_constructor(src.constructors), f"{root}/dim_constructor"),
        "dim_status": lambda: _replace(dims.dim_status_coarse(src.finish_statuses), f"{root}/dim_status"),
    })


def basic_results(src: Sources, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Grand Prix results that match every dimension, with the surrogate keys of all five."""
    results = facts.fact_result_basic(src).select(*facts.FACT_RESULT_BASIC_COLUMNS)
    for member in ("race", "circuit", "driver", "constructor", "status"):
        results = results.join(_keys(dimensions[f"dim_{member}"], f"{member}_id", f"{member}_key"), f"{member}_id")
    return results


def load_basic_star(spark: SparkSession, src: Sources, root: str) -> dict[str, DataFrame]:
    """Full reload of the basic star: six dimensions, then five facts whose rows must match
    every dimension (inner lookups); every table is replaced."""
    out = basic_dimensions(spark, src, root)
    race_k = _keys(out["dim_race"], "race_id", "race_key")
    circuit_k = _keys(out["dim_circuit"], "circuit_id", "circuit_key")
    driver_k = _keys(out["dim_driver"], "driver_id", "driver_key")
    team_k = _keys(out["dim_constructor"], "constructor_id", "constructor_key")
    quali = facts.basic_qualifying(src).drop("year", "decade").join(race_k, "race_id").join(
        driver_k, "driver_id").join(team_k, "constructor_id")
    laps = facts.basic_laps(src).join(race_k, "race_id").join(circuit_k, "circuit_id").join(driver_k, "driver_id")
    stops = facts.basic_pit_stops(src).join(race_k, "race_id").join(driver_k, "driver_id").join(
        team_k, "constructor_id")
    standings = facts.basic_driver_standings(src).join(race_k, "race_id").join(driver_k, "driver_id")
    out.update(run_all({
        "fact_race_result": lambda: _replace(basic_results(src, out), f"{root}/fact_race_result"),
        "fact_qualifying": lambda: _replace(quali, f"{root}/fact_qualifying"),
        "fact_lap_time": lambda: _replace(laps.withColumnRenamed("year", "race_year"), f"{root}/fact_lap_time",
                                          ("race_year",)),
        "fact_pit_stop": lambda: _replace(stops, f"{root}/fact_pit_stop"),
        "fact_driver_standing": lambda: _replace(standings, f"{root}/fact_driver_standing"),
    }))
    return out


def basic_star_counts(spark: SparkSession, src: Sources, root: str) -> DataFrame:
    return _counts(spark, load_basic_star(spark, src, root))


RECONCILE_PAIRS = [("fact_race_result", "results"), ("fact_qualifying", "qualifying"),
                   ("fact_lap_time", "lap_times"), ("fact_pit_stop", "pit_stops"),
                   ("fact_driver_standing", "driver_standings")]


def reconcile_counts(spark: SparkSession, src: Sources, loaded: dict[str, DataFrame]) -> DataFrame:
    """Loaded rows of each basic fact against its source table's rows, with a verdict."""
    rows = [(fact, source, src.table(source).count(), loaded[fact].count()) for fact, source in RECONCILE_PAIRS]
    out = spark.createDataFrame(rows, "fact_table string, source_table string, source_rows bigint, loaded_rows bigint")
    return out.withColumn("verdict", F.when(F.col("source_rows") == F.col("loaded_rows"), "OK").otherwise("MISMATCH"))


# ---------------------------------------------------------------- enriched star


def load_enriched_star(spark: SparkSession, src: Sources, root: str) -> dict[str, DataFrame]:
    """Full rebuild of the enriched star: seven dimensions, then six facts that keep every row
    (failed lookups leave null keys)."""
    checkpoint_root(spark)
    out: dict[str, DataFrame] = run_all({
        "dim_date": lambda: _replace(dims.race_calendar(src.races), f"{root}/dim_date"),
        "dim_circuit": lambda: _replace(dims.dim_circuit(src.circuits), f"{root}/dim_circuit"),
        "dim_race": lambda: _replace(dims.dim_race(src.races, src.sprint_results), f"{root}/dim_race"),
        "dim_driver": lambda: _replace(dims.dim_driver(src.drivers), f"{root}/dim_driver"),
        "dim_constructor": lambda: _replace(dims.dim_constructor(src.constructors), f"{root}/dim_constructor"),
        "dim_status": lambda: _replace(dims.dim_status_groups_keyword(src.finish_statuses), f"{root}/dim_status"),
        "dim_session_type": lambda: _replace(dims.dim_session_type(spark), f"{root}/dim_session_type"),
    })

    race_k = _keys(out["dim_race"], "race_id", "race_key")
    circuit_k = _keys(out["dim_circuit"], "circuit_id", "circuit_key")
    driver_k = _keys(out["dim_driver"], "driver_id", "driver_key")
    team_k = _keys(out["dim_constructor"], "constructor_id", "constructor_key")
    status_k = _keys(out["dim_status"], "status_id", "status_key")

    def keyed(df: DataFrame, *lookups) -> DataFrame:
        for frame, on in lookups:
            df = df.join(frame, on, "left")
        return df

    results = keyed(facts.fact_result(src).select(*facts.FACT_RESULT_COLUMNS), (race_k, "race_id"),
                    (circuit_k, "circuit_id"), (driver_k, "driver_id"), (team_k, "constructor_id"),
                    (status_k, "status_id"))
    quali = keyed(facts.fact_qualifying(src), (race_k, "race_id"), (driver_k, "driver_id"), (team_k, "constructor_id"))
    laps = keyed(facts.fact_lap_time(src), (race_k, "race_id"), (circuit_k, "circuit_id"), (driver_k, "driver_id"),
                 (team_k, "constructor_id")).withColumn("race_year", (F.col("date_key") / 10000).cast("int"))
    stops = keyed(facts.fact_pit_stop(src), (race_k, "race_id"), (circuit_k, "circuit_id"), (driver_k, "driver_id"),
                  (team_k, "constructor_id"))
    driver_standings = keyed(facts.fact_driver_standing(src), (race_k, "race_id"), (driver_k, "driver_id"))
    team_standings = keyed(facts.fact_constructor_standing(src), (race_k, "race_id"), (team_k, "constructor_id"))
    out.update(run_all({
        "fact_result": lambda: _replace(results, f"{root}/fact_result"),
        "fact_qualifying": lambda: _replace(quali, f"{root}/fact_qualifying"),
        # Laps were dealt out by race to drop resends, so buckets of races need no further shuffle.
        "fact_lap_time": lambda: StoredTable(spark, f"{root}/fact_lap_time", bucket_by="race_id", then_by=LAP_ORDER).commit(
            laps, dealt=True),
        "fact_pit_stop": lambda: _replace(stops, f"{root}/fact_pit_stop"),
        "fact_driver_standing": lambda: _replace(driver_standings, f"{root}/fact_driver_standing"),
        "fact_constructor_standing": lambda: _replace(team_standings, f"{root}/fact_constructor_standing"),
    }))
    return out


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Each table as its own CSV folder with a header; rows written per table."""
    written = run_all({name: (lambda df=df, name=name: export_csv(df, f"{folder}/{name}"))
                       for name, df in tables.items()})
    return spark.createDataFrame([(name, written[name]) for name in tables], "table_name string, rows_written bigint")


def bulk_load(spark: SparkSession, tables: dict[str, DataFrame], url: str, batch_size: int = 20000) -> None:
    """Insert every table into a database in batches, with one commit per table, dimensions before facts."""
    for dimension in (True, False):
        load_tables({n: df for n, df in tables.items() if n.startswith("dim_") == dimension}, url, batch_size=batch_size)


# ---------------------------------------------------------------- incremental warehouse

AUDIT_SCHEMA = ("audit_key int, batch_start timestamp, batch_end timestamp, batch_status string, "
                "rows_inserted bigint, error_message string, event int")
# Source tables that facts look up; an extract may leave out rows that a load has already brought.
HEADERS = ["circuits", "constructors", "finish_statuses", "drivers", "races"]
FACT_SOURCES = {
    "fact_race_result": ("results", "sprint_results"),
    "fact_qualifying": ("qualifying",),
    "fact_lap_time": ("lap_times",),
    "fact_pit_stop": ("pit_stops",),
    "fact_driver_standing": ("driver_standings",),
    "fact_constructor_standing": ("constructor_standings",),
}
INCREMENTAL_TABLES = ["dim_date", "dim_circuit", "dim_race", "dim_driver", "dim_constructor", "dim_status",
                      "fact_race_result", "fact_qualifying", "fact_lap_time", "fact_pit_stop",
                      "fact_driver_standing", "fact_constructor_standing", "fact_race_weekend"]

# Natural grain each fact is matched on when appending (whole distinct rows for laps and stops).
FACT_GRAINS = {
    "fact_race_result": ["session_type", "result_id"],
    "fact_qualifying": ["qualify_id"],
    # Source columns only: a race's date, and with it the derived year, may be filled in later.
    "fact_lap_time": ["race_id", "driver_id", "lap", "position", "lap_ms", "received_at"],
    "fact_pit_stop": ["race_id", "driver_id", "stop", "lap", "stop_time_of_day", "duration_ms"],
    "fact_driver_standing": ["driver_standings_id"],
    "fact_constructor_standing": ["constructor_standings_id"],
}
# Tells which laps were sent before, race by race.
LAP_DELIVERIES = "fact_lap_time_deliveries"


class Warehouse:
    """The incremental warehouse under one folder: dimensions, facts and a snapshot in buckets of
    races, the newest source rows that facts are derived from, and an audit log (latest event per
    audit key wins)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", bucket_by="race_id" if name.startswith("fact_") else None,
                           then_by=LAP_ORDER if name == "fact_lap_time" else ())

    def audit(self) -> DataFrame:
        """One row per run: its latest recorded state."""
        log = self.stored("audit").read()
        if log is None:
            return self.spark.createDataFrame([], AUDIT_SCHEMA).drop("event")
        latest = log.groupBy("audit_key").agg(F.max("event").alias("event"))
        return log.join(latest, ["audit_key", "event"]).drop("event").orderBy("audit_key")

    def record(self, audit_key: int, start: dt.datetime, end: dt.datetime | None, status: str,
               rows: int | None, error: str | None, event: int) -> None:
        row = self.spark.createDataFrame([(audit_key, start, end, status, rows, error, event)], AUDIT_SCHEMA)
        self.stored("audit").append(row)

    def table(self, name: str) -> DataFrame | None:
        return self.stored(name).read()

    def counts(self) -> DataFrame:
        rows = []
        for name in INCREMENTAL_TABLES:
            df = self.table(name)
            rows.append((name, 0 if df is None else df.count()))
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")


def _unknown_row(spark: SparkSession, dim: DataFrame, key: str, now: dt.datetime | None, versioned: bool) -> DataFrame:
    """The -1 member of a dimension: key -1, 'Unknown' text, other attributes null."""
    values = {}
    for f in dim.schema.fields:
        if f.name == key:
            values[f.name] = F.lit(-1).cast(f.dataType)
        elif f.name in ("row_inserted_at", "row_updated_at"):
            values[f.name] = F.lit(now).cast(f.dataType)
        elif versioned and f.name == "effective_date":
            values[f.name] = F.lit(dt.date(1900, 1, 1))
        elif versioned and f.name == "expiration_date":
            values[f.name] = F.lit(dt.date(9999, 12, 31))
        elif versioned and f.name == "is_current":
            values[f.name] = F.lit("Current")
        elif f.dataType.simpleString() == "string":
            values[f.name] = F.lit("Unknown")
        else:
            values[f.name] = F.lit(None).cast(f.dataType)
    return spark.range(1).select(*[values[f.name].alias(f.name) for f in dim.schema.fields])


def dimensions_with_unknown(spark: SparkSession, src: Sources, root: str) -> dict[str, DataFrame]:
    """Write the race, circuit, driver, constructor and status dimensions, each with one member of
    key -1 for lookups that fail. A reload at ``root`` changes no key and adds no second such member."""
    checkpoint_root(spark)

    def load(member: str, attributes: DataFrame, order: list | None = None) -> DataFrame:
        table, key = StoredTable(spark, f"{root}/dim_{member}"), f"{member}_key"
        old = table.read()
        members = reload_members(_known(old, key), attributes, f"{member}_id", key, order)
        unknown = _unknown_row(spark, members, key, None, versioned=False) if old is None else old.where(F.col(key) == -1)
        return table.commit(members.unionByName(unknown))

    return run_all({
        "dim_race": lambda: load("race", dims.race_attributes(src.races, src.sprint_results), dims.race_order()),
        "dim_circuit": lambda: load("circuit", dims.circuit_attributes(src.circuits)),
        "dim_driver": lambda: load("driver", dims.driver_attributes(src.drivers)),
        "dim_constructor": lambda: load("constructor", dims.constructor_attributes(src.constructors)),
        "dim_status": lambda: load("status", dims.dim_status_groups(src.finish_statuses)),
    })


def keyed_results(src: Sources, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every Grand Prix and sprint result with its surrogate keys; -1 where a lookup fails."""
    results = facts.fact_result(src).select(*facts.FACT_RESULT_COLUMNS)
    for member in ("race", "circuit", "driver", "constructor", "status"):
        results = _type1_key(results, dimensions[f"dim_{member}"], f"{member}_id", f"{member}_key")
    return results


def _merge_dimension(wh: Warehouse, name: str, merged: DataFrame, key: str, now: dt.datetime,
                     versioned: bool) -> DataFrame:
    """Commit the merged members with the unknown one, which stays as it was first written."""
    stored = wh.table(name)
    unknown = _unknown_row(wh.spark, merged, key, now, versioned)
    if stored is not None and not (kept := stored.where(F.col(key) == -1)).isEmpty():
        unknown = kept.select(unknown.columns)
    with_unknown = dims.with_unknown_member(merged, unknown, key)
    return wh.stored(name).commit(with_unknown)


def _known(dim: DataFrame | None, key: str) -> DataFrame | None:
    return None if dim is None else dim.where(F.col(key) != -1)


def lay_over_stored(wh: Warehouse, src: Sources) -> Sources:
    """``src`` with the stored circuits, teams, statuses, drivers and races that it doesn't hold itself.

    The result is stored for later loads, so that an extract may leave out what hasn't changed.
    """
    def lay(name: str) -> DataFrame:
        table, given = wh.stored(f"source_{name}"), src.table(name)
        stored = table.read()
        if stored is None:
            return table.commit(given)
        if given.isEmpty():
            return stored
        return table.commit(given.unionByName(missing_rows(stored, given, [given.columns[0]])))

    return src.replace(**run_all({name: (lambda name=name: lay(name)) for name in HEADERS}))


def load_dimensions(wh: Warehouse, src: Sources, now: dt.datetime) -> dict[str, DataFrame]:
    """Type 1 merges (date, circuit, race, status) and Type 2 merges (driver, constructor)."""
    spark = wh.spark
    checkpoint_root(spark)

    def calendar_days() -> DataFrame:
        dates = wh.stored("dim_date")
        wanted = dims.calendar(spark, dt.date(1950, 1, 1), dt.date(2030, 12, 31))
        existing = dates.read()
        if existing is None:
            return dates.commit(wanted)
        missing = dims.add_missing_days(existing, wanted)
        return dates.commit(existing.unionByName(missing)) if missing.limit(1).count() else existing

    def type1(name: str, attrs: DataFrame, natural: str, key: str, order=None) -> DataFrame:
        cols = [c for c in attrs.columns if c != natural]
        merged = scd1_merge(_known(wh.table(name), key), attrs, natural, cols, now, surrogate=key, order=order)
        return _merge_dimension(wh, name, merged, key, now, versioned=False)

    def type2(name: str, attrs: DataFrame, natural: str, key: str, t1: list[str], t2: list[str]) -> DataFrame:
        merged = scd2_merge(_known(wh.table(name), key), attrs, natural, t1, t2, now, surrogate=key)
        return _merge_dimension(wh, name, merged, key, now, versioned=True)

    def race_attributes() -> DataFrame:
        """A race known to have had a sprint keeps the flag when its sprint rows aren't sent again."""
        new, stored = dims.race_attributes(src.races, src.sprint_results), wh.table("dim_race")
        if stored is None:
            return new
        before = stored.select("race_id", F.col("has_sprint").alias("_before"))
        return new.join(before, "race_id", "left").withColumn("has_sprint", F.greatest("has_sprint", "_before")).select(new.columns)

    # The six dimensions are independent of each other, so their merges run side by side.
    return run_all({
        "dim_date": calendar_days,
        "dim_circuit": lambda: type1("dim_circuit", dims.circuit_attributes(src.circuits), "circuit_id",
                                     "circuit_key"),
        "dim_race": lambda: type1("dim_race", race_attributes(), "race_id", "race_key", dims.race_order()),
        "dim_status": lambda: type1("dim_status", dims.dim_status_groups(src.finish_statuses), "status_id",
                                    "status_key"),
        "dim_driver": lambda: type2("dim_driver", history.driver_versioned_attributes(src.drivers), "driver_id",
                                    "driver_key", history.DRIVER_TYPE1, history.DRIVER_TYPE2),
        "dim_constructor": lambda: type2("dim_constructor", history.constructor_versioned_attributes(src.constructors),
                                         "constructor_id", "constructor_key", history.CONSTRUCTOR_TYPE1,
                                         history.CONSTRUCTOR_TYPE2),
    })


def _as_of_key(df: DataFrame, versions: DataFrame, natural: str, key: str) -> DataFrame:
    """Surrogate key of the version valid on the race date; -1 when none matches."""
    v = versions.where(F.col(key) != -1).select(
        F.col(natural).alias("_n"), F.col("effective_date").alias("_from"), F.col("expiration_date").alias("_to"),
        F.col(key).alias(f"_{key}"))
    cond = (df[natural] == v["_n"]) & (v["_from"] <= df["_race_date"]) & (df["_race_date"] <= v["_to"])
    joined = df.join(v, cond, "left")
    return joined.withColumn(key, F.coalesce(F.col(f"_{key}"), F.lit(-1)).cast("long")).drop(
        "_n", "_from", "_to", f"_{key}")


def _type1_key(df: DataFrame, dim: DataFrame, natural: str, key: str) -> DataFrame:
    k = dim.where(F.col(key) != -1).select(F.col(natural).alias(f"_{natural}"), F.col(key).alias(f"_{key}"))
    joined = df.join(k, df[natural] == k[f"_{natural}"], "left")
    return joined.withColumn(key, F.coalesce(F.col(f"_{key}"), F.lit(-1)).cast("long")).drop(
        f"_{natural}", f"_{key}")


def fact_batch(name: str, src: Sources, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Rows of one fact with point-in-time driver and team keys and Type 1 keys."""
    dated = src.races.select("race_id", F.col("date").alias("_race_date"))
    rows = {
        "fact_race_result": lambda: facts.fact_result(src).select(*facts.FACT_RESULT_COLUMNS),
        "fact_qualifying": lambda: facts.fact_qualifying(src),
        "fact_lap_time": lambda: facts.fact_lap_time(src).withColumn("race_year", (F.col("date_key") / 10000).cast("int")),
        "fact_pit_stop": lambda: facts.fact_pit_stop(src),
        "fact_driver_standing": lambda: facts.fact_driver_standing(src),
        "fact_constructor_standing": lambda: facts.fact_constructor_standing(src),
    }[name]()
    out = rows.join(dated, "race_id", "left")
    for member in ("race", "circuit", "status"):
        if f"{member}_id" in rows.columns:
            out = _type1_key(out, dimensions[f"dim_{member}"], f"{member}_id", f"{member}_key")
    for member in ("driver", "constructor"):
        if f"{member}_id" in rows.columns:
            out = _as_of_key(out, dimensions[f"dim_{member}"], f"{member}_id", f"{member}_key")
    return out.drop("_race_date")


def sent_keys(name: str, src: Sources) -> DataFrame:
    """The grain of one fact's source rows, for which nothing has to be looked up."""
    rows = {
        "fact_race_result": lambda: facts.result_sessions(src),
        "fact_qualifying": lambda: src.qualifying,
        "fact_pit_stop": lambda: facts.stop_measures(src.pit_stops),
        "fact_driver_standing": lambda: src.driver_standings,
        "fact_constructor_standing": lambda: src.constructor_standings,
    }[name]()
    return rows.select(*FACT_GRAINS[name])


def append_fact(wh: Warehouse, name: str, src: Sources, dimensions: dict[str, DataFrame], buckets: list[int], audit_key: int) -> int:
    """Append the rows of one fact that aren't stored yet; returns their number.

    Keys alone tell whether there are any. Whole rows are built and moved only then.
    """
    table = wh.stored(name)
    stored = table.read(buckets=buckets)
    if stored is not None and missing_rows(sent_keys(name, src), stored.hint("merge"), FACT_GRAINS[name]).isEmpty():
        return 0
    batch = fact_batch(name, src, dimensions).withColumn("audit_key", F.lit(audit_key))
    return append_new(stored, batch, FACT_GRAINS[name], table.append)


def check_source_keys(src: Sources) -> None:
    """Raise unless the first column of every source table is filled and holds no value twice.

    Laps and stops have no such key: their resends are dropped while loading.
    """
    def broken(name: str) -> str | None:
        key = src.table(name).columns[0]
        counts = src.table(name).groupBy(key).count()
        return None if counts.where((F.col("count") > 1) | F.col(key).isNull()).isEmpty() else f"{name}.{key}"

    keyed = [name for name in SOURCE_TABLES if name not in ("lap_times", "pit_stops")]
    found = [b for b in run_all({name: (lambda name=name: broken(name)) for name in keyed}).values() if b]
    if found:
        raise ValueError(f"repeated or missing source keys: {', '.join(found)}")


def lap_deliveries(laps: DataFrame) -> DataFrame:
    """One row per race that tells whether the same laps were sent before, in whatever order.

    It holds their number and the sums of two hashes of each row, in halves that can't overflow.
    """
    columns = ["race_id", "driver_id", "lap", "position", "milliseconds", "received_at"]
    hashes = {"a": F.xxhash64(*columns), "b": F.xxhash64(*reversed(columns))}
    halves = {f"{name}_{half}": F.sum(part(value)) for name, value in hashes.items() for half, part in (
        ("high", lambda h: F.shiftrightunsigned(h, 32)), ("low", lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF))))}
    return laps.groupBy("race_id").agg(F.count(F.lit(1)).alias("laps"), *[v.alias(k) for k, v in halves.items()])


def append_laps(wh: Warehouse, src: Sources, dimensions: dict[str, DataFrame], buckets: list[int], audit_key: int) -> int:
    """Append the laps that aren't stored yet; returns their number.

    A race whose laps were all sent before, as they are now, is passed over. Others are compared row by row,
    unless none of them has stored laps.
    """
    table, seen = wh.stored("fact_lap_time"), wh.stored(LAP_DELIVERIES)
    given = lap_deliveries(src.lap_times).checkpoint()
    sent = missing_rows(given, seen.read(buckets=buckets), given.columns).checkpoint()
    stored = table.read(buckets=buckets)
    if stored is not None:
        number = sent.count()
        if not number:
            return 0
        races = sent.select(F.col("race_id").alias("_sent"))
        if number < given.count():
            src = src.replace(lap_times=src.lap_times.join(races, F.col("race_id").eqNullSafe(F.col("_sent")), "left_semi"))
        if missing_rows(sent, stored.select("race_id").distinct(), ["race_id"]).count() == number:
            stored = None
        else:
            stored = stored.join(races, F.col("race_id").eqNullSafe(F.col("_sent")), "left_semi")
    batch = fact_batch("fact_lap_time", src, dimensions).withColumn("audit_key", F.lit(audit_key))
    added = append_new(stored, batch, FACT_GRAINS["fact_lap_time"], lambda rows: table.append(rows, dealt=stored is None))
    seen.append(sent)
    return added


def refresh_snapshot(wh: Warehouse, buckets: set[int] | None, audit_key: int) -> int:
    """Bring the race-weekend snapshot in line with the stored facts, for the races in ``buckets``
    (None: all); changed rows take ``audit_key``. Returns how many did."""
    snapshot, races = wh.stored("fact_race_weekend"), wh.table("source_races")
    buckets = {*range(snapshot.buckets)} if buckets is None else buckets
    if not buckets:
        return 0
    loaded = {name: wh.stored(name).read(buckets=buckets) for name in ("fact_race_result", "fact_qualifying", "fact_pit_stop")}
    weekend = race_weekend_from_facts(
        races.where(snapshot.bucket().isin(*buckets)), wh.table("source_circuits"),
        loaded["fact_race_result"].where(F.col("session_type") == 1), loaded["fact_qualifying"], loaded["fact_pit_stop"])
    compared = [c for c in SNAPSHOT_COLUMNS if c != "race_id"]
    new_rows, _ = upsert_changed(snapshot.read(buckets=buckets), weekend, ["race_id"], compared, {"audit_key": F.lit(audit_key)})
    snapshot.replace_buckets(new_rows, buckets)
    return snapshot.read(buckets=buckets).where(F.col("audit_key") == audit_key).count()


def load_incremental(spark: SparkSession, src: Sources, root: str, now: dt.datetime,
                     after_step: Callable[[str], None] | None = None,
                     clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """Audited incremental load; returns the run's audit row.

    The audit row is written 'Running' first. A delivery with a repeated or missing source key is
    refused before any table changes. Then dimensions are merged, facts append the rows whose
    grain is absent (with the run's audit key), then the race-weekend snapshot is upserted.
    The row ends 'Succeeded' with the rows inserted, or 'Failed' with the error message, and the
    error is raised again. A failed run is repaired by running it again: rows already appended
    are matched on their grain and not written twice. ``after_step`` is called with each table
    name once it is written; ``clock`` gives the end time (the wall clock by default).

    A delivery may hold only new rows, and whole tables may be empty: what facts look up is taken from
    the warehouse where the delivery lacks it. A race's qualifying comes in one delivery, and its
    results before or with its laps and stops. Of the stored facts and snapshot, only the buckets of
    the delivered races are read, or all of the snapshot where races or circuits are delivered.
    """
    wh = Warehouse(spark, root)
    previous = wh.audit()
    audit_key = 1 if previous.limit(1).count() == 0 else int(previous.agg(F.max("audit_key")).collect()[0][0]) + 1
    wh.record(audit_key, now, None, "Running", None, None, 1)
    ended = clock or dt.datetime.now
    try:
        check_source_keys(src)
        known = lay_over_stored(wh, src)
        dimensions = load_dimensions(wh, known, now)
        inserted, touched = 0, set()
        for name, sources in FACT_SOURCES.items():
            table = wh.stored(name)
            buckets = table.buckets_of(reduce(DataFrame.union, [src.table(s).select("race_id") for s in sources]))
            if name in ("fact_lap_time", "fact_pit_stop"):  # whose team is that of the driver's result
                results = wh.stored("fact_race_result").read(buckets=buckets)
                known = known.replace(results=results.where(F.col("session_type") == 1))
            if name == "fact_lap_time" and (buckets or not table.exists()):
                inserted += append_laps(wh, known, dimensions, buckets, audit_key)
            elif buckets or not table.exists():
                inserted += append_fact(wh, name, known, dimensions, buckets, audit_key)
            touched.update(buckets)
            if after_step:
                after_step(name)
        whole = not (src.races.isEmpty() and src.circuits.isEmpty())
        inserted += refresh_snapshot(wh, None if whole else touched, audit_key)
        if after_step:
            after_step("fact_race_weekend")
        wh.record(audit_key, now, ended(), "Succeeded", inserted, None, 2)
    except Exception as exc:
        message = str(exc) or traceback.format_exception_only(type(exc), exc)[-1].strip()
        wh.record(audit_key, now, ended(), "Failed", None, message, 2)
        raise
    return wh.audit().where(F.col("audit_key") == audit_key)


def back_out_load(spark: SparkSession, root: str, audit_key: int) -> int:
    """Remove the fact rows that one load brought and bring the snapshot in line; returns their number.

    The load's audit row and its dimension members stay, as do all rows of other loads. Only buckets
    that hold such rows are written anew. Sending the delivery again brings the rows back.
    """
    wh, removed, touched = Warehouse(spark, root), 0, set()
    for name in FACT_SOURCES:
        table = wh.stored(name)
        rows = table.read()
        own = rows.where(F.col("audit_key") == audit_key)
        if buckets := table.buckets_of(own):
            removed += own.count()
            if name == "fact_lap_time" and (seen := wh.stored(LAP_DELIVERIES)).exists():  # these may be sent again
                seen.replace_buckets(seen.read(buckets=buckets).limit(0), buckets)
            table.replace_buckets(table.read(buckets=buckets).where(F.col("audit_key") != audit_key), buckets, dealt=True)
            touched.update(buckets)
    refresh_snapshot(wh, touched, audit_key)
    return removed


def _looked_up_again(wh: Warehouse, rows: DataFrame, roles: list[str]) -> DataFrame:
    """Fact ``rows`` with ``_new_<role>``, the key to use from now on: a member's key stays as it is."""
    date = F.to_date(F.when(F.col("date_key") > 0, F.col("date_key")).cast("string"), "yyyyMMdd")
    rows = rows.withColumn("_race_date", date)
    for role in roles:
        key, new = f"{role}_key", f"_new_{role}"
        rows = _as_of_key(rows.withColumnRenamed(key, "_old"), wh.table(f"dim_{role}"), f"{role}_id", key)
        rows = rows.withColumn(new, F.when(F.col("_old") == -1, F.col(key)).otherwise(F.col("_old")))
        rows = rows.drop(key).withColumnRenamed("_old", key)
    return rows


def _with_late_members(wh: Warehouse, rows: DataFrame, roles: list[str]) -> DataFrame:
    """Fact ``rows`` under their new keys; a result's age and home flag follow from a late driver."""
    mended = _looked_up_again(wh, rows, roles)
    values = {f"{role}_key": F.col(f"_new_{role}") for role in roles}
    if "driver_age" in rows.columns:
        drivers = dims.driver_attributes(wh.table("source_drivers")).select("driver_id", "date_of_birth", "nationality_country")
        circuits = dims.circuit_attributes(wh.table("source_circuits")).select("circuit_id", "country")
        mended = mended.join(drivers, "driver_id", "left").join(circuits, "circuit_id", "left")
        late = F.col("_new_driver") != F.col("driver_key")
        home = F.when(F.col("nationality_country") == F.col("country"), 1).otherwise(0)
        values["driver_age"] = F.when(late, age_in_years("date_of_birth", "_race_date")).otherwise(F.col("driver_age"))
        values["is_home"] = F.when(late, home).otherwise(F.col("is_home"))
    return mended.select([values.get(c, F.col(c)).alias(c) for c in rows.columns])


def repair_unknown_members(spark: SparkSession, root: str) -> DataFrame:
    """Point fact rows that were loaded under the unknown driver or team to members that came later.

    ``fact_table, role, repaired, unknown``: rows that now have a member, and rows still without one.
    Members are looked up as in a load, valid on the race date. Rows that have a member keep it, and only
    buckets with rows to repair are written anew, so that a further run writes nothing.
    """
    wh, found = Warehouse(spark, root), []
    for name in FACT_SOURCES:
        table = wh.stored(name)
        rows = table.read()
        roles = [role for role in ("driver", "constructor") if f"{role}_key" in rows.columns]
        waiting = rows.where(reduce(Column.__or__, [F.col(f"{role}_key") == -1 for role in roles]))
        counts = _looked_up_again(wh, waiting, roles).groupBy(table.bucket().alias("bucket")).agg(*[
            count for role in roles for count in (
                F.count_if(F.col(f"_new_{role}") != F.col(f"{role}_key")).alias(f"repaired_{role}"),
                F.count_if(F.col(f"_new_{role}") == -1).alias(f"unknown_{role}"))]).collect()  # a row per bucket
        if buckets := [c.bucket for c in counts if any(c[f"repaired_{role}"] for role in roles)]:
            table.replace_buckets(_with_late_members(wh, table.read(buckets=buckets), roles), buckets, dealt=True)
        found += [(name, role, sum(c[f"repaired_{role}"] for c in counts), sum(c[f"unknown_{role}"] for c in counts)) for role in roles]
    return spark.createDataFrame(found, "fact_table string, role string, repaired bigint, unknown bigint")

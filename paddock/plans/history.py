"""Load-by-load jobs of the racing warehouse: merged dimensions, fact appends, snapshot upserts.

Each job takes the batches of successive loads (DataFrames and load times) and a folder on
shared storage, writes a new table version (or appends) per load, and returns the result the
caller asked about. Batches come from whatever delivers source extracts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.incremental import append_new, lookup_as_of, scd1_merge, scd2_merge, upsert_changed
from paddock.operators.keys import assign_keys
from paddock.operators.storage import StoredTable
from paddock.plans.dimensions import circuit_attributes, constructor_attributes, driver_attributes
from paddock.plans.snapshot import SNAPSHOT_COLUMNS, fact_race_weekend
from paddock.sources import Sources

CIRCUIT_ATTRIBUTES = ["circuit_ref", "circuit_name", "city", "country", "continent", "latitude", "longitude",
                      "altitude"]
DRIVER_TYPE1 = ["driver_ref", "first_name", "full_name"]
DRIVER_TYPE2 = ["driver_code", "permanent_number", "nationality", "nationality_country"]
CONSTRUCTOR_TYPE1 = ["constructor_ref"]
CONSTRUCTOR_TYPE2 = ["constructor_name", "nationality"]


def driver_versioned_attributes(drivers: DataFrame) -> DataFrame:
    """Driver attributes as the versioned dimension stores them (text, with fill-in values)."""
    a = driver_attributes(drivers)
    return a.select(
        "driver_id", *DRIVER_TYPE1,
        F.coalesce("driver_code", F.lit("N/A")).alias("driver_code"),
        F.coalesce(F.col("permanent_number").cast("string"), F.lit("N/A")).alias("permanent_number"),
        F.coalesce("nationality", F.lit("Unknown")).alias("nationality"),
        "nationality_country")


def constructor_versioned_attributes(constructors: DataFrame) -> DataFrame:
    a = constructor_attributes(constructors)
    return a.select("constructor_id", "constructor_ref", "constructor_name",
                    F.coalesce("nationality", F.lit("Unknown")).alias("nationality"))


def merge_circuit_loads(spark: SparkSession, loads: Sequence[tuple[DataFrame, dt.datetime]], root: str) -> DataFrame:
    """Type 1 merges of the circuit dimension, one new table version per load."""
    table = StoredTable(spark, f"{root}/dim_circuit")
    for circuits, now in loads:
        merged = scd1_merge(table.read(), circuit_attributes(circuits), "circuit_id", CIRCUIT_ATTRIBUTES, now,
                            surrogate="circuit_key")
        table.commit(merged)
    return table.read()


def merge_driver_loads(spark: SparkSession, loads: Sequence[tuple[DataFrame, dt.datetime]], root: str) -> DataFrame:
    """Type 1 and Type 2 merges of the driver dimension, one new table version per load."""
    table = StoredTable(spark, f"{root}/dim_driver")
    for drivers, now in loads:
        merged = scd2_merge(table.read(), driver_versioned_attributes(drivers), "driver_id", DRIVER_TYPE1,
                            DRIVER_TYPE2, now, surrogate="driver_key")
        table.commit(merged)
    return table.read()


def merge_constructor_loads(spark: SparkSession, loads: Sequence[tuple[DataFrame, dt.datetime]],
                            root: str) -> DataFrame:
    """Type 1 and Type 2 merges of the constructor dimension, one new table version per load."""
    table = StoredTable(spark, f"{root}/dim_constructor")
    for constructors, now in loads:
        merged = scd2_merge(table.read(), constructor_versioned_attributes(constructors), "constructor_id",
                            CONSTRUCTOR_TYPE1, CONSTRUCTOR_TYPE2, now, surrogate="constructor_key")
        table.commit(merged)
    return table.read()


def race_dates(results: DataFrame, races: DataFrame) -> DataFrame:
    return results.join(races.select("race_id", F.col("date").alias("race_date")), "race_id", "left")


def point_in_time_drivers(results: DataFrame, races: DataFrame, versions: DataFrame) -> DataFrame:
    """Each result with the driver version valid on its race date (both ends inclusive)."""
    dated = race_dates(results.select("result_id", "race_id", "driver_id"), races)
    looked = lookup_as_of(dated, versions, "driver_id", "race_date", ["effective_date", "driver_code"])
    return looked.select("result_id", "driver_id", "race_date", "effective_date", "driver_code")


def driver_keys_for_facts(facts: DataFrame, races: DataFrame, versions: DataFrame) -> DataFrame:
    """Driver surrogate key per fact row: the version valid on the race date; when the date is
    unknown, the version current at load time; -1 when the driver is unknown."""
    dated = race_dates(facts, races)
    as_of = lookup_as_of(dated, versions.select("driver_id", "effective_date", "expiration_date",
                                                F.col("driver_key").alias("_as_of_key")),
                         "driver_id", "race_date", ["_as_of_key"])
    current = versions.where(F.col("is_current") == "Current").select(
        "driver_id", F.col("driver_key").alias("_current_key"))
    keyed = as_of.join(current, "driver_id", "left")
    fallback = F.when(F.col("race_date").isNull(), F.col("_current_key"))
    return keyed.withColumn("driver_key", F.coalesce("_as_of_key", fallback, F.lit(-1)).cast("long")).drop(
        "_as_of_key", "_current_key")


def driver_version_report(versions: DataFrame, keyed_facts: DataFrame) -> DataFrame:
    """Versions of drivers with more than one version, with the number of fact rows on each."""
    per_driver = versions.groupBy("driver_id").agg(F.count(F.lit(1)).alias("_versions"))
    multi = versions.join(per_driver.where(F.col("_versions") > 1).select("driver_id"), "driver_id", "left_semi")
    counts = keyed_facts.groupBy("driver_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = multi.join(counts, "driver_key", "left")
    return out.select("driver_id", "effective_date", "expiration_date", "is_current", "driver_code",
                      F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")
                      ).orderBy("driver_id", "effective_date")


def append_loads(spark: SparkSession, batches: Sequence[DataFrame], grain: Sequence[str], root: str) -> DataFrame:
    """Append-if-absent loads of one fact: rows added per load (reruns and changed rows add 0)."""
    table = StoredTable(spark, root)
    added = []
    for n, batch in enumerate(batches, start=1):
        count = append_new(table.read(), batch, grain, table.append)
        added.append((n, count))
    return spark.createDataFrame(added, "load_number int, rows_added bigint")


def upsert_snapshot_loads(spark: SparkSession, batches: Sequence[Sources], root: str) -> tuple[DataFrame, list[int]]:
    """Race-weekend snapshot upserts, audit key = load number; returns the final table and the
    inserted-plus-updated row count of each load."""
    table = StoredTable(spark, f"{root}/fact_race_weekend")
    touched = []
    for audit_key, src in enumerate(batches, start=1):
        new_table, _ = upsert_changed(table.read(), fact_race_weekend(src), ["race_id"],
                                          [c for c in SNAPSHOT_COLUMNS if c != "race_id"],
                                          {"audit_key": F.lit(audit_key)})
        stored = table.commit(new_table)
        touched.append(stored.where(F.col("audit_key") == audit_key).count())
    return table.read(), touched


def key_members(spark: SparkSession, batches: Sequence[DataFrame], key: str, surrogate: str, root: str) -> DataFrame:
    """Dense surrogate keys that later loads continue: keys already given never change and
    members new to a load get the next keys in natural-id order."""
    table = StoredTable(spark, root)
    for n, batch in enumerate(batches, start=1):
        existing = table.read()
        members = batch.select(key).where(F.col(key).isNotNull()).distinct()
        fresh = members if existing is None else members.join(existing.select(key), key, "left_anti")
        start = 0 if existing is None else int(existing.agg(F.max(surrogate)).collect()[0][0] or 0)
        keyed = assign_keys(fresh, [key], surrogate, start_after=start).withColumn("load_number", F.lit(n))
        table.append(keyed.select(key, surrogate, "load_number"))
    return table.read()



"""Data-quality jobs of the racing warehouse: keys, references, column rules, hierarchies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import clean_text
from paddock.operators.quality import (
    ColumnRule,
    check_captions,
    check_columns,
    check_references,
    check_single_parent,
    check_unique,
)
from paddock.plans.dimensions import circuit_attributes, driver_attributes
from paddock.sources import DECLARED_KEYS, SOURCE_SCHEMAS, Sources, read_sources

# Extra keys declared besides each table's first column.
GRAIN_KEYS = [("qualifying", ("race_id", "driver_id"))]

# (child table, column, parent table, parent key)
REFERENCES = [
    *[(t, "race_id", "races", "race_id") for t in (
        "results", "sprint_results", "qualifying", "lap_times", "pit_stops", "driver_standings",
        "constructor_standings")],
    *[(t, "driver_id", "drivers", "driver_id") for t in (
        "results", "sprint_results", "qualifying", "lap_times", "pit_stops", "driver_standings")],
    *[(t, "constructor_id", "constructors", "constructor_id") for t in (
        "results", "sprint_results", "qualifying", "constructor_standings")],
    *[(t, "status_id", "finish_statuses", "status_id") for t in ("results", "sprint_results")],
    ("races", "circuit_id", "circuits", "circuit_id"),
]

# Column rules taken from the warehouse definitions.
COLUMN_RULES = [
    ColumnRule("results", "race_id", "not_null"),
    ColumnRule("results", "driver_id", "not_null"),
    ColumnRule("results", "position_order", "not_null"),
    ColumnRule("races", "date", "not_null"),
    ColumnRule("results", "grid", "min", 0),
    ColumnRule("results", "points", "min", 0),
    ColumnRule("lap_times", "lap", "min", 1),
    ColumnRule("lap_times", "milliseconds", "min", 1),
    ColumnRule("races", "round", "max", 255),
    ColumnRule("drivers", "code", "max_length", 3),
    ColumnRule("drivers", "driver_ref", "max_length", 50),
    ColumnRule("finish_statuses", "status", "max_length", 50),
    ColumnRule("circuits", "name", "max_length", 100),
    ColumnRule("circuits", "country", "max_length", 40),
    ColumnRule("results", "position_text", "max_length", 5),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_key_violations(src: Sources) -> DataFrame:
    checks = [check_unique(src.table(t), t, keys) for t, keys in DECLARED_KEYS.items()]
    checks += [check_unique(src.table(t), t, keys) for t, keys in GRAIN_KEYS]
    return _union(checks)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the declared primary and grain keys of the source tables."""
    return unique_key_violations(read_sources(spark, folder))


def reference_violations(src: Sources) -> DataFrame:
    return check_references(src.table, REFERENCES)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every orphan foreign-key value in the source tables; null references pass."""
    return reference_violations(read_sources(spark, folder))


def _is_text(table: str, column: str) -> bool:
    spec = SOURCE_SCHEMAS[table]
    for part in spec.split(","):
        bits = part.split()
        if bits and bits[0] == column:
            return bits[1] == "string"
    return False


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per column rule on cleaned values (text trimmed, null tokens null)."""
    src = read_sources(spark, folder)
    tables = sorted({r.table for r in COLUMN_RULES})

    def cleaner(table):
        return lambda c: clean_text(c) if _is_text(table, c) else F.col(c)

    return _union([check_columns(src.table(t), t, [r for r in COLUMN_RULES if r.table == t], cleaner(t))
                   for t in tables])


def check_hierarchies(spark: SparkSession, folder: str) -> DataFrame:
    """Cities under several countries (circuit hierarchy) and drivers without a caption."""
    src = read_sources(spark, folder)
    circuits = circuit_attributes(src.circuits)
    drivers = driver_attributes(src.drivers)
    return check_single_parent(circuits, "circuit", "city", "country").unionByName(
        check_captions(drivers, "driver", "driver_id", "full_name"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)


def _unique_sql(table: str, keys) -> str:
    value = " || ',' || ".join(f"coalesce(CAST({k} AS VARCHAR), 'null')" for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, {value} AS key_value, "
            f"count(*) AS rows FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR bool_or({nulls})")


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    [_unique_sql(t, k) for t, k in DECLARED_KEYS.items()] + [_unique_sql(t, k) for t, k in GRAIN_KEYS])

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST({col} AS BIGINT) AS orphan_value, count(*) AS rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pk in REFERENCES)


def _rule_sql(r: ColumnRule) -> str:
    value = (f"(CASE WHEN trim({r.column}) IN ('\\N', '') THEN NULL ELSE trim({r.column}) END)"
             if _is_text(r.table, r.column) else r.column)
    cond = {"not_null": f"{value} IS NULL", "min": f"{value} < {r.limit}", "max": f"{value} > {r.limit}",
            "max_length": f"length({value}) > {r.limit}"}[r.rule]
    limit = "" if r.limit is None else str(r.limit)
    return (f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.rule}' AS rule, '{limit}' AS \"limit\", "
            f"count(*) FILTER (WHERE {cond}) AS violations FROM {r.table}")


CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(_rule_sql(r) for r in COLUMN_RULES)

CHECK_HIERARCHIES_SQL = """
WITH c AS (SELECT coalesce(CASE WHEN trim(location) IN ('\\N', '') THEN NULL ELSE trim(location) END, 'Unknown') AS city,
                  coalesce(CASE WHEN trim(country) IN ('\\N', '') THEN NULL
                                WHEN trim(country) = 'United States' THEN 'USA' ELSE trim(country) END, 'Unknown')
                    AS country FROM circuits)
SELECT 'circuit' AS hierarchy, city AS member, 'several_parents' AS problem, count(DISTINCT country) AS parents
FROM c GROUP BY city HAVING count(DISTINCT country) > 1
UNION ALL
SELECT 'driver', CAST(driver_id AS VARCHAR), 'null_caption', NULL FROM drivers
WHERE (CASE WHEN trim(forename) IN ('\\N', '') THEN NULL ELSE trim(forename) END) IS NULL
   OR (CASE WHEN trim(surname) IN ('\\N', '') THEN NULL ELSE trim(surname) END) IS NULL
"""


# ---------------------------------------------------------------- standings reconciliation


def season_points_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each standing's cumulative points from Grand Prix and sprint results.

    Points are first summed per (season, round, driver) with a partial aggregation, so a hot
    driver (the placeholder races everywhere) is one row per round before any window; the
    running sum then runs per (season, driver) over at most one row per round and standing.
    One row per driver_standings row whose race exists: the given points, the recomputed
    points (results of the season's races with a round up to this one) and their difference.
    """
    src = read_sources(spark, folder)
    races = src.races.select("race_id", "series_id", "year", "round")
    gp = src.results.select("race_id", "driver_id", "points")
    sprint = src.sprint_results.select("race_id", "driver_id", "points")
    # Results without a driver belong to nobody's standing; races without a season (series and
    # year) or round cannot be placed in a season's order.
    per_round = (gp.unionByName(sprint).where(F.col("driver_id").isNotNull()).join(races, "race_id")
                 .where(F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("round").isNotNull())
                 .groupBy("series_id", "year", "round", "driver_id")
                 .agg(F.sum("points").alias("_points"), F.lit(None).cast("long").alias("_standing_id")))
    standings = (src.driver_standings.join(races, "race_id")
                 .select("series_id", "year", "round", "driver_id", F.lit(0).cast("decimal(16,2)").alias("_points"),
                         F.col("driver_standings_id").alias("_standing_id")))
    running = Window.partitionBy("series_id", "year", "driver_id").orderBy("round").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = (per_round.unionByName(standings)
              .withColumn("computed_points", F.coalesce(F.sum("_points").over(running), F.lit(0)))
              .where(F.col("_standing_id").isNotNull())
              .select(F.col("_standing_id").alias("driver_standings_id"), "computed_points"))
    given = src.driver_standings.join(races, "race_id").select(
        "driver_standings_id", "series_id", F.col("year").alias("season"), "round", "race_id", "driver_id",
        F.col("points").alias("standing_points"))
    out = given.join(totals, "driver_standings_id")
    return out.withColumn("difference", (F.col("standing_points") - F.col("computed_points")).cast("decimal(17,2)"))


SEASON_POINTS_CHECK_SQL = """
WITH pts AS (
  SELECT ra.series_id, ra.year, ra.round, p.driver_id, sum(p.points) AS points
  FROM (SELECT race_id, driver_id, points FROM results UNION ALL SELECT race_id, driver_id, points FROM sprint_results) p
  JOIN races ra ON p.race_id = ra.race_id GROUP BY 1, 2, 3, 4)
SELECT s.driver_standings_id, ra.series_id, ra.year AS season, ra.round, s.race_id, s.driver_id,
       s.points AS standing_points,
       coalesce((SELECT sum(pts.points) FROM pts WHERE pts.series_id = ra.series_id AND pts.year = ra.year
                 AND pts.driver_id = s.driver_id AND pts.round <= ra.round), 0) AS computed_points,
       s.points - coalesce((SELECT sum(pts.points) FROM pts WHERE pts.series_id = ra.series_id AND pts.year = ra.year
                 AND pts.driver_id = s.driver_id AND pts.round <= ra.round), 0) AS difference
FROM driver_standings s JOIN races ra ON s.race_id = ra.race_id
"""

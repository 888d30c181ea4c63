"""Warehouse tables as jobs over a folder of source tables: dimensions, facts and the snapshot.

Each function reads the typed sources and returns the table's rows; the load jobs in
``paddock.plans.loads`` write them. Equivalent SQL beside each states the same rows for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.mappings import CONTINENT_BY_COUNTRY, COUNTRY_BY_NATIONALITY
from paddock.operators.incremental import reload_members
from paddock.operators.storage import StoredTable, by_partition
from paddock.plans import dimensions as dims
from paddock.plans import facts, snapshot
from paddock.plans.facts import (
    FACT_RESULT_BASIC_COLUMNS,
    FACT_RESULT_BASIC_SQL,
    FACT_RESULT_COLUMNS,
    sql_clean,
    sql_coarse_group,
    sql_date_key,
    sql_decade,
    sql_full_name,
    sql_ms,
)
from paddock.plans.loads import basic_dimensions, basic_results, dimensions_with_unknown, keyed_results
from paddock.session import checkpoint_root, new_work_dir
from paddock.sources import read_sources


def stored(df: DataFrame, name: str, partition_by: dict[str, object] | None = None) -> DataFrame:
    """Write a table to a fresh folder on shared storage and return it read back.

    ``partition_by`` maps partition column names to their expressions; they are dropped again
    when reading back, so the returned columns are the table's own.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/{name}"
    columns = df.columns
    writer_df = df
    for col_name, expr in (partition_by or {}).items():
        writer_df = writer_df.withColumn(col_name, expr)
    writer = by_partition(writer_df, list(partition_by or {})).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*columns)


def reloaded(spark: SparkSession, name: str, root: str | None, merge) -> DataFrame:
    """Write the next version of the table at ``root`` (a fresh one by default) as ``merge`` makes
    it from the stored rows, and return it read back."""
    table = StoredTable(spark, root or f"{new_work_dir(spark, name)}/{name}")
    checkpoint_root(spark)
    return table.commit(merge(table.read()))


# ---------------------------------------------------------------- dimensions


def calendar_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Date dimension over the whole years spanned by race dates; a later run adds only new days."""
    days = dims.race_calendar(read_sources(spark, folder).races)
    return reloaded(spark, "calendar_dimension", root,
                    lambda old: days if old is None else old.unionByName(dims.add_missing_days(old, days)))


CALENDAR_DIMENSION_SQL = f"""
WITH b AS (SELECT make_date(year(min(date)), 1, 1) AS lo, make_date(year(max(date)), 12, 31) AS hi FROM races),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST({sql_date_key('full_date')} AS INTEGER) AS date_key, full_date, day(full_date) AS day,
       month(full_date) AS month, strftime(full_date, '%B') AS month_name, quarter(full_date) AS quarter,
       year(full_date) AS year, {sql_decade('year(full_date)')} AS decade, isodow(full_date) AS day_of_week,
       strftime(full_date, '%A') AS day_name, CASE WHEN isodow(full_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM d
"""


def dim_circuit(spark: SparkSession, folder: str) -> DataFrame:
    return stored(dims.dim_circuit(read_sources(spark, folder).circuits), "dim_circuit")


CONTINENT_CASE_SQL = "CASE country " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in CONTINENT_BY_COUNTRY.items()) + " ELSE 'Europe' END"

DIM_CIRCUIT_SQL = f"""
WITH c AS (
  SELECT circuit_id, {sql_clean('circuit_ref')} AS circuit_ref, {sql_clean('name')} AS circuit_name,
         coalesce({sql_clean('location')}, 'Unknown') AS city,
         coalesce(CASE WHEN {sql_clean('country')} = 'United States' THEN 'USA' ELSE {sql_clean('country')} END,
                  'Unknown') AS country, lat AS latitude, lng AS longitude, alt AS altitude FROM circuits)
SELECT CAST(row_number() OVER (ORDER BY circuit_id) AS INTEGER) AS circuit_key, circuit_id, circuit_ref, circuit_name,
       city, country, {CONTINENT_CASE_SQL} AS continent, latitude, longitude, altitude
FROM c
"""


def dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    return stored(dims.dim_driver(read_sources(spark, folder).drivers), "dim_driver")


NATIONALITY_COUNTRY_CASE_SQL = f"CASE {sql_clean('nationality')} " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_BY_NATIONALITY.items()) + " ELSE 'Unknown' END"

DIM_DRIVER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY driver_id) AS INTEGER) AS driver_key, driver_id,
       {sql_clean('driver_ref')} AS driver_ref, {sql_clean('code')} AS driver_code, number AS permanent_number,
       {sql_clean('forename')} AS first_name, {sql_clean('surname')} AS last_name,
       {sql_full_name('forename', 'surname')} AS full_name, dob AS date_of_birth,
       {sql_clean('nationality')} AS nationality, {NATIONALITY_COUNTRY_CASE_SQL} AS nationality_country
FROM drivers
"""


def dim_constructor(spark: SparkSession, folder: str) -> DataFrame:
    return stored(dims.dim_constructor(read_sources(spark, folder).constructors), "dim_constructor")


DIM_CONSTRUCTOR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY constructor_id) AS INTEGER) AS constructor_key, constructor_id,
       {sql_clean('constructor_ref')} AS constructor_ref, {sql_clean('name')} AS constructor_name,
       {sql_clean('nationality')} AS nationality
FROM constructors
"""


def dim_race(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Race dimension; a reload of the table at ``root`` keeps the keys of its races."""
    src = read_sources(spark, folder)
    races = dims.race_attributes(src.races, src.sprint_results)
    return reloaded(spark, "dim_race", root,
                    lambda old: reload_members(old, races, "race_id", "race_key", dims.race_order()))


DIM_RACE_SQL = f"""
WITH last AS (SELECT series_id, year, max(round) AS rounds_in_season FROM races GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY ra.year, ra.round, ra.race_id) AS INTEGER) AS race_key, ra.race_id,
       ra.series_id, ra.year AS season, {sql_decade('ra.year')} AS decade, ra.round, l.rounds_in_season,
       CASE WHEN ra.round = l.rounds_in_season THEN 1 ELSE 0 END AS is_season_finale,
       {sql_clean('ra.name')} AS race_name, ra.date AS race_date, {sql_clean('ra.time')} AS race_start_time,
       CASE WHEN ra.sprint_date IS NOT NULL OR ra.race_id IN (SELECT race_id FROM sprint_results WHERE race_id IS NOT NULL)
            THEN 1 ELSE 0 END AS has_sprint
FROM races ra LEFT JOIN last l ON ra.series_id = l.series_id AND ra.year = l.year
"""


def dim_status_coarse(spark: SparkSession, folder: str) -> DataFrame:
    return stored(dims.dim_status_coarse(read_sources(spark, folder).finish_statuses), "dim_status_coarse")


DIM_STATUS_COARSE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY status_id) AS INTEGER) AS status_key, status_id, status AS status_name,
       {sql_coarse_group('status')} AS status_group,
       CASE WHEN {sql_coarse_group('status')} = 'did_not_finish' THEN 0 ELSE 1 END AS is_finished
FROM finish_statuses
"""


def dim_status_groups(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Status dimension; a reload adds new ids, overwrites changed ones and deletes none."""
    statuses = dims.dim_status_groups(read_sources(spark, folder).finish_statuses)
    return reloaded(spark, "dim_status_groups", root, lambda old: reload_members(old, statuses, "status_id"))


def _sql_any(s: str, words) -> str:
    return "(" + " OR ".join(f"contains({s}, '{w}')" for w in words) + ")"


_S = "lower(trim(status))"

DIM_STATUS_GROUPS_SQL = f"""
WITH g AS (SELECT status_id, trim(status) AS status, CASE
  WHEN {_S} = 'finished' THEN 'Finished'
  WHEN {_S} LIKE '+% lap%' THEN 'Finished (lapped)'
  WHEN {_S} IN ('disqualified', 'excluded', 'underweight') THEN 'Disqualified'
  WHEN {_S} IN ('did not qualify', 'did not prequalify', '107% rule', 'withdrew', 'not restarted', 'not classified')
       THEN 'Did not start / Not classified'
  WHEN {_sql_any(_S, ['accident', 'collision', 'spun off', 'damage', 'debris', 'fire'])}
       AND NOT {_sql_any(_S, ['heat shield', 'engine fire'])} THEN 'Accident / Collision'
  WHEN {_sql_any(_S, ['injur', 'illness', 'unwell', 'physical', 'eye'])} THEN 'Driver health'
  WHEN {_S} IN ('retired', 'safety', 'safety concerns') THEN 'Other'
  ELSE 'Mechanical / Technical' END AS status_group FROM finish_statuses)
SELECT status_id, status, status_group,
       CASE WHEN status_group IN ('Finished', 'Finished (lapped)') THEN 'Classified' ELSE 'Not classified' END
         AS finish_classification
FROM g
"""


def dim_status_groups_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return stored(dims.dim_status_groups_keyword(read_sources(spark, folder).finish_statuses), "dim_status_groups_keyword")


def unknown_members(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The driver dimension plus exactly one unknown member with key -1.

    The race, circuit, constructor and status dimensions beside it get such a member too. Running
    it again on the tables at ``root`` adds nothing.
    """
    dimensions = dimensions_with_unknown(spark, read_sources(spark, folder), root or new_work_dir(spark, "members"))
    return dimensions["dim_driver"].select("driver_key", "driver_id", "full_name", "nationality", "nationality_country")


UNKNOWN_MEMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY driver_id) AS INTEGER) AS driver_key, driver_id,
       {sql_full_name('forename', 'surname')} AS full_name, {sql_clean('nationality')} AS nationality,
       {NATIONALITY_COUNTRY_CASE_SQL} AS nationality_country
FROM drivers
UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown'
"""

# ---------------------------------------------------------------- facts


def fact_result_basic(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the basic result fact, written with the surrogate keys of its dimensions."""
    src, root = read_sources(spark, folder), root or new_work_dir(spark, "basic-results")
    rows = basic_results(src, basic_dimensions(spark, src, root))
    return StoredTable(spark, f"{root}/fact_race_result").commit(rows).select(*FACT_RESULT_BASIC_COLUMNS)


FACT_RESULT_BASIC_TABLE_SQL = f"SELECT {', '.join(FACT_RESULT_BASIC_COLUMNS)} FROM ({FACT_RESULT_BASIC_SQL})"


def fact_result(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the result fact of both sessions with surrogate keys; failed lookups point to member -1."""
    src, root = read_sources(spark, folder), root or new_work_dir(spark, "results")
    rows = keyed_results(src, dimensions_with_unknown(spark, src, root))
    return StoredTable(spark, f"{root}/fact_result").commit(rows).select(*FACT_RESULT_COLUMNS)


FACT_RESULT_SQL = f"""
WITH s AS (SELECT 1 AS session_type, result_id, race_id, driver_id, constructor_id, status_id, grid, position,
                  position_order, points, laps, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed
           FROM results
           UNION ALL
           SELECT 2, result_id, race_id, driver_id, constructor_id, status_id, grid, position, position_order, points,
                  laps, milliseconds, fastest_lap, NULL, fastest_lap_time, NULL FROM sprint_results),
d AS (SELECT driver_id, dob, {NATIONALITY_COUNTRY_CASE_SQL} AS nat_country FROM drivers),
c AS (SELECT circuit_id, coalesce(CASE WHEN {sql_clean('country')} = 'United States' THEN 'USA'
                                       ELSE {sql_clean('country')} END, 'Unknown') AS country FROM circuits),
st AS (SELECT status_id, CASE WHEN lower(trim(status)) = 'finished' OR lower(trim(status)) LIKE '+% lap%'
                              THEN 1 ELSE 0 END AS classified FROM finish_statuses)
SELECT s.session_type, s.result_id, s.race_id, coalesce(CAST({sql_date_key('ra.date')} AS INTEGER), -1) AS date_key,
       ra.circuit_id, s.driver_id, s.constructor_id, s.status_id, s.grid, s.position, s.position_order, s.points,
       s.laps, s.milliseconds AS race_ms, s.fastest_lap, s.rank AS fastest_lap_rank,
       {sql_ms('s.fastest_lap_time')} AS fastest_lap_ms, s.fastest_lap_speed,
       CAST(round(CAST(ra.date - d.dob AS DECIMAL(12,0)) / 365.25, 1) AS DECIMAL(4,1)) AS driver_age,
       CASE WHEN s.grid > 0 THEN s.grid - s.position_order END AS positions_gained,
       CASE WHEN s.position = 1 THEN 1 ELSE 0 END AS is_win, CASE WHEN s.position <= 3 THEN 1 ELSE 0 END AS is_podium,
       CASE WHEN s.grid = 1 THEN 1 ELSE 0 END AS is_pole, CASE WHEN s.points > 0 THEN 1 ELSE 0 END AS is_points,
       CASE WHEN st.classified = 1 THEN 0 ELSE 1 END AS is_dnf,
       CASE WHEN d.nat_country = c.country THEN 1 ELSE 0 END AS is_home
FROM s LEFT JOIN races ra ON s.race_id = ra.race_id LEFT JOIN d ON s.driver_id = d.driver_id
LEFT JOIN c ON ra.circuit_id = c.circuit_id LEFT JOIN st ON s.status_id = st.status_id
"""


def fact_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return stored(facts.fact_qualifying(read_sources(spark, folder)), "fact_qualifying")


FACT_QUALIFYING_SQL = facts.FACT_QUALIFYING_SQL


def fact_lap_time(spark: SparkSession, folder: str) -> DataFrame:
    laps = facts.fact_lap_time(read_sources(spark, folder))
    return stored(laps, "fact_lap_time", {"race_year": (F.col("date_key") / 10000).cast("int")})


_TEAM_SQL = facts.TEAM_OF_DRIVER_SQL

FACT_LAP_TIME_SQL = f"""
SELECT l.race_id, l.driver_id, l.lap, l.position, l.milliseconds AS lap_ms, l.received_at, ra.circuit_id,
       coalesce(CAST({sql_date_key('ra.date')} AS INTEGER), -1) AS date_key, t.constructor_id
FROM (SELECT DISTINCT * FROM lap_times) l LEFT JOIN races ra ON l.race_id = ra.race_id
LEFT JOIN ({_TEAM_SQL}) t ON l.race_id = t.race_id AND l.driver_id = t.driver_id
"""


def fact_pit_stop(spark: SparkSession, folder: str) -> DataFrame:
    return stored(facts.fact_pit_stop(read_sources(spark, folder)), "fact_pit_stop")


FACT_PIT_STOP_SQL = f"""
SELECT p.race_id, p.driver_id, p.stop, p.lap, {sql_clean('p.time')} AS stop_time_of_day, p.milliseconds AS duration_ms,
       CASE WHEN p.milliseconds > 60000 THEN 1 ELSE 0 END AS is_outlier, ra.circuit_id,
       coalesce(CAST({sql_date_key('ra.date')} AS INTEGER), -1) AS date_key, t.constructor_id
FROM (SELECT DISTINCT * FROM pit_stops) p LEFT JOIN races ra ON p.race_id = ra.race_id
LEFT JOIN ({_TEAM_SQL}) t ON p.race_id = t.race_id AND p.driver_id = t.driver_id
"""


def fact_driver_standing(spark: SparkSession, folder: str) -> DataFrame:
    return stored(facts.fact_driver_standing(read_sources(spark, folder)), "fact_driver_standing")


_FINAL_SQL = """SELECT ra.race_id, ra.date, CASE WHEN ra.round = l.m THEN 1 ELSE 0 END AS is_final FROM races ra
  LEFT JOIN (SELECT series_id, year, max(round) AS m FROM races GROUP BY 1, 2) l
  ON ra.series_id = l.series_id AND ra.year = l.year"""

FACT_DRIVER_STANDING_SQL = f"""
SELECT s.driver_standings_id, s.race_id, s.driver_id, coalesce(CAST({sql_date_key('f.date')} AS INTEGER), -1) AS date_key,
       s.position, s.points, s.wins, coalesce(f.is_final, 0) AS is_final_standing
FROM driver_standings s LEFT JOIN ({_FINAL_SQL}) f ON s.race_id = f.race_id
"""


def fact_constructor_standing(spark: SparkSession, folder: str) -> DataFrame:
    return stored(facts.fact_constructor_standing(read_sources(spark, folder)), "fact_constructor_standing")


FACT_CONSTRUCTOR_STANDING_SQL = f"""
SELECT s.constructor_standings_id, s.race_id, s.constructor_id,
       coalesce(CAST({sql_date_key('f.date')} AS INTEGER), -1) AS date_key,
       s.position, s.points, s.wins, coalesce(f.is_final, 0) AS is_final_standing
FROM constructor_standings s LEFT JOIN ({_FINAL_SQL}) f ON s.race_id = f.race_id
"""


def fact_race_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return stored(snapshot.fact_race_weekend(read_sources(spark, folder)), "fact_race_weekend")


FACT_RACE_WEEKEND_SQL = snapshot.FACT_RACE_WEEKEND_SQL_TEMPLATE.format(
    q1=sql_ms("q1"), q2=sql_ms("q2"), q3=sql_ms("q3"),
    fp1=sql_date_key("ra.fp1_date"), qd=sql_date_key("ra.quali_date"), sd=sql_date_key("ra.sprint_date"),
    rd=sql_date_key("ra.date"))


def dim_session_type(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_session_type(spark)



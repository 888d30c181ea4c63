"""Fact builders of the racing warehouse, from typed sources to fact DataFrames.

Facts keep the natural ids of their dimensions so that they can be matched again on a later
load. Lookups against dimensions are hash joins; Spark broadcasts a side only when its
measured size is under the broadcast threshold (adaptive execution re-plans from runtime
sizes), and otherwise shuffles both sides with skew splitting enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import age_in_years, clean_text, date_key, decade_of_year, duration_to_ms
from paddock.plans.dimensions import (
    circuit_attributes,
    dim_status_groups,
    driver_attributes,
    season_last_rounds,
    status_coarse_attributes,
)
from paddock.sources import Sources

# ---------------------------------------------------------------- shared lookups


def _flag(condition):
    """1 where the condition holds, 0 where it fails or is unknown."""
    return F.when(condition, 1).otherwise(0)


def race_lookup(races: DataFrame) -> DataFrame:
    """race_id with its circuit, date, year, decade and date key (-1 when the date is null)."""
    return races.select(
        "race_id", "series_id", "year", "round", "circuit_id",
        F.col("date").alias("race_date"),
        date_key("date", missing=-1).alias("date_key"),
        decade_of_year("year").alias("decade"),
    )


def team_of_driver(results: DataFrame) -> DataFrame:
    """Lowest constructor_id per (race_id, driver_id) among results rows: one row per pair."""
    return (results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
            .groupBy("race_id", "driver_id").agg(F.min("constructor_id").alias("constructor_id")))


def teams_by_race(results: DataFrame) -> DataFrame:
    """One row per race with ``teams``, which gives each of its drivers the team of ``team_of_driver``."""
    entries = F.collect_list(F.struct("driver_id", "constructor_id"))
    return team_of_driver(results).groupBy("race_id").agg(F.map_from_entries(entries).alias("teams"))


def basic_races(src: Sources) -> DataFrame:
    """Races whose circuit exists, with their lookup columns (the basic star's race scope)."""
    circuits = src.circuits.select("circuit_id")
    return race_lookup(src.races).join(circuits, "circuit_id", "left_semi")


# ---------------------------------------------------------------- race results


def fact_result_basic(src: Sources) -> DataFrame:
    """Grand Prix results whose race, race circuit, driver, team and status all exist.

    Existence checks are semi-joins, so a dimension can never multiply fact rows.
    """
    races = basic_races(src).select("race_id", "circuit_id", "race_date", "year", "decade")
    statuses = status_coarse_attributes(src.finish_statuses).select("status_id", "is_finished")
    facts = (src.results
             .join(races, "race_id")
             .join(src.drivers.select("driver_id"), "driver_id", "left_semi")
             .join(src.constructors.select("constructor_id"), "constructor_id", "left_semi")
             .join(statuses, "status_id"))
    return facts.select(
        "result_id",
        date_key("race_date").alias("date_key"),
        "race_id", "circuit_id", "driver_id", "constructor_id", "status_id",
        "grid", "position", "points", "laps",
        F.col("milliseconds").alias("race_ms"),
        duration_to_ms("fastest_lap_time").alias("fastest_lap_ms"),
        F.when(F.col("position") == 1, 1).otherwise(0).alias("is_win"),
        F.when(F.col("position") <= 3, 1).otherwise(0).alias("is_podium"),
        "is_finished",
        # Carried for analysis; not part of the stored fact.
        F.col("year").alias("race_year"),
        F.col("decade").alias("race_decade"),
        "race_date",
    )


FACT_RESULT_BASIC_COLUMNS = [
    "result_id", "date_key", "race_id", "circuit_id", "driver_id", "constructor_id", "status_id",
    "grid", "position", "points", "laps", "race_ms", "fastest_lap_ms", "is_win", "is_podium", "is_finished",
]


def result_sessions(src: Sources) -> DataFrame:
    """Grand Prix rows (session 1) and sprint rows (session 2); a side's missing columns are null."""
    gp = src.results.withColumn("session_type", F.lit(1))
    sprint = src.sprint_results.withColumn("session_type", F.lit(2))
    return gp.unionByName(sprint, allowMissingColumns=True)


def fact_result(src: Sources, sessions: DataFrame | None = None) -> DataFrame:
    """Every Grand Prix and sprint result, none dropped, with derived measures and flags."""
    rows = sessions if sessions is not None else result_sessions(src)
    races = race_lookup(src.races).select("race_id", "circuit_id", "race_date", "date_key", "year", "decade")
    drivers = driver_attributes(src.drivers).select("driver_id", "date_of_birth", "nationality_country")
    circuits = circuit_attributes(src.circuits).select("circuit_id", F.col("country").alias("circuit_country"))
    statuses = dim_status_groups(src.finish_statuses).select("status_id", "finish_classification")
    joined = (rows.join(races, "race_id", "left")
              .join(drivers, "driver_id", "left")
              .join(circuits, "circuit_id", "left")
              .join(statuses, "status_id", "left"))
    return joined.select(
        F.col("session_type").cast("int"),
        "result_id", "race_id",
        F.coalesce("date_key", F.lit(-1)).alias("date_key"),
        "circuit_id", "driver_id", "constructor_id", "status_id",
        "grid", "position", "position_order", "points", "laps",
        F.col("milliseconds").alias("race_ms"),
        "fastest_lap",
        F.col("rank").alias("fastest_lap_rank"),
        duration_to_ms("fastest_lap_time").alias("fastest_lap_ms"),
        "fastest_lap_speed",
        age_in_years("date_of_birth", "race_date").alias("driver_age"),
        F.when(F.col("grid") > 0, F.col("grid") - F.col("position_order")).alias("positions_gained"),
        _flag(F.col("position") == 1).alias("is_win"),
        _flag(F.col("position") <= 3).alias("is_podium"),
        _flag(F.col("grid") == 1).alias("is_pole"),
        _flag(F.col("points") > 0).alias("is_points"),
        _flag(F.coalesce(F.col("finish_classification"), F.lit("")) != "Classified").alias("is_dnf"),
        _flag(F.col("nationality_country") == F.col("circuit_country")).alias("is_home"),
        # Carried for analysis; not part of the stored fact.
        F.col("year").alias("race_year"),
        F.col("decade").alias("race_decade"),
    )


FACT_RESULT_COLUMNS = [
    "session_type", "result_id", "race_id", "date_key", "circuit_id", "driver_id", "constructor_id",
    "status_id", "grid", "position", "position_order", "points", "laps", "race_ms", "fastest_lap",
    "fastest_lap_rank", "fastest_lap_ms", "fastest_lap_speed", "driver_age", "positions_gained",
    "is_win", "is_podium", "is_pole", "is_points", "is_dnf", "is_home",
]

# ---------------------------------------------------------------- qualifying


def qualifying_times(qualifying: DataFrame) -> DataFrame:
    q1, q2, q3 = duration_to_ms("q1"), duration_to_ms("q2"), duration_to_ms("q3")
    return qualifying.select(
        "*",
        q1.alias("q1_ms"), q2.alias("q2_ms"), q3.alias("q3_ms"),
        F.least(q1, q2, q3).alias("best_lap_ms"),
    )


def fact_qualifying(src: Sources) -> DataFrame:
    """Every qualifying row with times in ms, best lap and gap to the race's fastest qualifier."""
    timed = qualifying_times(src.qualifying)
    pole = (timed.where(F.col("race_id").isNotNull()).groupBy("race_id")
            .agg(F.min("best_lap_ms").alias("pole_ms")))
    races = race_lookup(src.races).select("race_id", "date_key")
    joined = timed.join(pole, "race_id", "left").join(races, "race_id", "left")
    gap = F.col("best_lap_ms") - F.col("pole_ms")
    pct = F.try_divide(gap.cast("decimal(20,0)") * 100, F.col("pole_ms").cast("decimal(20,0)"))
    return joined.select(
        "qualify_id", "race_id",
        F.coalesce("date_key", F.lit(-1)).alias("date_key"),
        "driver_id", "constructor_id", "position",
        "q1_ms", "q2_ms", "q3_ms", "best_lap_ms",
        gap.cast("int").alias("gap_to_pole_ms"),
        F.round(pct, 3).try_cast("decimal(7,3)").alias("gap_to_pole_pct"),
        F.when(F.col("q2_ms").isNotNull(), 1).otherwise(0).alias("reached_q2"),
        F.when(F.col("q3_ms").isNotNull(), 1).otherwise(0).alias("reached_q3"),
    )


# ---------------------------------------------------------------- laps and stops


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """Lap rows with exact resends removed; rows differing in any column all stay."""
    return lap_times.dropDuplicates()


def fact_lap_time(src: Sources) -> DataFrame:
    """Distinct lap rows with the race's circuit and date and the driver's team.

    Laps are dealt out by race once. Resends are dropped and everything is looked up where they lie then.
    """
    laps = distinct_laps(src.lap_times.repartition("race_id"))
    races = race_lookup(src.races).select("race_id", "circuit_id", "date_key")
    # The laps lie by race already, so that only what is known of the races has to move.
    known = races.join(teams_by_race(src.results), "race_id", "full").hint("shuffle_hash")
    joined = laps.join(known, "race_id", "left").withColumn("constructor_id", F.try_element_at("teams", "driver_id"))
    return joined.select(
        "race_id", "driver_id", "lap", "position",
        F.col("milliseconds").alias("lap_ms"),
        "received_at", "circuit_id",
        F.coalesce("date_key", F.lit(-1)).alias("date_key"),
        "constructor_id",
    )


def stop_measures(pit_stops: DataFrame) -> DataFrame:
    """Pit stops with their time of day and their duration in ms."""
    return pit_stops.select("race_id", "driver_id", "stop", "lap", clean_text("time").alias("stop_time_of_day"),
                            F.col("milliseconds").alias("duration_ms"))


def fact_pit_stop(src: Sources) -> DataFrame:
    """Distinct pit stops with duration, outlier flag (over 60 s) and the driver's team."""
    stops = stop_measures(src.pit_stops.dropDuplicates())
    races = race_lookup(src.races).select("race_id", "circuit_id", "date_key")
    teams = team_of_driver(src.results).hint("merge")  # a row per result: too many to send to all executors
    joined = stops.join(races, "race_id", "left").join(teams, ["race_id", "driver_id"], "left")
    return joined.select(
        "race_id", "driver_id", "stop", "lap", "stop_time_of_day", "duration_ms",
        F.when(F.col("duration_ms") > 60000, 1).otherwise(0).alias("is_outlier"),
        "circuit_id",
        F.coalesce("date_key", F.lit(-1)).alias("date_key"),
        "constructor_id",
    )


# ---------------------------------------------------------------- standings


def _final_round_flags(races: DataFrame) -> DataFrame:
    last = season_last_rounds(races)
    return (race_lookup(races).join(last, ["series_id", "year"], "left")
            .select("race_id", "date_key",
                    F.when(F.col("round") == F.col("rounds_in_season"), 1).otherwise(0).alias("is_final")))


def fact_driver_standing(src: Sources) -> DataFrame:
    """Standings after each race as given (cumulative; never summed over races)."""
    joined = src.driver_standings.join(_final_round_flags(src.races), "race_id", "left")
    return joined.select(
        "driver_standings_id", "race_id", "driver_id",
        F.coalesce("date_key", F.lit(-1)).alias("date_key"),
        "position", "points", "wins",
        F.coalesce("is_final", F.lit(0)).alias("is_final_standing"),
    )


def fact_constructor_standing(src: Sources) -> DataFrame:
    joined = src.constructor_standings.join(_final_round_flags(src.races), "race_id", "left")
    return joined.select(
        "constructor_standings_id", "race_id", "constructor_id",
        F.coalesce("date_key", F.lit(-1)).alias("date_key"),
        "position", "points", "wins",
        F.coalesce("is_final", F.lit(0)).alias("is_final_standing"),
    )


# ---------------------------------------------------------------- basic-star scopes


def basic_qualifying(src: Sources) -> DataFrame:
    """Qualifying rows whose race, race circuit, driver and team exist."""
    races = basic_races(src).select("race_id", "year", "decade")
    return (qualifying_times(src.qualifying).join(races, "race_id")
            .join(src.drivers.select("driver_id"), "driver_id", "left_semi")
            .join(src.constructors.select("constructor_id"), "constructor_id", "left_semi"))


def basic_laps(src: Sources, distinct: bool = True) -> DataFrame:
    """Lap rows (distinct by default) whose race, race circuit and driver exist."""
    laps = distinct_laps(src.lap_times) if distinct else src.lap_times
    races = basic_races(src).select("race_id", "circuit_id", "year", "decade")
    return laps.join(races, "race_id").join(src.drivers.select("driver_id"), "driver_id", "left_semi")


def basic_pit_stops(src: Sources) -> DataFrame:
    """Distinct stops whose race, race circuit and driver exist and whose team (lowest
    constructor_id among the driver's results in the race) exists."""
    races = basic_races(src).select("race_id", "series_id", "year", "decade")
    teams = team_of_driver(src.results).join(src.constructors.select("constructor_id"), "constructor_id", "left_semi")
    return (src.pit_stops.dropDuplicates().join(races, "race_id")
            .join(src.drivers.select("driver_id"), "driver_id", "left_semi")
            .join(teams, ["race_id", "driver_id"]))


def basic_driver_standings(src: Sources) -> DataFrame:
    races = race_lookup(src.races).select("race_id", "year", "series_id", "round")
    return (src.driver_standings.join(races, "race_id")
            .join(src.drivers.select("driver_id"), "driver_id", "left_semi"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# The same facts written as SQL over the source tables, used by the tests as an
# independent statement of what the Spark builders return.


def sql_clean(c: str) -> str:
    """SQL for clean_text: trimmed text, with the null token and empty text as NULL."""
    return f"(CASE WHEN trim({c}) IN ('\\N', '') THEN NULL ELSE trim({c}) END)"


def sql_ms(c: str) -> str:
    """SQL for duration_to_ms: 'm:ss.fff' or 'ss.fff' to integer milliseconds."""
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '(\\d+):(\\d+(\\.\\d+)?)') THEN "
        f"CAST(round(CAST(regexp_extract({t}, '^(\\d+):', 1) AS DECIMAL(12,0)) * 60000 + "
        f"CAST(regexp_extract({t}, ':(\\d+(\\.\\d+)?)$', 1) AS DECIMAL(16,3)) * 1000) AS INTEGER) "
        f"WHEN regexp_full_match({t}, '\\d+(\\.\\d+)?') THEN "
        f"CAST(round(CAST({t} AS DECIMAL(16,3)) * 1000) AS INTEGER) END)"
    )


def sql_date_key(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))"


def sql_decade(y: str) -> str:
    return f"(CAST(({y} // 10) * 10 AS VARCHAR) || 's')"


def sql_coarse_group(s: str) -> str:
    n = f"lower(trim({s}))"
    return (f"(CASE WHEN {n} = 'finished' THEN 'finished' WHEN {n} LIKE '+%lap%' THEN 'lapped' "
            f"ELSE 'did_not_finish' END)")


def sql_full_name(first: str, last: str) -> str:
    return f"({sql_clean(first)} || ' ' || {sql_clean(last)})"


FACT_RESULT_BASIC_SQL = f"""
SELECT r.result_id, CAST({sql_date_key('ra.date')} AS INTEGER) AS date_key, r.race_id, ra.circuit_id,
       r.driver_id, r.constructor_id, r.status_id, r.grid, r.position, r.points, r.laps,
       r.milliseconds AS race_ms, {sql_ms('r.fastest_lap_time')} AS fastest_lap_ms,
       CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS is_win,
       CASE WHEN r.position <= 3 THEN 1 ELSE 0 END AS is_podium,
       CASE WHEN {sql_coarse_group('s.status')} = 'did_not_finish' THEN 0 ELSE 1 END AS is_finished,
       ra.year AS race_year, {sql_decade('ra.year')} AS race_decade, ra.date AS race_date,
       {sql_coarse_group('s.status')} AS status_group, s.status AS status_name
FROM results r
JOIN races ra ON r.race_id = ra.race_id
JOIN finish_statuses s ON r.status_id = s.status_id
WHERE ra.circuit_id IN (SELECT circuit_id FROM circuits)
  AND r.driver_id IN (SELECT driver_id FROM drivers)
  AND r.constructor_id IN (SELECT constructor_id FROM constructors)
"""

# Lowest team per (race, driver) among results, kept when that team exists.
TEAM_OF_DRIVER_SQL = """
SELECT race_id, driver_id, min(constructor_id) AS constructor_id
FROM results WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY race_id, driver_id
"""

BASIC_RACES_SQL = f"""
SELECT race_id, series_id, year, round, circuit_id, date AS race_date, {sql_decade('year')} AS decade
FROM races WHERE circuit_id IN (SELECT circuit_id FROM circuits)
"""

BASIC_LAPS_SQL = f"""
SELECT l.*, br.circuit_id, br.year, br.decade
FROM (SELECT DISTINCT * FROM lap_times) l JOIN ({BASIC_RACES_SQL}) br ON l.race_id = br.race_id
WHERE l.driver_id IN (SELECT driver_id FROM drivers)
"""

BASIC_PIT_STOPS_SQL = f"""
SELECT p.*, br.series_id, br.year, br.decade, t.constructor_id
FROM (SELECT DISTINCT * FROM pit_stops) p
JOIN ({BASIC_RACES_SQL}) br ON p.race_id = br.race_id
JOIN ({TEAM_OF_DRIVER_SQL}) t ON t.race_id = p.race_id AND t.driver_id = p.driver_id
WHERE p.driver_id IN (SELECT driver_id FROM drivers)
  AND t.constructor_id IN (SELECT constructor_id FROM constructors)
"""

BASIC_QUALIFYING_SQL = f"""
SELECT q.*, {sql_ms('q.q1')} AS q1_ms, {sql_ms('q.q2')} AS q2_ms, {sql_ms('q.q3')} AS q3_ms,
       least({sql_ms('q.q1')}, {sql_ms('q.q2')}, {sql_ms('q.q3')}) AS best_lap_ms, br.year, br.decade
FROM qualifying q JOIN ({BASIC_RACES_SQL}) br ON q.race_id = br.race_id
WHERE q.driver_id IN (SELECT driver_id FROM drivers)
  AND q.constructor_id IN (SELECT constructor_id FROM constructors)
"""

FACT_QUALIFYING_SQL = f"""
WITH t AS (
  SELECT q.*, {sql_ms('q.q1')} AS q1_ms, {sql_ms('q.q2')} AS q2_ms, {sql_ms('q.q3')} AS q3_ms,
         least({sql_ms('q.q1')}, {sql_ms('q.q2')}, {sql_ms('q.q3')}) AS best_lap_ms
  FROM qualifying q),
p AS (SELECT race_id, min(best_lap_ms) AS pole_ms FROM t WHERE race_id IS NOT NULL GROUP BY 1)
SELECT t.qualify_id, t.race_id, coalesce(CAST({sql_date_key('ra.date')} AS INTEGER), -1) AS date_key,
       t.driver_id, t.constructor_id, t.position, t.q1_ms, t.q2_ms, t.q3_ms, t.best_lap_ms,
       t.best_lap_ms - p.pole_ms AS gap_to_pole_ms,
       CAST(CAST((2 * 100000 * (t.best_lap_ms - p.pole_ms) + p.pole_ms) // (2 * p.pole_ms) AS DOUBLE) / 1000
            AS DECIMAL(7,3)) AS gap_to_pole_pct,
       CASE WHEN t.q2_ms IS NOT NULL THEN 1 ELSE 0 END AS reached_q2,
       CASE WHEN t.q3_ms IS NOT NULL THEN 1 ELSE 0 END AS reached_q3
FROM t LEFT JOIN p ON t.race_id = p.race_id LEFT JOIN races ra ON t.race_id = ra.race_id
"""

"""Analytical queries over the basic and enriched racing stars.

Every function takes a session and the folder holding the source tables and returns a lazy
DataFrame; the equivalent SQL beside each one states the same result over the raw tables for
DuckDB, so tests can compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import cause_status_group, clean_text, decade_of_year, full_name, keyword_status_group
from paddock.functions.mappings import CONTINENTS, COUNTRY_BY_NATIONALITY
from paddock.operators.analytics import (
    best_per_group,
    conditional_rate,
    half_up_percent,
    rank_within,
    share_of_parent,
    top_n,
)
from paddock.plans import facts
from paddock.plans.dimensions import circuit_attributes, season_last_rounds, status_coarse_attributes
from paddock.plans.facts import (
    BASIC_PIT_STOPS_SQL,
    FACT_RESULT_BASIC_SQL,
    sql_clean,
    sql_decade,
    sql_full_name,
)
from paddock.sources import read_sources

DECADES = ("1950s", "1960s", "1970s", "1980s", "1990s", "2000s", "2010s", "2020s")


def _driver_names(src) -> DataFrame:
    """driver_id with the cleaned full name."""
    return src.drivers.select("driver_id", full_name("forename", "surname").alias("full_name"))


def _winners_by_name(rows: DataFrame, src, n: int) -> DataFrame:
    named = rows.join(_driver_names(src), "driver_id")
    agg = named.groupBy("full_name").agg(
        F.sum("is_win").alias("wins"), F.sum("is_podium").alias("podiums"), F.sum("points").alias("points"))
    return top_n(agg, [F.desc("wins"), F.asc_nulls_last("full_name")], n)


# ---------------------------------------------------------------- top winners


def top_winners(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top drivers of all time by wins over basic Grand Prix results, grouped by full name."""
    src = read_sources(spark, folder)
    return _winners_by_name(facts.fact_result_basic(src), src, n)


TOP_WINNERS_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT {sql_full_name('d.forename', 'd.surname')} AS full_name, sum(is_win) AS wins,
       sum(is_podium) AS podiums, sum(points) AS points
FROM f JOIN drivers d ON f.driver_id = d.driver_id
GROUP BY 1 ORDER BY wins DESC, full_name ASC NULLS LAST LIMIT 10
"""


def top_winners_gp(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top drivers by Grand Prix wins (sprints excluded) from the enriched result fact."""
    src = read_sources(spark, folder)
    gp = facts.fact_result(src).where(F.col("session_type") == 1)
    return _winners_by_name(gp, src, n)


TOP_WINNERS_GP_SQL = f"""
SELECT {sql_full_name('d.forename', 'd.surname')} AS full_name,
       sum(CASE WHEN r.position = 1 THEN 1 ELSE 0 END) AS wins,
       sum(CASE WHEN r.position <= 3 THEN 1 ELSE 0 END) AS podiums, sum(r.points) AS points
FROM results r JOIN drivers d ON r.driver_id = d.driver_id
GROUP BY 1 ORDER BY wins DESC, full_name ASC NULLS LAST LIMIT 10
"""

# ---------------------------------------------------------------- champions


def champions_by_last_round(spark: SparkSession, folder: str) -> DataFrame:
    """Standing leaders at each season's highest round, newest season first."""
    src = read_sources(spark, folder)
    last = season_last_rounds(src.races)
    final_races = (src.races.join(last, ["series_id", "year"])
                   .where(F.col("round") == F.col("rounds_in_season"))
                   .select("race_id", "series_id", F.col("year").alias("season")))
    leaders = (src.driver_standings.where(F.col("position") == 1)
               .join(final_races, "race_id")
               .join(_driver_names(src), "driver_id"))
    out = leaders.select("series_id", "season", "driver_id", "full_name", "points", "wins")
    return out.orderBy(F.desc("season"), "series_id", "driver_id")


CHAMPIONS_BY_LAST_ROUND_SQL = f"""
SELECT ra.series_id, ra.year AS season, s.driver_id, {sql_full_name('d.forename', 'd.surname')} AS full_name,
       s.points, s.wins
FROM driver_standings s
JOIN races ra ON s.race_id = ra.race_id
JOIN drivers d ON s.driver_id = d.driver_id
WHERE s.position = 1
  AND ra.round = (SELECT max(r2.round) FROM races r2 WHERE r2.series_id = ra.series_id AND r2.year = ra.year)
ORDER BY season DESC, series_id, driver_id
"""


def champions(spark: SparkSession, folder: str) -> DataFrame:
    """Season champions read from the final-round flag of the driver-standing snapshot."""
    src = read_sources(spark, folder)
    snap = facts.fact_driver_standing(src).where((F.col("is_final_standing") == 1) & (F.col("position") == 1))
    races = src.races.select("race_id", "series_id", F.col("year").alias("season"))
    rows = snap.join(races, "race_id").join(_driver_names(src), "driver_id")
    out = rows.select("series_id", "season", "driver_id", F.col("full_name").alias("champion"),
                      F.col("points").alias("cumulative_points"), F.col("wins").alias("cumulative_wins"))
    return out.orderBy(F.desc("season"), "series_id", "driver_id")


CHAMPIONS_SQL = CHAMPIONS_BY_LAST_ROUND_SQL.replace("AS full_name", "AS champion").replace(
    "s.points, s.wins", "s.points AS cumulative_points, s.wins AS cumulative_wins")

# ---------------------------------------------------------------- rates by decade


def dnf_rate_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, non-finishes and the non-finish percentage per decade."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).withColumnRenamed("race_decade", "decade")
    return conditional_rate(rows, ["decade"], F.col("is_finished") == 0, "entries", "dnfs", "dnf_pct", 1)


def _sql_pct(part: str, whole: str, scale: int, precision: int = 5) -> str:
    """Half-up percentage from exact integers: floor((2 * 10^s * 100 * p + w) / (2w)) / 10^s."""
    factor = 10 ** scale
    return (f"CAST(CAST((2 * {100 * factor} * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / {factor} "
            f"AS DECIMAL({precision},{scale}))")


DNF_RATE_BY_DECADE_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT race_decade AS decade, count(*) AS entries, count(*) FILTER (WHERE is_finished = 0) AS dnfs,
       {_sql_pct('count(*) FILTER (WHERE is_finished = 0)', 'count(*)', 1)} AS dnf_pct
FROM f GROUP BY 1
"""


def pole_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Starts from grid one, wins from them and the win percentage per decade."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).where(F.col("grid") == 1).withColumnRenamed("race_decade", "decade")
    out = rows.groupBy("decade").agg(F.count(F.lit(1)).alias("starts"), F.sum("is_win").alias("wins"))
    return out.withColumn("win_pct", half_up_percent(F.col("wins"), F.col("starts"), 1))


POLE_CONVERSION_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT race_decade AS decade, count(*) AS starts, sum(is_win) AS wins,
       {_sql_pct('sum(is_win)', 'count(*)', 1)} AS win_pct
FROM f WHERE grid = 1 GROUP BY 1
"""


def pole_to_win(spark: SparkSession, folder: str) -> DataFrame:
    """Share of Grand Prix starts from grid one that were won, per decade."""
    src = read_sources(spark, folder)
    rows = (facts.fact_result(src).where((F.col("session_type") == 1) & (F.col("is_pole") == 1))
            .join(src.races.select("race_id"), "race_id", "left_semi"))
    out = rows.groupBy(F.col("race_decade").alias("decade")).agg(
        F.sum("is_win").alias("_wins"), F.count(F.lit(1)).alias("_starts"))
    return out.select("decade", half_up_percent(F.col("_wins"), F.col("_starts"), 1).alias("pole_to_win_pct"))


POLE_TO_WIN_SQL = f"""
SELECT {sql_decade('ra.year')} AS decade,
       {_sql_pct('sum(CASE WHEN r.position = 1 THEN 1 ELSE 0 END)', 'count(*)', 1)} AS pole_to_win_pct
FROM results r JOIN races ra ON r.race_id = ra.race_id
WHERE r.grid = 1 GROUP BY 1
"""

# ---------------------------------------------------------------- breakdowns


def status_breakdown(spark: SparkSession, folder: str, decade: str = "1980s") -> DataFrame:
    """Entries by status group and status within one decade, largest first."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).where(F.col("race_decade") == decade)
    statuses = status_coarse_attributes(src.finish_statuses).select("status_id", "status_group", "status_name")
    out = rows.groupBy("status_id").agg(F.count(F.lit(1)).alias("entries")).join(statuses, "status_id")
    return out.select("status_id", "status_group", "status_name", "entries").orderBy(F.desc("entries"), "status_id")


STATUS_BREAKDOWN_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT status_id, any_value(status_group) AS status_group, any_value(status_name) AS status_name,
       count(*) AS entries
FROM f WHERE race_decade = '1980s' GROUP BY status_id ORDER BY entries DESC, status_id
"""


def team_points(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Points and wins per team name (namesakes merge) in one year, most points first."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).where(F.col("race_year") == year)
    named = rows.join(src.constructors.select("constructor_id", F.col("name").alias("constructor_name")),
                      "constructor_id")
    out = named.groupBy("constructor_name").agg(F.sum("points").alias("points"), F.sum("is_win").alias("wins"))
    return out.orderBy(F.desc("points"), F.asc_nulls_last("constructor_name"))


TEAM_POINTS_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT c.name AS constructor_name, sum(points) AS points, sum(is_win) AS wins
FROM f JOIN constructors c ON f.constructor_id = c.constructor_id
WHERE race_year = 2024 GROUP BY 1 ORDER BY points DESC
"""


def status_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Grand Prix entries per cause group (keyword rules) and their share of the decade, in percent."""
    src = read_sources(spark, folder)
    statuses = src.finish_statuses.select("status_id", keyword_status_group("status").alias("status_group"))
    rows = (src.results.join(src.races.select("race_id", "year"), "race_id")
            .join(statuses, "status_id", "left")
            .select(decade_of_year("year").alias("decade"),
                    F.coalesce("status_group", F.lit("Unknown")).alias("status_group")))
    out = share_of_parent(rows, ["decade"], ["status_group"], "entries", "share_pct", 2)
    return out.orderBy("decade", F.desc("entries"), "status_group")


# ---------------------------------------------------------------- pit stops


def fastest_pit_team(spark: SparkSession, folder: str, max_ms: int = 60000, min_stops: int = 20) -> DataFrame:
    """Team with the lowest mean stop per season (stops over ``max_ms`` ignored); ties kept."""
    src = read_sources(spark, folder)
    stops = facts.basic_pit_stops(src).where(F.col("milliseconds") <= max_ms)
    named = stops.join(src.constructors.select("constructor_id", F.col("name").alias("constructor_name")),
                       "constructor_id")
    per_team = (named.groupBy("series_id", F.col("year").alias("season"), "constructor_name")
                .agg(F.count(F.lit(1)).alias("_stops"), F.sum("milliseconds").alias("_total"))
                .where(F.col("_stops") >= min_stops)
                .withColumn("_mean_ms", F.floor(F.col("_total") / F.col("_stops"))))
    best = best_per_group(per_team, ["series_id", "season"], "_mean_ms")
    return best.select("series_id", "season", "constructor_name",
                       F.round(F.col("_mean_ms").cast("decimal(20,0)") / 1000, 2).cast("decimal(6,2)").alias("avg_seconds"))


FASTEST_PIT_TEAM_SQL = f"""
WITH p AS ({BASIC_PIT_STOPS_SQL}),
g AS (
  SELECT p.series_id, p.year AS season, c.name AS constructor_name, count(*) AS n, sum(p.milliseconds) AS total
  FROM p JOIN constructors c ON p.constructor_id = c.constructor_id
  WHERE p.milliseconds <= 60000 GROUP BY 1, 2, 3 HAVING count(*) >= 20),
m AS (SELECT *, total // n AS mean_ms FROM g)
SELECT series_id, season, constructor_name,
       CAST(CAST((2 * mean_ms + 10) // 20 AS DOUBLE) / 100 AS DECIMAL(6,2)) AS avg_seconds
FROM m WHERE mean_ms = (SELECT min(m2.mean_ms) FROM m m2 WHERE m2.series_id = m.series_id AND m2.season = m.season)
"""


def fastest_pit_team_flagged(spark: SparkSession, folder: str, min_stops: int = 20) -> DataFrame:
    """Per season, the team with the lowest mean non-outlier stop, with stop count and rank."""
    src = read_sources(spark, folder)
    stops = (facts.fact_pit_stop(src).where(F.col("is_outlier") == 0)
             .join(src.races.select("race_id", "series_id", F.col("year").alias("season")), "race_id")
             .join(src.constructors.select("constructor_id", F.col("name").alias("constructor_name")),
                   "constructor_id"))
    per_team = (stops.groupBy("series_id", "season", "constructor_name")
                .agg(F.count(F.lit(1)).alias("stops"), F.sum("duration_ms").alias("_total"),
                     F.count("duration_ms").alias("_timed"))
                .where(F.col("stops") >= min_stops))
    mean_ms = F.floor(F.try_divide(F.col("_total"), F.col("_timed")))
    per_team = per_team.withColumn("avg_pit_seconds", (mean_ms.cast("decimal(20,0)") / 1000).cast("decimal(12,3)"))
    ranked = rank_within(per_team, ["series_id", "season"], [F.asc_nulls_first("avg_pit_seconds")])
    return ranked.where(F.col("rank") == 1).select(
        "series_id", "season", "constructor_name", "avg_pit_seconds", "stops", F.col("rank").cast("int"))


FASTEST_PIT_TEAM_FLAGGED_SQL = f"""
WITH t AS ({facts.TEAM_OF_DRIVER_SQL}),
p AS (SELECT DISTINCT * FROM pit_stops),
g AS (
  SELECT ra.series_id, ra.year AS season, c.name AS constructor_name, count(*) AS stops,
         CAST(CAST(sum(p.milliseconds) // count(p.milliseconds) AS DECIMAL(20,0)) / 1000 AS DECIMAL(12,3)) AS avg_pit_seconds
  FROM p JOIN races ra ON p.race_id = ra.race_id
  JOIN t ON t.race_id = p.race_id AND t.driver_id = p.driver_id
  JOIN constructors c ON t.constructor_id = c.constructor_id
  WHERE NOT coalesce(p.milliseconds > 60000, false)
  GROUP BY 1, 2, 3 HAVING count(*) >= 20),
r AS (SELECT *, rank() OVER (PARTITION BY series_id, season ORDER BY avg_pit_seconds ASC NULLS FIRST) AS rank FROM g)
SELECT series_id, season, constructor_name, avg_pit_seconds, stops, CAST(rank AS INTEGER) AS rank FROM r WHERE rank = 1
"""

# ---------------------------------------------------------------- laps


def lap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest lap ever recorded at each circuit (name and country), in seconds, fastest first."""
    src = read_sources(spark, folder)
    laps = facts.basic_laps(src, distinct=False)
    circuits = src.circuits.select(
        "circuit_id", F.col("name").alias("circuit_name"),
        F.when(F.col("country") == "United States", F.lit("USA")).otherwise(F.col("country")).alias("country"))
    per_circuit = laps.groupBy("circuit_id").agg(F.min("milliseconds").alias("_best"))
    out = (per_circuit.join(circuits, "circuit_id")
           .groupBy("circuit_name", "country").agg(F.min("_best").alias("_best")))
    return out.select("circuit_name", "country",
                      (F.col("_best").cast("decimal(20,0)") / 1000).cast("decimal(8,3)").alias("best_lap_seconds")
                      ).orderBy(F.asc_nulls_last("best_lap_seconds"), "circuit_name", "country")


LAP_RECORDS_SQL = """
SELECT c.name AS circuit_name, CASE WHEN c.country = 'United States' THEN 'USA' ELSE c.country END AS country,
       CAST(CAST(min(l.milliseconds) AS DECIMAL(20,0)) / 1000 AS DECIMAL(8,3)) AS best_lap_seconds
FROM lap_times l JOIN races ra ON l.race_id = ra.race_id JOIN circuits c ON ra.circuit_id = c.circuit_id
WHERE l.driver_id IN (SELECT driver_id FROM drivers)
GROUP BY 1, 2
"""


def circuit_best_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Best lap in seconds for every circuit name (circuits sharing a name merge), alphabetical."""
    src = read_sources(spark, folder)
    # The fastest lap is the same with or without exact resends, so the lap rows are not
    # de-duplicated and no team is looked up: one partial aggregation per circuit suffices.
    laps = src.lap_times.join(src.races.select("race_id", "circuit_id"), "race_id")
    per_circuit = laps.groupBy("circuit_id").agg(F.min("milliseconds").alias("_best"))
    names = circuit_attributes(src.circuits).select("circuit_id", "circuit_name")
    out = per_circuit.join(names, "circuit_id").groupBy("circuit_name").agg(F.min("_best").alias("_best"))
    return out.select("circuit_name",
                      (F.col("_best").cast("decimal(20,0)") / 1000).cast("decimal(10,3)").alias("best_lap_seconds")
                      ).orderBy(F.asc_nulls_last("circuit_name"))


CIRCUIT_BEST_LAPS_SQL = f"""
SELECT {sql_clean('c.name')} AS circuit_name,
       CAST(CAST(min(l.milliseconds) AS DECIMAL(20,0)) / 1000 AS DECIMAL(10,3)) AS best_lap_seconds
FROM lap_times l JOIN races ra ON l.race_id = ra.race_id JOIN circuits c ON ra.circuit_id = c.circuit_id
GROUP BY 1
"""

# ---------------------------------------------------------------- cross-tabs


def _wins_across(rows: DataFrame, constructors: DataFrame, column: str, names: dict[str, str],
                 teams: Sequence[str] | None) -> DataFrame:
    """Wins per team name with a column for each value of ``column``, as ``names`` calls it.

    Every name is summed in one pass; the teams (default: the five with most wins) are then taken
    from that small result.
    """
    named = rows.join(constructors.select("constructor_id", F.col("name").alias("constructor_name")), "constructor_id")
    wins = named.groupBy("constructor_name").agg(F.sum("is_win").alias("_wins"), *[
        F.sum(F.when(F.col(column) == value, F.col("is_win"))).alias(name) for value, name in names.items()])
    if teams is None:
        wins = top_n(wins, [F.desc("_wins"), F.asc_nulls_last("constructor_name")], 5)
    else:
        wins = wins.where(F.col("constructor_name").isin(list(teams)))
    return wins.where(F.col("constructor_name").isNotNull()).drop("_wins")


def wins_by_decade(spark: SparkSession, folder: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Grand Prix wins of chosen teams (default: the five with most wins) by decade."""
    src = read_sources(spark, folder)
    return _wins_across(facts.fact_result_basic(src), src.constructors, "race_decade",
                        {d: f"w_{d}" for d in DECADES}, teams).orderBy("constructor_name")


WINS_BY_DECADE_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL}),
n AS (SELECT c.name AS constructor_name, f.* FROM f JOIN constructors c ON f.constructor_id = c.constructor_id),
top AS (SELECT constructor_name FROM n GROUP BY 1 ORDER BY sum(is_win) DESC, constructor_name ASC NULLS LAST LIMIT 5)
SELECT constructor_name,
""" + ",\n".join(
    f"       sum(is_win) FILTER (WHERE race_decade = '{d}') AS w_{d}" for d in DECADES) + """
FROM n WHERE constructor_name IN (SELECT constructor_name FROM top) GROUP BY 1 ORDER BY 1
"""


def wins_by_continent(spark: SparkSession, folder: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Grand Prix wins of chosen teams by circuit continent, most European wins first."""
    src = read_sources(spark, folder)
    gp = facts.fact_result(src).where(F.col("session_type") == 1)
    continents = circuit_attributes(src.circuits).select("circuit_id", "continent")
    names = {c: c.lower().replace(" ", "_") for c in CONTINENTS}
    out = _wins_across(gp.join(continents, "circuit_id", "left"), src.constructors, "continent", names, teams)
    return out.where(F.coalesce(*names.values()).isNotNull()).orderBy(F.desc_nulls_last("europe"), "constructor_name")


WINS_BY_CONTINENT_SQL = """
WITH gp AS (
  SELECT r.*, c.name AS constructor_name, ra.circuit_id AS race_circuit_id,
         CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS is_win
  FROM results r JOIN constructors c ON r.constructor_id = c.constructor_id
  LEFT JOIN races ra ON r.race_id = ra.race_id),
top AS (SELECT constructor_name FROM gp GROUP BY 1 ORDER BY sum(is_win) DESC, constructor_name ASC NULLS LAST LIMIT 5),
cc AS (
  SELECT circuit_id, CASE coalesce(CASE WHEN trim(country) IN ('\\N', '') THEN NULL
                                         WHEN trim(country) = 'United States' THEN 'USA' ELSE trim(country) END, 'Unknown')
    WHEN 'Argentina' THEN 'South America' WHEN 'Brazil' THEN 'South America'
    WHEN 'Mexico' THEN 'North America' WHEN 'USA' THEN 'North America' WHEN 'Canada' THEN 'North America'
    WHEN 'Australia' THEN 'Oceania'
    WHEN 'Bahrain' THEN 'Asia' WHEN 'China' THEN 'Asia' WHEN 'India' THEN 'Asia' WHEN 'Japan' THEN 'Asia'
    WHEN 'Korea' THEN 'Asia' WHEN 'Malaysia' THEN 'Asia' WHEN 'Qatar' THEN 'Asia' WHEN 'Saudi Arabia' THEN 'Asia'
    WHEN 'Singapore' THEN 'Asia' WHEN 'UAE' THEN 'Asia' WHEN 'Azerbaijan' THEN 'Asia'
    WHEN 'Morocco' THEN 'Africa' WHEN 'South Africa' THEN 'Africa' ELSE 'Europe' END AS continent
  FROM circuits)
SELECT constructor_name,
       sum(is_win) FILTER (WHERE continent = 'Europe') AS europe,
       sum(is_win) FILTER (WHERE continent = 'Asia') AS asia,
       sum(is_win) FILTER (WHERE continent = 'North America') AS north_america,
       sum(is_win) FILTER (WHERE continent = 'South America') AS south_america,
       sum(is_win) FILTER (WHERE continent = 'Oceania') AS oceania,
       sum(is_win) FILTER (WHERE continent = 'Africa') AS africa
FROM gp JOIN cc ON gp.race_circuit_id = cc.circuit_id
WHERE constructor_name IN (SELECT constructor_name FROM top)
GROUP BY 1 ORDER BY europe DESC NULLS LAST, constructor_name
"""

# ---------------------------------------------------------------- qualifying and home races


def qualifying_gap(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Mean gap to the race's fastest qualifier in percent per team name for one year."""
    src = read_sources(spark, folder)
    season = src.races.where(F.col("year") == year).select("race_id")
    rows = (facts.fact_qualifying(src.replace(qualifying=src.qualifying.join(season, "race_id", "left_semi")))
            .join(src.constructors.select("constructor_id", F.col("name").alias("constructor_name")),
                  "constructor_id"))
    out = rows.groupBy("constructor_name").agg(F.avg("gap_to_pole_pct").alias("_avg"))
    return out.select("constructor_name", F.round("_avg", 3).cast("decimal(6,3)").alias("avg_gap_pct")
                      ).orderBy(F.asc_nulls_last("avg_gap_pct"), "constructor_name")


QUALIFYING_GAP_SQL = f"""
WITH q AS ({facts.FACT_QUALIFYING_SQL})
SELECT c.name AS constructor_name,
       CAST(CAST((2 * sum(CAST(round(q.gap_to_pole_pct * 1000) AS BIGINT)) + count(q.gap_to_pole_pct))
                 // (2 * count(q.gap_to_pole_pct)) AS DOUBLE) / 1000 AS DECIMAL(6,3)) AS avg_gap_pct
FROM q JOIN races ra ON q.race_id = ra.race_id JOIN constructors c ON q.constructor_id = c.constructor_id
WHERE ra.year = 2024 GROUP BY 1
"""


def home_advantage(spark: SparkSession, folder: str, since: int = 2010) -> DataFrame:
    """Mean points, podium percentage and entries for home against away Grand Prix entries."""
    src = read_sources(spark, folder)
    rows = (facts.fact_result(src).where((F.col("session_type") == 1) & (F.col("race_year") >= since)))
    out = rows.groupBy("is_home").agg(
        F.avg(F.col("points").cast("double")).alias("avg_points"),
        F.sum("is_podium").alias("_podiums"), F.count(F.lit(1)).alias("entries"))
    return out.select("is_home", "avg_points",
                      half_up_percent(F.col("_podiums"), F.col("entries"), 2).alias("podium_pct"),
                      "entries").orderBy("is_home")


HOME_ADVANTAGE_SQL = f"""
WITH d AS (
  SELECT driver_id, CASE {sql_clean('nationality')}
""" + "\n".join(
    f"    WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_BY_NATIONALITY.items()) + f"""
    ELSE 'Unknown' END AS nat_country FROM drivers),
c AS (
  SELECT circuit_id, coalesce(CASE WHEN {sql_clean('country')} = 'United States' THEN 'USA'
                                   ELSE {sql_clean('country')} END, 'Unknown') AS country FROM circuits),
g AS (
  SELECT CASE WHEN d.nat_country = c.country THEN 1 ELSE 0 END AS is_home, r.points,
         CASE WHEN r.position <= 3 THEN 1 ELSE 0 END AS is_podium
  FROM results r JOIN races ra ON r.race_id = ra.race_id
  LEFT JOIN d ON r.driver_id = d.driver_id LEFT JOIN c ON ra.circuit_id = c.circuit_id
  WHERE ra.year >= 2010)
SELECT is_home, avg(CAST(points AS DOUBLE)) AS avg_points, {_sql_pct('sum(is_podium)', 'count(*)', 2)} AS podium_pct,
       count(*) AS entries
FROM g GROUP BY 1 ORDER BY 1
"""


def title_race(spark: SparkSession, folder: str, series_id: int | None = None, year: int | None = None,
               driver_refs: Sequence[str] | None = None) -> DataFrame:
    """Points and position after each round of one season for chosen drivers.

    Defaults: the season of the race with the smallest race_id, and the drivers in the first
    two places of that season's final-round standings.
    """
    src = read_sources(spark, folder)
    if series_id is None or year is None:
        season = top_n(src.races.where(F.col("race_id").isNotNull()), [F.asc("race_id")], 1).select("series_id", "year")
    else:
        season = spark.createDataFrame([(series_id, year)], "series_id bigint, year int")
    season_races = src.races.join(season, ["series_id", "year"], "left_semi")
    drivers = src.drivers.select("driver_id", clean_text("driver_ref").alias("ref"),
                                 full_name("forename", "surname").alias("full_name"))
    if driver_refs is None:
        last = season_last_rounds(season_races)
        final = (season_races.join(last, ["series_id", "year"])
                 .where(F.col("round") == F.col("rounds_in_season")).select("race_id"))
        leaders = (src.driver_standings.join(final, "race_id", "left_semi")
                   .where(F.col("position").isin(1, 2)).join(drivers, "driver_id").select("ref").distinct())
    else:
        leaders = spark.createDataFrame([(r,) for r in driver_refs], "ref string")
    chosen = drivers.join(leaders, "ref", "left_semi")
    rows = (src.driver_standings
            .join(season_races.select("race_id", "round", clean_text("name").alias("race_name")), "race_id")
            .join(chosen, "driver_id"))
    return rows.select("round", "race_id", "race_name", "driver_id", "full_name", "points", "position"
                       ).orderBy("round", "race_id", "driver_id")


TITLE_RACE_SQL = f"""
WITH s AS (SELECT series_id, year FROM races WHERE race_id IS NOT NULL ORDER BY race_id LIMIT 1),
sr AS (SELECT ra.* FROM races ra JOIN s ON ra.series_id = s.series_id AND ra.year = s.year),
fin AS (SELECT race_id FROM sr WHERE round = (SELECT max(round) FROM sr)),
refs AS (SELECT DISTINCT {sql_clean('d.driver_ref')} AS ref FROM driver_standings ds
         JOIN fin ON ds.race_id = fin.race_id JOIN drivers d ON ds.driver_id = d.driver_id
         WHERE ds.position IN (1, 2))
SELECT sr.round, ds.race_id, {sql_clean('sr.name')} AS race_name, ds.driver_id,
       {sql_full_name('d.forename', 'd.surname')} AS full_name, ds.points, ds.position
FROM driver_standings ds JOIN sr ON ds.race_id = sr.race_id JOIN drivers d ON ds.driver_id = d.driver_id
WHERE {sql_clean('d.driver_ref')} IN (SELECT ref FROM refs)
ORDER BY 1, 2, 4
"""


# ---------------------------------------------------------------- reliability


def constructor_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Non-finishes per team and season split by cause: mechanical, accident and other.

    Grand Prix results whose race and team exist; causes follow the eight ordered status rules,
    and a status missing from the status table counts as a non-finish of other cause.
    """
    src = read_sources(spark, folder)
    statuses = src.finish_statuses.select("status_id", cause_status_group("status").alias("_group"))
    rows = (src.results.join(src.races.select("race_id", "series_id", F.col("year").alias("season")), "race_id")
            .join(src.constructors.select("constructor_id", clean_text("name").alias("constructor_name")),
                  "constructor_id")
            .join(statuses, "status_id", "left"))
    dnf = ~F.coalesce(F.col("_group").isin("Finished", "Finished (lapped)"), F.lit(False))
    out = rows.groupBy("series_id", "season", "constructor_id", "constructor_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(dnf).alias("dnfs"),
        F.count_if(F.col("_group") == "Mechanical / Technical").alias("mechanical_dnfs"),
        F.count_if(F.col("_group") == "Accident / Collision").alias("accident_dnfs"))
    return out.select(
        "series_id", "season", "constructor_id", "constructor_name", "entries", "dnfs", "mechanical_dnfs",
        "accident_dnfs", (F.col("dnfs") - F.col("mechanical_dnfs") - F.col("accident_dnfs")).alias("other_dnfs"),
        half_up_percent(F.col("dnfs"), F.col("entries"), 1).alias("dnf_pct"))


CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH g AS (SELECT status_id, CASE
  WHEN lower(trim(status)) = 'finished' OR lower(trim(status)) LIKE '+% lap%' THEN 'classified'
  WHEN lower(trim(status)) IN ('disqualified', 'excluded', 'underweight', 'did not qualify', 'did not prequalify',
       '107% rule', 'withdrew', 'not restarted', 'not classified') THEN 'other'
  WHEN regexp_matches(lower(trim(status)), 'accident|collision|spun off|damage|debris|fire')
       AND NOT regexp_matches(lower(trim(status)), 'heat shield|engine fire') THEN 'accident'
  WHEN regexp_matches(lower(trim(status)), 'injur|illness|unwell|physical|eye') THEN 'other'
  WHEN lower(trim(status)) IN ('retired', 'safety', 'safety concerns') THEN 'other'
  ELSE 'mechanical' END AS cause FROM finish_statuses),
r AS (SELECT ra.series_id, ra.year AS season, c.constructor_id, {sql_clean('c.name')} AS constructor_name,
             coalesce(g.cause, 'other') AS cause
      FROM results x JOIN races ra ON x.race_id = ra.race_id JOIN constructors c ON x.constructor_id = c.constructor_id
      LEFT JOIN g ON x.status_id = g.status_id)
SELECT series_id, season, constructor_id, constructor_name, count(*) AS entries,
       count(*) FILTER (WHERE cause <> 'classified') AS dnfs,
       count(*) FILTER (WHERE cause = 'mechanical') AS mechanical_dnfs,
       count(*) FILTER (WHERE cause = 'accident') AS accident_dnfs,
       count(*) FILTER (WHERE cause = 'other') AS other_dnfs,
       {_sql_pct("count(*) FILTER (WHERE cause <> 'classified')", 'count(*)', 1)} AS dnf_pct
FROM r GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- stints


def lap_pace_by_stint(spark: SparkSession, folder: str) -> DataFrame:
    """Laps, mean and best lap time per driver and stint of each race.

    A stint is the run of laps between pit stops: stint k holds the laps after k - 1 distinct
    stop laps (a stop's own lap closes its stint). Each driver's stop laps in a race are
    collected into one small sorted array by a partial aggregation and joined to the distinct
    lap rows on (race, driver); the stint number is then an array filter in generated code,
    so no window gathers a driver's laps into one task.
    """
    src = read_sources(spark, folder)
    stop_laps = (src.pit_stops.where(F.col("lap").isNotNull())
                 .groupBy("race_id", "driver_id").agg(F.array_sort(F.collect_set("lap")).alias("_stop_laps")))
    laps = facts.distinct_laps(src.lap_times).join(stop_laps, ["race_id", "driver_id"], "left")
    lap = F.col("lap")
    earlier_stops = F.size(F.filter(F.coalesce("_stop_laps", F.array().cast("array<int>")), lambda x: x < lap))
    staged = laps.withColumn("stint", (earlier_stops + 1).cast("int"))
    return staged.groupBy("race_id", "driver_id", "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_lap_ms"),
        F.min("milliseconds").alias("best_lap_ms"))


LAP_PACE_BY_STINT_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times),
s AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL),
k AS (SELECT l.race_id, l.driver_id, l.milliseconds,
             CAST(1 + (SELECT count(*) FROM s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                       AND s.lap < l.lap) AS INTEGER) AS stint
      FROM l)
SELECT race_id, driver_id, stint, count(*) AS laps, avg(milliseconds) AS mean_lap_ms, min(milliseconds) AS best_lap_ms
FROM k GROUP BY 1, 2, 3
"""

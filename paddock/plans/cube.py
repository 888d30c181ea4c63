"""The racing cube as DataFrame queries: stored measures, ratios, roll-ups and member queries.

Facts are aggregated on their own and meet only after aggregation, on the attributes each
fact actually has. Ratios are taken after aggregation. Equivalent SQL for DuckDB sits beside
each query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import clean_text, decade_of_year, full_name
from paddock.functions.status import COARSE_GROUPS, DID_NOT_FINISH, FINISHED, LAPPED
from paddock.operators import olap
from paddock.operators.analytics import drill_across as combine_facts
from paddock.operators.analytics import top_n
from paddock.operators.parallel import run_all
from paddock.operators.storage import StoredTable
from paddock.plans import facts
from paddock.plans.dimensions import circuit_attributes, constructor_attributes, status_coarse_attributes
from paddock.plans.facts import (
    BASIC_LAPS_SQL,
    BASIC_PIT_STOPS_SQL,
    BASIC_QUALIFYING_SQL,
    BASIC_RACES_SQL,
    FACT_RESULT_BASIC_SQL,
    sql_clean,
    sql_decade,
    sql_full_name,
)
from paddock.plans.loads import basic_dimensions
from paddock.plans.tables import stored
from paddock.session import new_work_dir
from paddock.sources import read_sources

def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


# How each stored measure is made from the columns of its fact; "count" counts fact rows.
MEASURES: dict[str, dict[str, tuple[str, str | None]]] = {
    "result": {
        "entries": ("count", None), "points": ("sum", "points"), "laps": ("sum", "laps"), "wins": ("sum", "is_win"),
        "podiums": ("sum", "is_podium"), "finishes": ("sum", "is_finished"), "min_grid": ("min", "grid"),
        "min_position": ("min", "position"), "min_race_ms": ("min", "race_ms"),
        "min_fastest_lap_ms": ("min", "fastest_lap_ms"),
    },
    "qualifying": {
        "entries": ("count", None), "min_position": ("min", "position"), "min_q1_ms": ("min", "q1_ms"),
        "min_q2_ms": ("min", "q2_ms"), "min_q3_ms": ("min", "q3_ms"), "min_best_lap_ms": ("min", "best_lap_ms"),
    },
    "lap": {
        "laps": ("count", None), "total_ms": ("sum", "milliseconds"), "min_ms": ("min", "milliseconds"),
        "min_position": ("min", "position"),
    },
    "pit_stop": {
        "stops": ("count", None), "total_ms": ("sum", "milliseconds"), "min_ms": ("min", "milliseconds"),
        "min_lap": ("min", "lap"),
    },
    # Standings are cumulative over a season, so they are never summed.
    "driver_standing": {
        "snapshots": ("count", None), "best_position": ("min", "position"), "max_points": ("max", "points"),
        "max_wins": ("max", "wins"),
    },
}
AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def _measures(group: str) -> list[Column]:
    """The stored measures of a group, computed from fact rows."""
    return [(_rows() if how == "count" else AGGREGATES[how](column)).alias(name)
            for name, (how, column) in MEASURES[group].items()]


def _rolled_up(group: str) -> list[Column]:
    """The same measures, computed from stored cells: counts add up like sums."""
    return [AGGREGATES["sum" if how == "count" else how](name).alias(name)
            for name, (how, _) in MEASURES[group].items()]


_RESULT_MEASURE_COLUMNS = """count(*) AS entries, sum(points) AS points, sum(laps) AS laps, sum(is_win) AS wins,
       sum(is_podium) AS podiums, sum(is_finished) AS finishes, min(grid) AS min_grid, min(position) AS min_position,
       min(race_ms) AS min_race_ms, min(fastest_lap_ms) AS min_fastest_lap_ms"""

# ---------------------------------------------------------------- stored measures


def result_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored race-result measures by race year."""
    src = read_sources(spark, folder)
    return facts.fact_result_basic(src).groupBy(F.col("race_year").alias("year")).agg(*_measures("result"))


RESULT_MEASURES_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT race_year AS year, {_RESULT_MEASURE_COLUMNS} FROM f GROUP BY 1
"""


def process_result_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The result partition of the cube: the ten measures for every non-empty cell of its six keys."""
    src = read_sources(spark, folder)
    keys = ["date_key", "race_id", "circuit_id", "driver_id", "constructor_id", "status_id"]
    cells = facts.fact_result_basic(src).groupBy(*keys).agg(*_measures("result"))
    return stored(cells, "result_cube_partition")


PROCESS_RESULT_CUBE_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL})
SELECT date_key, race_id, circuit_id, driver_id, constructor_id, status_id, {_RESULT_MEASURE_COLUMNS}
FROM f GROUP BY 1, 2, 3, 4, 5, 6
"""


def process_whole_cube(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store all five measure groups as partitions and read every measure by race year from them.

    The dimensions are written first. A partition has a cell for each combination of its dimension
    keys that has rows. Processing again writes the next version of every table at ``root``.
    """
    src = read_sources(spark, folder)
    root = root or new_work_dir(spark, "cube")
    races = basic_dimensions(spark, src, root)["dim_race"].select("race_id", F.col("season").alias("year"))
    partitions = {
        "result": (facts.fact_result_basic(src), ["race_id", "circuit_id", "driver_id", "constructor_id", "status_id"]),
        "qualifying": (facts.basic_qualifying(src), ["race_id", "driver_id", "constructor_id"]),
        "lap": (facts.basic_laps(src), ["race_id", "circuit_id", "driver_id"]),
        "pit_stop": (facts.basic_pit_stops(src), ["race_id", "driver_id", "constructor_id"]),
        "driver_standing": (facts.basic_driver_standings(src), ["race_id", "driver_id"]),
    }

    def process(group: str) -> DataFrame:
        rows, keys = partitions[group]
        return StoredTable(spark, f"{root}/{group}_partition").commit(rows.groupBy(*keys).agg(*_measures(group)))

    stored_cells = run_all({group: (lambda group=group: process(group)) for group in partitions})

    def by_year(group: str) -> DataFrame:
        names = list(MEASURES[group])
        totals = stored_cells[group].join(races, "race_id").groupBy("year").agg(*_rolled_up(group))
        values = totals.select("year", *(F.col(name).cast("decimal(24,2)").alias(name) for name in names))
        return values.unpivot("year", names, "measure", "value").select(
            F.lit(group).alias("measure_group"), "year", "measure", "value")

    return reduce(DataFrame.unionByName, map(by_year, partitions))


def _by_year_sql(group: str, rows: str) -> str:
    """Each measure of a group by race year, straight from its fact rows."""
    return "\nUNION ALL\n".join(
        f"SELECT '{group}' AS measure_group, year, '{name}' AS measure, "
        f"CAST({'count(*)' if how == 'count' else f'{how}({column})'} AS DECIMAL(24,2)) AS value FROM ({rows}) GROUP BY year"
        for name, (how, column) in MEASURES[group].items())


PROCESS_WHOLE_CUBE_SQL = "\nUNION ALL\n".join(_by_year_sql(group, rows) for group, rows in {
    "result": f"SELECT *, race_year AS year FROM ({FACT_RESULT_BASIC_SQL})",
    "qualifying": BASIC_QUALIFYING_SQL,
    "lap": BASIC_LAPS_SQL,
    "pit_stop": BASIC_PIT_STOPS_SQL,
    "driver_standing": """SELECT s.*, ra.year FROM driver_standings s JOIN races ra ON s.race_id = ra.race_id
                          WHERE s.driver_id IN (SELECT driver_id FROM drivers)""",
}.items())


def qualifying_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The six stored qualifying measures by race year."""
    src = read_sources(spark, folder)
    return facts.basic_qualifying(src).groupBy("year").agg(*_measures("qualifying"))


QUALIFYING_MEASURES_SQL = f"""
WITH q AS ({BASIC_QUALIFYING_SQL})
SELECT year, count(*) AS entries, min(position) AS min_position, min(q1_ms) AS min_q1_ms, min(q2_ms) AS min_q2_ms,
       min(q3_ms) AS min_q3_ms, min(best_lap_ms) AS min_best_lap_ms
FROM q GROUP BY 1
"""


def lap_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The four stored lap measures per circuit; total time is a 64-bit sum."""
    src = read_sources(spark, folder)
    return facts.basic_laps(src).groupBy("circuit_id").agg(*_measures("lap"))


LAP_MEASURES_SQL = f"""
WITH l AS ({BASIC_LAPS_SQL})
SELECT circuit_id, count(*) AS laps, sum(milliseconds) AS total_ms, min(milliseconds) AS min_ms,
       min(position) AS min_position
FROM l GROUP BY 1
"""


def pit_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The four stored pit-stop measures per race year (outliers included)."""
    src = read_sources(spark, folder)
    return facts.basic_pit_stops(src).groupBy("year").agg(*_measures("pit_stop"))


PIT_MEASURES_SQL = f"""
WITH p AS ({BASIC_PIT_STOPS_SQL})
SELECT year, count(*) AS stops, sum(milliseconds) AS total_ms, min(milliseconds) AS min_ms, min(lap) AS min_lap
FROM p GROUP BY 1
"""


def standing_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The four stored standing measures per driver; cumulative values use max, never sum."""
    src = read_sources(spark, folder)
    return facts.basic_driver_standings(src).groupBy("driver_id").agg(*_measures("driver_standing"))


STANDING_MEASURES_SQL = """
SELECT s.driver_id, count(*) AS snapshots, min(s.position) AS best_position, max(s.points) AS max_points,
       max(s.wins) AS max_wins
FROM driver_standings s JOIN races ra ON s.race_id = ra.race_id
WHERE s.driver_id IN (SELECT driver_id FROM drivers)
GROUP BY 1
"""


def calculated_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate, finish rate, mean lap seconds and mean pit seconds per decade, after aggregation."""
    src = read_sources(spark, folder)
    results = facts.fact_result_basic(src).groupBy(F.col("race_decade").alias("decade")).agg(
        (F.sum("is_win") / _rows()).alias("win_rate"), (F.sum("is_finished") / _rows()).alias("finish_rate"))
    laps = facts.basic_laps(src).groupBy("decade").agg(
        (F.sum("milliseconds") / _rows() / 1000).alias("mean_lap_seconds"))
    pits = facts.basic_pit_stops(src).groupBy("decade").agg(
        (F.sum("milliseconds") / _rows() / 1000).alias("mean_pit_seconds"))
    return combine_facts([results, laps, pits], ["decade"]).select(
        "decade", "win_rate", "finish_rate", "mean_lap_seconds", "mean_pit_seconds")


CALCULATED_MEASURES_SQL = f"""
WITH r AS (SELECT race_decade AS decade, sum(is_win) / count(*) AS win_rate, sum(is_finished) / count(*) AS finish_rate
           FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1),
l AS (SELECT decade, sum(milliseconds) / count(*) / 1000 AS mean_lap_seconds FROM ({BASIC_LAPS_SQL}) GROUP BY 1),
p AS (SELECT decade, sum(milliseconds) / count(*) / 1000 AS mean_pit_seconds FROM ({BASIC_PIT_STOPS_SQL}) GROUP BY 1),
d AS (SELECT decade FROM r UNION SELECT decade FROM l UNION SELECT decade FROM p)
SELECT d.decade, r.win_rate, r.finish_rate, l.mean_lap_seconds, p.mean_pit_seconds
FROM d LEFT JOIN r ON d.decade IS NOT DISTINCT FROM r.decade LEFT JOIN l ON d.decade IS NOT DISTINCT FROM l.decade
LEFT JOIN p ON d.decade IS NOT DISTINCT FROM p.decade
"""

# ---------------------------------------------------------------- hierarchies and cubes


def rollup_date_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and points at every level of decade > year > quarter > month > date, plus the total."""
    src = read_sources(spark, folder)
    d = F.col("race_date")
    rows = facts.fact_result_basic(src).select(
        decade_of_year(F.year(d)).alias("decade"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), d.alias("full_date"), "points")
    out = olap.rollup_hierarchy(rows, ["decade", "year", "quarter", "month", "full_date"],
                                [_rows().alias("entries"), F.sum("points").alias("points")],
                                ["decade", "year", "quarter", "month", "date"])
    return out.select("level", "decade", "year", "quarter", "month", "full_date", "entries", "points")


ROLLUP_DATE_HIERARCHY_SQL = f"""
WITH f AS (SELECT {sql_decade('year(race_date)')} AS decade, year(race_date) AS year, quarter(race_date) AS quarter,
                  month(race_date) AS month, race_date AS full_date, points FROM ({FACT_RESULT_BASIC_SQL}))
SELECT CASE grouping(decade, year, quarter, month, full_date) WHEN 31 THEN 'total' WHEN 15 THEN 'decade'
            WHEN 7 THEN 'year' WHEN 3 THEN 'quarter' WHEN 1 THEN 'month' ELSE 'date' END AS level,
       decade, year, quarter, month, full_date, count(*) AS entries, sum(points) AS points
FROM f GROUP BY ROLLUP (decade, year, quarter, month, full_date)
"""


def rollup_circuit_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and wins at every level of country > city > circuit, plus the total."""
    src = read_sources(spark, folder)
    circuits = circuit_attributes(src.circuits).select("circuit_id", "country", "city")
    rows = facts.fact_result_basic(src).join(circuits, "circuit_id")
    out = olap.rollup_hierarchy(rows, ["country", "city", "circuit_id"],
                                [_rows().alias("entries"), F.sum("is_win").cast("long").alias("wins")],
                                ["country", "city", "circuit"])
    return out.select("level", "country", "city", "circuit_id", "entries", "wins")


_CIRCUIT_COUNTRY_CITY = f"""
SELECT circuit_id, coalesce(CASE WHEN {sql_clean('country')} = 'United States' THEN 'USA' ELSE {sql_clean('country')} END,
                            'Unknown') AS country,
       coalesce({sql_clean('location')}, 'Unknown') AS city FROM circuits
"""

ROLLUP_CIRCUIT_HIERARCHY_SQL = f"""
WITH f AS (SELECT c.country, c.city, f.circuit_id, f.is_win FROM ({FACT_RESULT_BASIC_SQL}) f
           JOIN ({_CIRCUIT_COUNTRY_CITY}) c ON f.circuit_id = c.circuit_id)
SELECT CASE grouping(country, city, circuit_id) WHEN 7 THEN 'total' WHEN 3 THEN 'country' WHEN 1 THEN 'city'
            ELSE 'circuit' END AS level,
       country, city, circuit_id, count(*) AS entries, sum(is_win) AS wins
FROM f GROUP BY ROLLUP (country, city, circuit_id)
"""


def cube_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and wins for every combination of decade, status group and team nationality."""
    src = read_sources(spark, folder)
    statuses = status_coarse_attributes(src.finish_statuses).select("status_id", "status_group")
    teams = constructor_attributes(src.constructors).select("constructor_id", "nationality")
    rows = (facts.fact_result_basic(src).join(statuses, "status_id").join(teams, "constructor_id")
            .withColumnRenamed("race_decade", "decade"))
    out = olap.cube_attributes(rows, ["decade", "status_group", "nationality"],
                               [_rows().alias("entries"), F.sum("is_win").cast("long").alias("wins")])
    return out.select("grouping_id", "decade", "status_group", "nationality", "entries", "wins")


CUBE_ATTRIBUTES_SQL = f"""
WITH f AS (SELECT f.race_decade AS decade, f.status_group, {sql_clean('c.nationality')} AS nationality, f.is_win
           FROM ({FACT_RESULT_BASIC_SQL}) f JOIN constructors c ON f.constructor_id = c.constructor_id)
SELECT CAST(grouping(decade, status_group, nationality) AS INTEGER) AS grouping_id, decade, status_group, nationality,
       count(*) AS entries, sum(is_win) AS wins
FROM f GROUP BY CUBE (decade, status_group, nationality)
"""

# ---------------------------------------------------------------- members


def level_members(spark: SparkSession, folder: str, non_empty: bool = False) -> DataFrame:
    """Every driver member with key, caption and wins; members without results keep null wins."""
    src = read_sources(spark, folder)
    members = src.drivers.select("driver_id", full_name("forename", "surname").alias("caption"))
    return olap.level_members(members, facts.fact_result_basic(src), "driver_id",
                              [F.sum("is_win").cast("long").alias("wins")], non_empty)


LEVEL_MEMBERS_SQL = f"""
SELECT d.driver_id, {sql_full_name('d.forename', 'd.surname')} AS caption, w.wins
FROM drivers d LEFT JOIN (SELECT driver_id, sum(is_win) AS wins FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1) w
  ON d.driver_id = w.driver_id
"""


def _busiest_year(races: DataFrame) -> DataFrame:
    per_year = races.where(F.col("year").isNotNull()).groupBy("year").agg(_rows().alias("_races"))
    return top_n(per_year, [F.desc("_races"), F.asc("year")], 1).select("year")


def drill_down(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Races of one season year (default: the year with most races) with entries and wins."""
    src = read_sources(spark, folder)
    chosen = (_busiest_year(src.races) if year is None
              else spark.createDataFrame([(year,)], "year int"))
    members = src.races.join(chosen, "year", "left_semi").select("race_id", clean_text("name").alias("race_name"))
    return olap.level_members(members, facts.fact_result_basic(src), "race_id",
                              [_rows().alias("entries"), F.sum("is_win").cast("long").alias("wins")])


DRILL_DOWN_SQL = f"""
WITH y AS (SELECT year FROM races WHERE year IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, year LIMIT 1)
SELECT ra.race_id, {sql_clean('ra.name')} AS race_name, w.entries, w.wins
FROM races ra LEFT JOIN (SELECT race_id, count(*) AS entries, sum(is_win) AS wins FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1) w
  ON ra.race_id = w.race_id
WHERE ra.year = (SELECT year FROM y)
"""


def slice_dice(spark: SparkSession, folder: str, year: int | None = None,
               groups: Sequence[str] = (FINISHED, LAPPED)) -> DataFrame:
    """Entries and points per status group for one year (default the latest), fixing two groups."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).join(
        status_coarse_attributes(src.finish_statuses).select("status_id", "status_group"), "status_id")
    if year is None:
        latest = src.races.agg(F.max("year").alias("race_year"))
        rows = rows.join(latest, "race_year", "left_semi")
        where = F.col("status_group").isin(*groups)
    else:
        where = (F.col("race_year") == year) & F.col("status_group").isin(*groups)
    return olap.slice_dice(rows, where, ["status_group"], [_rows().alias("entries"), F.sum("points").alias("points")])


SLICE_DICE_SQL = f"""
SELECT status_group, count(*) AS entries, sum(points) AS points FROM ({FACT_RESULT_BASIC_SQL})
WHERE race_year = (SELECT max(year) FROM races) AND status_group IN ('finished', 'lapped') GROUP BY 1
"""


def top_members(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The constructors with the most points over all results; empty members rank last."""
    src = read_sources(spark, folder)
    members = src.constructors.select("constructor_id", clean_text("name").alias("constructor_name"))
    return olap.top_members(members, facts.fact_result_basic(src), "constructor_id",
                            F.sum("points"), "points", n).select("constructor_id", "constructor_name", "points")


TOP_MEMBERS_SQL = f"""
SELECT c.constructor_id, {sql_clean('c.name')} AS constructor_name, p.points
FROM constructors c LEFT JOIN (SELECT constructor_id, sum(points) AS points FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1) p
  ON c.constructor_id = p.constructor_id
ORDER BY p.points DESC NULLS LAST, c.constructor_id LIMIT 5
"""


def select_members(spark: SparkSession, folder: str, first: int = 2011, last: int = 2024) -> DataFrame:
    """Season members in an inclusive range with entries and wins; empty members kept."""
    src = read_sources(spark, folder)
    members = olap.select_range(src.races.select("year").distinct(), "year", first, last)
    rows = facts.fact_result_basic(src).withColumnRenamed("race_year", "year")
    return olap.level_members(members, rows, "year",
                              [_rows().alias("entries"), F.sum("is_win").cast("long").alias("wins")])


SELECT_MEMBERS_SQL = f"""
SELECT y.year, w.entries, w.wins
FROM (SELECT DISTINCT year FROM races WHERE year BETWEEN 2011 AND 2024) y
LEFT JOIN (SELECT race_year AS year, count(*) AS entries, sum(is_win) AS wins FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1) w
  ON y.year = w.year
"""


def crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with decades on rows and the three basic status groups on columns."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).join(
        status_coarse_attributes(src.finish_statuses).select("status_id", "status_group"), "status_id")
    return olap.crosstab(rows, ["race_decade"], "status_group", COARSE_GROUPS, _rows()
                         ).withColumnRenamed("race_decade", "decade")


CROSSTAB_SQL = f"""
SELECT race_decade AS decade,
       nullif(count(*) FILTER (WHERE status_group = 'finished'), 0) AS finished,
       nullif(count(*) FILTER (WHERE status_group = 'lapped'), 0) AS lapped,
       nullif(count(*) FILTER (WHERE status_group = 'did_not_finish'), 0) AS did_not_finish
FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1
"""


def drill_across(spark: SparkSession, folder: str) -> DataFrame:
    """Result entries, qualifying rows, laps and pit stops per race year, each fact counted alone."""
    src = read_sources(spark, folder)
    results = facts.fact_result_basic(src).groupBy(F.col("race_year").alias("year")).agg(_rows().alias("entries"))
    quali = facts.basic_qualifying(src).groupBy("year").agg(_rows().alias("qualifying_rows"))
    laps = facts.basic_laps(src).groupBy("year").agg(_rows().alias("laps"))
    stops = facts.basic_pit_stops(src).groupBy("year").agg(_rows().alias("stops"))
    return combine_facts([results, quali, laps, stops], ["year"]).select(
        "year", "entries", "qualifying_rows", "laps", "stops")


DRILL_ACROSS_SQL = f"""
WITH r AS (SELECT race_year AS year, count(*) AS entries FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1),
q AS (SELECT year, count(*) AS qualifying_rows FROM ({BASIC_QUALIFYING_SQL}) GROUP BY 1),
l AS (SELECT year, count(*) AS laps FROM ({BASIC_LAPS_SQL}) GROUP BY 1),
p AS (SELECT year, count(*) AS stops FROM ({BASIC_PIT_STOPS_SQL}) GROUP BY 1),
y AS (SELECT year FROM r UNION SELECT year FROM q UNION SELECT year FROM l UNION SELECT year FROM p)
SELECT y.year, r.entries, q.qualifying_rows, l.laps, p.stops
FROM y LEFT JOIN r ON y.year IS NOT DISTINCT FROM r.year LEFT JOIN q ON y.year IS NOT DISTINCT FROM q.year
LEFT JOIN l ON y.year IS NOT DISTINCT FROM l.year LEFT JOIN p ON y.year IS NOT DISTINCT FROM p.year
"""

# ---------------------------------------------------------------- cube queries


def cube_top_drivers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top drivers by wins, grouped by driver id, with podiums, points and win rate."""
    src = read_sources(spark, folder)
    agg = facts.fact_result_basic(src).groupBy("driver_id").agg(
        F.sum("is_win").cast("long").alias("wins"), F.sum("is_podium").cast("long").alias("podiums"),
        F.sum("points").alias("points"), (F.sum("is_win") / _rows()).alias("win_rate"))
    return top_n(agg, [F.desc("wins"), F.asc("driver_id")], n)


CUBE_TOP_DRIVERS_SQL = f"""
SELECT driver_id, sum(is_win) AS wins, sum(is_podium) AS podiums, sum(points) AS points,
       sum(is_win) / count(*) AS win_rate
FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1 ORDER BY wins DESC, driver_id LIMIT 10
"""


def _date_decade():
    """Decade of the race date, such as '1980s'; a race's year column may differ or be missing."""
    return F.concat((F.floor(F.year("race_date") / 10) * 10).cast("string"), F.lit("s"))


_DATE_DECADE_SQL = "CAST(year(race_date) // 10 * 10 AS VARCHAR) || 's'"


def cube_finish_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, finishes and finish rate for every decade with entries inside the 1950-2024 calendar."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).where(F.col("race_date").between("1950-01-01", "2024-12-31"))
    out = rows.groupBy(_date_decade().alias("decade")).agg(
        _rows().alias("entries"), F.sum("is_finished").cast("long").alias("finishes"))
    return out.withColumn("finish_rate", F.col("finishes") / F.col("entries"))


CUBE_FINISH_BY_DECADE_SQL = f"""
SELECT {_DATE_DECADE_SQL} AS decade, count(*) AS entries, sum(is_finished) AS finishes,
  sum(is_finished) / count(*) AS finish_rate
FROM ({FACT_RESULT_BASIC_SQL}) WHERE race_date BETWEEN DATE '1950-01-01' AND DATE '2024-12-31' GROUP BY 1
"""


def cube_finish_by_year(spark: SparkSession, folder: str, decade: str = "1980s") -> DataFrame:
    """The ten years of one decade with entries and finish rate; empty years kept with nulls."""
    src = read_sources(spark, folder)
    first = int(decade[:4])
    years = spark.range(first, first + 10).select(F.col("id").cast("int").alias("year"))
    rows = facts.fact_result_basic(src).withColumn("year", F.year("race_date"))
    out = olap.level_members(years, rows, "year",
                             [_rows().alias("entries"), F.sum("is_finished").alias("_finishes")])
    return out.select("year", "entries", (F.col("_finishes") / F.col("entries")).alias("finish_rate"))


CUBE_FINISH_BY_YEAR_SQL = f"""
SELECT y.year, w.entries, w.finishes / w.entries AS finish_rate
FROM (SELECT CAST(range AS INTEGER) AS year FROM range(1980, 1990)) y
LEFT JOIN (SELECT year(race_date) AS year, count(*) AS entries, sum(is_finished) AS finishes
           FROM ({FACT_RESULT_BASIC_SQL}) GROUP BY 1) w ON y.year = w.year
"""


def cube_top_teams(spark: SparkSession, folder: str, year: int = 2024, n: int = 5) -> DataFrame:
    """The teams with the most points in one season year; teams without rows fill the rest."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src).where(F.col("race_year") == year)
    agg = rows.groupBy("constructor_id").agg(F.sum("points").alias("points"), F.sum("is_win").cast("long").alias("wins"))
    members = src.constructors.select("constructor_id").join(agg, "constructor_id", "left")
    return top_n(members, [F.desc_nulls_last("points"), F.asc("constructor_id")], n)


CUBE_TOP_TEAMS_SQL = f"""
SELECT c.constructor_id, a.points, a.wins
FROM constructors c LEFT JOIN (SELECT constructor_id, sum(points) AS points, sum(is_win) AS wins
                               FROM ({FACT_RESULT_BASIC_SQL}) WHERE race_year = 2024 GROUP BY 1) a
  ON c.constructor_id = a.constructor_id
ORDER BY a.points DESC NULLS LAST, c.constructor_id LIMIT 5
"""


def cube_retirements(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Entries per non-finishing status in one season year, largest first."""
    src = read_sources(spark, folder)
    statuses = status_coarse_attributes(src.finish_statuses).where(F.col("status_group") == DID_NOT_FINISH)
    rows = facts.fact_result_basic(src).where(F.col("race_year") == year)
    agg = rows.groupBy("status_id").agg(_rows().alias("entries"))
    return (agg.join(statuses.select("status_id", "status_name"), "status_id")
            .select("status_id", "status_name", "entries").orderBy(F.desc("entries"), "status_id"))


CUBE_RETIREMENTS_SQL = f"""
SELECT status_id, any_value(status_name) AS status_name, count(*) AS entries
FROM ({FACT_RESULT_BASIC_SQL}) WHERE race_year = 2024 AND status_group = 'did_not_finish'
GROUP BY 1 ORDER BY entries DESC, status_id
"""


def cube_wins_crosstab(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """Wins of chosen team members by decade; decades empty for all chosen members are dropped."""
    src = read_sources(spark, folder)
    rows = facts.fact_result_basic(src)
    members = src.constructors.select("constructor_id", clean_text("name").alias("constructor_name"))
    if names is None:
        wins = rows.join(members, "constructor_id").groupBy("constructor_name").agg(F.sum("is_win").alias("_w"))
        chosen = top_n(wins, [F.desc("_w"), F.asc_nulls_last("constructor_name")], 5).select("constructor_name")
    else:
        chosen = spark.createDataFrame([(x,) for x in names], "constructor_name string")
    members = members.join(chosen, "constructor_name", "left_semi")
    cells = (rows.join(members.select("constructor_id"), "constructor_id", "left_semi")
             .groupBy("constructor_id", _date_decade().alias("decade"))
             .agg(F.sum("is_win").cast("long").alias("wins")))
    # One array holds all cells of the report: a few members by the decades of the calendar. Both the kept
    # decades and the wins come from it, so the fact is aggregated once.
    table = members.withColumn("cells", cells.agg(F.collect_list(F.struct("constructor_id", "decade", "wins"))).scalar())
    long = table.withColumn("decade", F.explode(F.array_distinct(F.transform("cells", lambda c: c["decade"]))))
    own = F.filter("cells", lambda c: (c["constructor_id"] == F.col("constructor_id")) & c["decade"].eqNullSafe(F.col("decade")))
    return long.select("constructor_id", "constructor_name", "decade", F.get(own, F.lit(0))["wins"].alias("wins"))


CUBE_WINS_CROSSTAB_SQL = f"""
WITH f AS ({FACT_RESULT_BASIC_SQL}),
m AS (SELECT constructor_id, {sql_clean('name')} AS constructor_name FROM constructors),
top AS (SELECT m.constructor_name FROM f JOIN m ON f.constructor_id = m.constructor_id GROUP BY 1
        ORDER BY sum(is_win) DESC, constructor_name ASC NULLS LAST LIMIT 5),
mm AS (SELECT * FROM m WHERE constructor_name IN (SELECT constructor_name FROM top)),
cells AS (SELECT f.constructor_id, {_DATE_DECADE_SQL} AS decade, sum(is_win) AS wins FROM f
          WHERE f.constructor_id IN (SELECT constructor_id FROM mm) GROUP BY 1, 2),
d AS (SELECT DISTINCT decade FROM cells)
SELECT mm.constructor_id, mm.constructor_name, d.decade, cells.wins
FROM mm, d LEFT JOIN cells ON cells.constructor_id = mm.constructor_id AND cells.decade IS NOT DISTINCT FROM d.decade
"""


def cube_pit_and_lap(spark: SparkSession, folder: str, first: int = 2011, last: int = 2024) -> DataFrame:
    """Per season year in a range: stops, mean pit seconds (pit fact) and best lap (lap fact)."""
    src = read_sources(spark, folder)
    pits = (facts.basic_pit_stops(src).where(F.col("year").between(first, last)).groupBy("year")
            .agg(_rows().alias("stops"), F.sum("milliseconds").alias("_total")))
    pits = pits.select("year", "stops", (F.col("_total") / F.col("stops") / 1000).alias("mean_pit_seconds"))
    laps = (facts.basic_laps(src, distinct=False).where(F.col("year").between(first, last)).groupBy("year")
            .agg(F.min("milliseconds").alias("best_lap_ms")))
    return combine_facts([pits, laps], ["year"]).select("year", "stops", "mean_pit_seconds", "best_lap_ms")


CUBE_PIT_AND_LAP_SQL = f"""
WITH p AS (SELECT year, count(*) AS stops, sum(milliseconds) / count(*) / 1000 AS mean_pit_seconds
           FROM ({BASIC_PIT_STOPS_SQL}) WHERE year BETWEEN 2011 AND 2024 GROUP BY 1),
l AS (SELECT br.year, min(l.milliseconds) AS best_lap_ms FROM lap_times l JOIN ({BASIC_RACES_SQL}) br ON l.race_id = br.race_id
      WHERE l.driver_id IN (SELECT driver_id FROM drivers) AND br.year BETWEEN 2011 AND 2024 GROUP BY 1)
SELECT coalesce(p.year, l.year) AS year, p.stops, p.mean_pit_seconds, l.best_lap_ms
FROM p FULL OUTER JOIN l ON p.year IS NOT DISTINCT FROM l.year
"""

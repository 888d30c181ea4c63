"""Race craft and season duels: overtaking, team-mates in qualifying, lap charts, points reconciliation.

As in ``paddock.plans.analysis``, the SQL beside each query states the same rows for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import clean_text, decade_of_year
from paddock.operators.analytics import half_up_percent
from paddock.plans import facts
from paddock.plans.facts import sql_clean, sql_decade
from paddock.sources import read_sources


def overtaking_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean places gained and changed between grid and finish per circuit and decade, ranked.

    Pit-lane starts (grid 0) are left out. The rank goes by places changed, since gains and losses
    nearly cancel out.
    """
    src = read_sources(spark, folder)
    races = src.races.dropna(subset=["circuit_id", "year"]).select(
        "race_id", "circuit_id", decade_of_year("year").alias("decade"))
    gained = F.col("grid") - F.col("position_order")
    rows = src.results.where("grid > 0 and position_order is not null").join(races, "race_id")
    means = rows.groupBy("circuit_id", "decade").agg(
        F.count(F.lit(1)).alias("entries"), F.avg(gained).alias("avg_places_gained"),
        F.avg(F.abs(gained)).alias("avg_places_changed"))
    names = src.circuits.select("circuit_id", clean_text("name").alias("circuit_name"))
    order = Window.partitionBy("decade").orderBy(F.desc("avg_places_changed"))
    return means.join(names, "circuit_id", "left").select(
        "circuit_id", "decade", "circuit_name", "entries", "avg_places_gained", "avg_places_changed",
        F.rank().over(order).alias("overtaking_rank"))


OVERTAKING_BY_CIRCUIT_SQL = f"""
WITH m AS (
  SELECT ra.circuit_id, {sql_decade('ra.year')} AS decade, count(*) AS entries,
         avg(r.grid - r.position_order) AS gained, avg(abs(r.grid - r.position_order)) AS changed
  FROM results r JOIN races ra ON r.race_id = ra.race_id
  WHERE r.grid > 0 AND r.position_order IS NOT NULL AND ra.circuit_id IS NOT NULL AND ra.year IS NOT NULL
  GROUP BY 1, 2)
SELECT m.circuit_id, m.decade, {sql_clean('c.name')} AS circuit_name, m.entries, m.gained AS avg_places_gained,
       m.changed AS avg_places_changed,
       CAST((SELECT count(*) FROM m o WHERE o.decade = m.decade AND o.changed > m.changed) + 1 AS INTEGER)
         AS overtaking_rank
FROM m LEFT JOIN circuits c ON m.circuit_id = c.circuit_id
"""


def teammate_qualifying_duel(spark: SparkSession, folder: str) -> DataFrame:
    """How often each driver's best qualifying lap beat a team-mate's, per season and team.

    A driver's place among the team's laps of a race gives the number of duels won, lost and tied,
    so that team-mates are never paired up.
    """
    src = read_sources(spark, folder)
    races = src.races.dropna(subset=["series_id", "year"]).select("race_id", "series_id", "year")
    laps = facts.qualifying_times(src.qualifying).dropna(
        subset=["race_id", "constructor_id", "driver_id", "best_lap_ms"])
    best = laps.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("best_lap_ms").alias("lap_ms"))
    team = Window.partitionBy("race_id", "constructor_id")
    equal = Window.partitionBy("race_id", "constructor_id", "lap_ms")
    duels = best.select("*", (F.count(F.lit(1)).over(team) - 1).alias("duels"),
                        (F.rank().over(team.orderBy("lap_ms")) - 1).alias("lost"),
                        (F.count(F.lit(1)).over(equal) - 1).alias("tied")).where("duels > 0")
    out = duels.join(races, "race_id").groupBy("series_id", "year", "constructor_id", "driver_id").agg(
        F.sum("duels").alias("duels"), F.sum(F.expr("duels - lost - tied")).alias("won"),
        F.sum("lost").cast("long").alias("lost"), F.sum("tied").alias("tied"))
    return out.withColumn("won_pct", half_up_percent(F.col("won"), F.col("duels"), 1).cast("decimal(4,1)")).select(
        "series_id", "year", "constructor_id", "driver_id", "duels", "won", "lost", "tied", "won_pct")


TEAMMATE_QUALIFYING_DUEL_SQL = f"""
WITH q AS ({facts.FACT_QUALIFYING_SQL}),
b AS (SELECT ra.series_id, ra.year, q.race_id, q.constructor_id, q.driver_id, min(q.best_lap_ms) AS ms
      FROM q JOIN races ra ON q.race_id = ra.race_id
      WHERE ra.series_id IS NOT NULL AND ra.year IS NOT NULL AND q.constructor_id IS NOT NULL
        AND q.driver_id IS NOT NULL AND q.best_lap_ms IS NOT NULL GROUP BY ALL),
d AS (SELECT a.series_id, a.year, a.constructor_id, a.driver_id, count(*) AS duels,
             count(*) FILTER (WHERE a.ms < b.ms) AS won, count(*) FILTER (WHERE a.ms > b.ms) AS lost,
             count(*) FILTER (WHERE a.ms = b.ms) AS tied
      FROM b a JOIN b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id <> b.driver_id
      GROUP BY ALL)
SELECT *, CAST(CAST((2000 * won + duels) // (2 * duels) AS DOUBLE) / 10 AS DECIMAL(4,1)) AS won_pct FROM d
"""


def race_lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed time, running order and gaps after every lap of every race.

    Resends of a lap count once. A driver id with two different times for one lap stands for several
    cars, so its rows have no time or place in that race; nor have laps after one that is missing.
    """
    laps = read_sources(spark, folder).lap_times.where("lap >= 1").groupBy("race_id", "driver_id", "lap").agg(
        F.min("milliseconds").cast("long").alias("ms"), F.max("milliseconds").alias("most"))
    driver = Window.partitionBy("race_id", "driver_id")
    so_far = driver.orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    one_car = ~F.coalesce(F.max(F.col("ms") < F.col("most")).over(driver), F.lit(False))
    complete = F.count("ms").over(so_far) == F.col("lap")
    timed = laps.select("race_id", "driver_id", "lap",
                        F.when(one_car & complete, F.sum("ms").over(so_far)).alias("elapsed_ms"))
    lap = Window.partitionBy("race_id", "lap")
    order = lap.orderBy(F.asc_nulls_last("elapsed_ms"))
    ahead = F.max("elapsed_ms").over(order.rangeBetween(Window.unboundedPreceding, -1))
    known = F.col("elapsed_ms").isNotNull()
    return timed.select(
        "race_id", "driver_id", "lap", "elapsed_ms", F.when(known, F.rank().over(order)).alias("place"),
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - ahead).alias("gap_ahead_ms"))


RACE_LAP_CHART_SQL = """
WITH l AS (SELECT race_id, driver_id, lap, min(milliseconds) AS ms, count(DISTINCT milliseconds) AS n
           FROM lap_times WHERE lap >= 1 GROUP BY ALL),
several AS (SELECT DISTINCT race_id, driver_id FROM l WHERE n > 1),
s AS (SELECT race_id, driver_id, lap, count(ms) OVER w AS done, sum(ms) OVER w AS total
      FROM l WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)),
e AS (SELECT s.race_id, s.driver_id, s.lap,
             CASE WHEN done = s.lap AND v.race_id IS NULL THEN CAST(total AS BIGINT) END AS elapsed_ms
      FROM s LEFT JOIN several v ON s.race_id = v.race_id AND s.driver_id = v.driver_id),
o AS (SELECT a.race_id, a.driver_id, a.lap, count(*) FILTER (WHERE b.elapsed_ms < a.elapsed_ms) AS before,
             min(b.elapsed_ms) AS leader, max(b.elapsed_ms) FILTER (WHERE b.elapsed_ms < a.elapsed_ms) AS ahead
      FROM e a JOIN e b ON a.race_id = b.race_id AND a.lap = b.lap GROUP BY ALL)
SELECT e.race_id, e.driver_id, e.lap, e.elapsed_ms,
       CASE WHEN e.elapsed_ms IS NOT NULL THEN CAST(o.before + 1 AS INTEGER) END AS place,
       e.elapsed_ms - o.leader AS gap_to_leader_ms, e.elapsed_ms - o.ahead AS gap_ahead_ms
FROM e JOIN o ON e.race_id = o.race_id AND e.driver_id = o.driver_id AND e.lap = o.lap
"""


def reconcile_team_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each team standing beside the points recorded race by race, and where the two part.

    ``new_difference`` is what the difference gained since the team's standing before. Standings
    without a team or a known season and round have no sum.
    """
    src = read_sources(spark, folder)
    season = ["series_id", "year", "constructor_id"]
    races = src.races.select("race_id", "series_id", "year", "round")
    scored = spark.read.parquet(f"{folder}/constructor_results.parquet").dropna(subset=["constructor_id"])
    scored = scored.join(races.dropna(), "race_id").groupBy(*season, "round").agg(
        F.sum(F.col("points").cast("decimal(16,2)")).cast("decimal(16,2)").alias("scored"))
    standings = src.constructor_standings.join(races, "race_id", "left").select(
        *season, "round", "constructor_standings_id", "race_id", F.col("points").alias("standing_points"))
    placed = F.col("constructor_id").isNotNull() & F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col(
        "round").isNotNull()
    team = Window.partitionBy(*season).orderBy("round")
    both = standings.where(placed).unionByName(scored, allowMissingColumns=True)
    total = F.sum("scored").over(team.rangeBetween(Window.unboundedPreceding, 0))
    rows = both.withColumn("summed_points", F.coalesce(total, F.lit(0)).cast("decimal(16,2)")).where(
        "constructor_standings_id is not null")
    rows = rows.withColumn("difference", (F.col("standing_points") - F.col("summed_points")).cast("decimal(17,2)"))
    earlier = team.rangeBetween(Window.unboundedPreceding, -1)
    last = F.max_by(F.struct("difference"), F.struct("round", "constructor_standings_id")).over(earlier)
    before = F.when(F.count(F.lit(1)).over(earlier) > 0, last["difference"]).otherwise(F.lit(0))
    rows = rows.withColumn("new_difference", (F.col("difference") - before).cast("decimal(18,2)"))
    columns = ["constructor_standings_id", "race_id", "constructor_id", "standing_points", "summed_points",
               "difference", "new_difference"]
    return rows.select(columns).unionByName(standings.where(~placed).select(columns[:4]), allowMissingColumns=True)


RECONCILE_TEAM_POINTS_SQL = """
WITH s AS (SELECT c.*, ra.series_id, ra.year, ra.round FROM constructor_standings c LEFT JOIN races ra
           ON c.race_id = ra.race_id),
p AS (SELECT r.constructor_id, r.points, ra.series_id, ra.year, ra.round FROM constructor_results r
      JOIN races ra ON r.race_id = ra.race_id),
d AS (SELECT s.*, CASE WHEN constructor_id IS NOT NULL AND series_id IS NOT NULL AND year IS NOT NULL
                        AND round IS NOT NULL THEN coalesce((
        SELECT sum(p.points) FROM p WHERE p.constructor_id = s.constructor_id AND p.series_id = s.series_id
          AND p.year = s.year AND p.round <= s.round), 0) END AS summed FROM s),
e AS (SELECT a.constructor_standings_id AS id, arg_max({'d': b.points - b.summed},
             {'r': b.round, 'i': b.constructor_standings_id}) AS last
      FROM d a JOIN d b ON a.constructor_id = b.constructor_id AND a.series_id = b.series_id AND a.year = b.year
       AND b.round < a.round GROUP BY 1)
SELECT d.constructor_standings_id, d.race_id, d.constructor_id, d.points AS standing_points,
       CAST(d.summed AS DECIMAL(16,2)) AS summed_points, CAST(d.points - d.summed AS DECIMAL(17,2)) AS difference,
       CAST(d.points - d.summed - CASE WHEN e.id IS NULL THEN 0 ELSE e.last.d END AS DECIMAL(18,2)) AS new_difference
FROM d LEFT JOIN e ON d.constructor_standings_id = e.id
"""

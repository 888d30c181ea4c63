"""Ratings that compare drivers who never met, through the chain of who beat whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import clean_text
from paddock.session import new_work_dir
from paddock.sources import read_sources

DAMPING = 0.85
STEPS = 10  # per written table
TOLERANCE = 1e-3  # largest relative change over the last steps; what is missing then is under a third of it


def rate_by_places(places: DataFrame, work: str) -> DataFrame:
    """``driver_id, races, beaten, rating`` from ``places (race_id, driver_id, place)``, a row per race and driver.

    In each race a driver votes for everyone with a smaller place, and a vote passes on an equal
    part of the voter's rating. Ratings add up to 1. Votes are summed along the order of places, so
    that opponents are never paired up. A driver without votes shares among all drivers; that only
    scales the ratings, so it is left to the last step.
    """
    spark = places.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    behind = Window.partitionBy("race_id").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("race_id").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    one = F.lit(1)
    places = table(places.select("race_id", "driver_id", "place", F.count(one).over(behind).alias("received"),
                                 F.count(one).over(ahead).alias("cast")), "places")
    drivers = table(places.groupBy("driver_id").agg(
        F.count(one).alias("races"), F.sum("received").alias("beaten"), F.sum("cast").alias("votes")), "drivers")
    scores, number, change = drivers.select("driver_id", "votes", F.lit(1.0).alias("score")), 0, 1.0
    while change > TOLERANCE:
        before = scores
        for _ in range(STEPS):
            shares = scores.where("votes > 0").select("driver_id", (F.col("score") / F.col("votes")).alias("share"))
            passed = places.join(shares, "driver_id", "left").withColumn("got", F.sum("share").over(behind))
            scores = passed.groupBy("driver_id").agg(
                F.sum("cast").alias("votes"), (1 + DAMPING * F.coalesce(F.sum("got"), F.lit(0.0))).alias("score"))
        scores, number = table(scores, f"scores-{number}"), number + 1
        moved = scores.join(before.select("driver_id", F.col("score").alias("old")), "driver_id")
        change = moved.agg(F.max(1 - F.col("old") / F.col("score"))).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0]
    return drivers.join(scores.select("driver_id", "score"), "driver_id").select(
        "driver_id", "races", "beaten", (F.col("score") / F.lit(total)).alias("rating"))


def rate_drivers_across_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Rating of every identified driver with a classified result, over all races and series."""
    src = read_sources(spark, folder)
    known = src.drivers.where(clean_text("forename").isNotNull()).select("driver_id")
    places = (src.results.where("race_id is not null and position is not null").join(known, "driver_id", "left_semi")
              .groupBy("race_id", "driver_id").agg(F.min("position").alias("place")))
    return rate_by_places(places, new_work_dir(spark, "ratings"))

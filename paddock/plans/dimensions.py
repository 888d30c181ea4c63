"""Dimension builders of the racing warehouse.

Each ``*_attributes`` function returns one row per source row with cleaned attributes and
no surrogate key; the ``dim_*`` functions add dense keys in natural-id order. Small fixed
lookups (continents, nationalities) are literal maps evaluated inside generated code, so no
join is needed for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import (
    cause_status_group,
    clean_text,
    coarse_status_group,
    date_key,
    decade_of_year,
    failed_system,
    finish_classification,
    full_name,
    iso_day_of_week,
    keyword_status_group,
    map_values,
    standardize_values,
)
from paddock.functions.mappings import (
    CONTINENT_BY_COUNTRY,
    COUNTRY_ALIASES,
    COUNTRY_BY_NATIONALITY,
    DEFAULT_CONTINENT,
    UNKNOWN,
)
from paddock.functions.status import DID_NOT_FINISH
from paddock.operators.keys import assign_keys

# ---------------------------------------------------------------- calendar


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with key and calendar parts.

    Days are generated by ``spark.range`` so the work is spread over tasks.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    frame = spark.range(0, max(days, 0)).select(d.alias("full_date"))
    return add_calendar_parts(frame, "full_date")


def add_calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    dow = iso_day_of_week(d)
    return df.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        decade_of_year(F.year(d)).alias("decade"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"),
    )


def race_calendar(races: DataFrame) -> DataFrame:
    """Every day of the whole years spanned by race dates (null dates ignored)."""
    bounds = races.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spans = bounds.select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("end"))
    days = spans.select(F.explode(F.sequence("start", "end")).alias("full_date")).where(F.col("full_date").isNotNull())
    return add_calendar_parts(days, "full_date")


def add_missing_days(existing: DataFrame, wanted: DataFrame) -> DataFrame:
    """Calendar rows of ``wanted`` whose key is not yet in ``existing``."""
    return wanted.join(existing.select("date_key"), "date_key", "left_anti")


# ---------------------------------------------------------------- circuits


def circuit_attributes(circuits: DataFrame) -> DataFrame:
    country = F.coalesce(standardize_values(clean_text("country"), COUNTRY_ALIASES), F.lit(UNKNOWN))
    return circuits.select(
        "circuit_id",
        clean_text("circuit_ref").alias("circuit_ref"),
        clean_text("name").alias("circuit_name"),
        F.coalesce(clean_text("location"), F.lit(UNKNOWN)).alias("city"),
        country.alias("country"),
        map_values(country, CONTINENT_BY_COUNTRY, DEFAULT_CONTINENT).alias("continent"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )


def dim_circuit(circuits: DataFrame) -> DataFrame:
    keyed = assign_keys(circuit_attributes(circuits), ["circuit_id"], "circuit_key")
    return keyed.select(F.col("circuit_key").cast("int"), *[c for c in circuit_attributes(circuits).columns])


# ---------------------------------------------------------------- drivers


def driver_attributes(drivers: DataFrame) -> DataFrame:
    nationality = clean_text("nationality")
    return drivers.select(
        "driver_id",
        clean_text("driver_ref").alias("driver_ref"),
        clean_text("code").alias("driver_code"),
        F.col("number").alias("permanent_number"),
        clean_text("forename").alias("first_name"),
        clean_text("surname").alias("last_name"),
        full_name("forename", "surname").alias("full_name"),
        F.col("dob").alias("date_of_birth"),
        nationality.alias("nationality"),
        map_values(nationality, COUNTRY_BY_NATIONALITY, UNKNOWN).alias("nationality_country"),
    )


def dim_driver(drivers: DataFrame) -> DataFrame:
    attrs = driver_attributes(drivers)
    keyed = assign_keys(attrs, ["driver_id"], "driver_key")
    return keyed.select(F.col("driver_key").cast("int"), *attrs.columns)


def with_unknown_member(dim: DataFrame, unknown_row: DataFrame, key: str) -> DataFrame:
    """Add the -1 row once: an existing -1 row is kept and no second one is added."""
    known = dim.where(F.col(key) != -1)
    existing_unknown = dim.where(F.col(key) == -1)
    missing = unknown_row.join(existing_unknown.select(key), key, "left_anti")
    return known.unionByName(existing_unknown, allowMissingColumns=True).unionByName(missing, allowMissingColumns=True)


# ---------------------------------------------------------------- constructors


def constructor_attributes(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "constructor_id",
        clean_text("constructor_ref").alias("constructor_ref"),
        clean_text("name").alias("constructor_name"),
        clean_text("nationality").alias("nationality"),
    )


def dim_constructor(constructors: DataFrame) -> DataFrame:
    attrs = constructor_attributes(constructors)
    keyed = assign_keys(attrs, ["constructor_id"], "constructor_key")
    return keyed.select(F.col("constructor_key").cast("int"), *attrs.columns)


# ---------------------------------------------------------------- races


def season_last_rounds(races: DataFrame) -> DataFrame:
    """Highest round of each season (series and year): one row per season."""
    return races.groupBy("series_id", "year").agg(F.max("round").alias("rounds_in_season"))


def race_attributes(races: DataFrame, sprint_results: DataFrame) -> DataFrame:
    sprint_races = sprint_results.select("race_id").where(F.col("race_id").isNotNull()).distinct()
    sprint_races = sprint_races.withColumn("_has_sprint_rows", F.lit(1))
    last = season_last_rounds(races)
    joined = (races.join(last, ["series_id", "year"], "left")
              .join(sprint_races, "race_id", "left"))
    return joined.select(
        "race_id",
        "series_id",
        F.col("year").alias("season"),
        decade_of_year("year").alias("decade"),
        "round",
        "rounds_in_season",
        F.when(F.col("round") == F.col("rounds_in_season"), 1).otherwise(0).alias("is_season_finale"),
        clean_text("name").alias("race_name"),
        F.col("date").alias("race_date"),
        clean_text("time").alias("race_start_time"),
        F.when(F.col("sprint_date").isNotNull() | F.col("_has_sprint_rows").isNotNull(), 1)
        .otherwise(0).alias("has_sprint"),
    )


def race_order() -> list[Column]:
    """Races are numbered by season and round."""
    return [F.asc_nulls_last("season"), F.asc_nulls_last("round"), F.asc("race_id")]


def dim_race(races: DataFrame, sprint_results: DataFrame) -> DataFrame:
    attrs = race_attributes(races, sprint_results)
    keyed = assign_keys(attrs, race_order(), "race_key")
    return keyed.select(F.col("race_key").cast("int"), *attrs.columns)


# ---------------------------------------------------------------- statuses


def status_coarse_attributes(statuses: DataFrame) -> DataFrame:
    group = coarse_status_group("status")
    return statuses.select(
        "status_id",
        F.col("status").alias("status_name"),
        group.alias("status_group"),
        F.when(group == DID_NOT_FINISH, 0).otherwise(1).alias("is_finished"),
    )


def dim_status_coarse(statuses: DataFrame) -> DataFrame:
    attrs = status_coarse_attributes(statuses)
    keyed = assign_keys(attrs, ["status_id"], "status_key")
    return keyed.select(F.col("status_key").cast("int"), *attrs.columns)


def dim_status_groups(statuses: DataFrame) -> DataFrame:
    group = cause_status_group("status")
    return statuses.select(
        "status_id",
        F.trim("status").alias("status"),
        group.alias("status_group"),
        finish_classification(group).alias("finish_classification"),
    )


def status_keyword_attributes(statuses: DataFrame) -> DataFrame:
    group = keyword_status_group("status")
    return statuses.select(
        "status_id",
        F.trim("status").alias("status_name"),
        group.alias("status_group"),
        F.when(group.isin("Finished", "Finished (lapped)"), 1).otherwise(0).alias("is_classified"),
        F.when(group == "Mechanical / Technical", failed_system("status")).alias("failed_system"),
    )


def dim_status_groups_keyword(statuses: DataFrame) -> DataFrame:
    attrs = status_keyword_attributes(statuses)
    keyed = assign_keys(attrs, ["status_id"], "status_key")
    return keyed.select(F.col("status_key").cast("int"), *attrs.columns)


def dim_session_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Grand Prix"), (2, "Sprint")], "session_type int, session_name string")

"""Driver ratings against a solved equation, and the unknown member of the dimensions."""

import numpy as np
from pyspark.sql import functions as F

from oracle import data_dir
from paddock.operators.storage import StoredTable
from paddock.plans import tables
from paddock.plans.ratings import rate_by_places
from paddock.session import new_work_dir


def test_ratings_solve_the_vote_equation(spark):
    # Two eras that only driver 3 links; race 4 has a tie, driver 9 raced alone.
    places = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 3, 1), (2, 4, 2), (2, 5, 3), (3, 5, 1), (3, 4, 4),
              (4, 1, 1), (4, 2, 1), (4, 3, 2), (5, 9, 1)]
    got = {r.driver_id: r for r in rate_by_places(
        spark.createDataFrame(places, "race_id long, driver_id long, place int"), new_work_dir(spark, "t")).collect()}
    ids = sorted({d for _, d, _ in places})
    votes = np.zeros((len(ids), len(ids)))
    for race, driver, place in places:
        for other_race, other, other_place in places:
            if race == other_race and other_place < place:
                votes[ids.index(other), ids.index(driver)] += 1
    cast = votes.sum(axis=0)
    passed = np.where(cast > 0, votes / np.maximum(cast, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))
    assert sorted(got) == ids
    for i, driver in enumerate(ids):
        assert abs(got[driver].rating / want[i] - 1) < 1e-3
        assert got[driver].beaten == votes[i].sum()
    assert got[3].races == 3


def test_no_places_give_no_ratings(spark):
    empty = spark.createDataFrame([], "race_id long, driver_id long, place int")
    assert rate_by_places(empty, new_work_dir(spark, "t")).count() == 0


def test_unknown_member_is_added_once_to_every_dimension(spark):
    root = new_work_dir(spark, "members")
    first = sorted(tables.unknown_members(spark, data_dir("odd"), root).collect(), key=str)
    again = sorted(tables.unknown_members(spark, data_dir("odd"), root).collect(), key=str)
    assert first == again
    for member in ("race", "circuit", "driver", "constructor", "status"):
        stored = StoredTable(spark, f"{root}/dim_{member}").read()
        assert stored.where(F.col(f"{member}_key") == -1).count() == 1
        assert stored.select(f"{member}_key").distinct().count() == stored.count()


def test_result_facts_are_stored_with_surrogate_keys(spark):
    root = new_work_dir(spark, "results")
    rows = tables.fact_result(spark, data_dir("odd"), root).count()
    stored = StoredTable(spark, f"{root}/fact_result").read()
    drivers = StoredTable(spark, f"{root}/dim_driver").read().select("driver_key", F.col("driver_id").alias("member"))
    joined = stored.join(drivers, "driver_key")
    assert joined.count() == rows
    assert joined.where("member <> driver_id").isEmpty()

    root = new_work_dir(spark, "basic-results")
    tables.fact_result_basic(spark, data_dir("odd"), root)
    basic = StoredTable(spark, f"{root}/fact_race_result").read()
    assert basic.where("race_key is null or driver_key < 1 or status_key < 1").isEmpty()

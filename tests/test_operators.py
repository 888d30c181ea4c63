import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.operators.analytics import best_per_group, drill_across
from paddock.operators.incremental import append_new, lookup_as_of, scd1_merge, scd2_merge, upsert_changed
from paddock.operators.keys import assign_keys
from paddock.operators.olap import rollup_hierarchy
from paddock.operators.quality import check_unique
from paddock.operators.storage import StoredTable

D1 = dt.datetime(2024, 1, 10)
D2 = dt.datetime(2024, 2, 1)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def drivers(spark, data):
    return spark.createDataFrame(data, "driver_id bigint, first_name string, code string")


def test_scd2_scenario(spark):
    v1 = scd2_merge(None, drivers(spark, [(1, "Ann", "AAA"), (2, "Bo", None)]), "driver_id",
                    ["first_name"], ["code"], D1, surrogate="driver_key")
    assert rows(v1.select("driver_id", "effective_date", "expiration_date", "is_current"), "driver_id") == [
        (1, dt.date(1900, 1, 1), dt.date(9999, 12, 31), "Current"),
        (2, dt.date(1900, 1, 1), dt.date(9999, 12, 31), "Current")]
    # Type 1 and Type 2 change at once for driver 1; a change from null for driver 2; driver 3 is new.
    v2 = scd2_merge(v1, drivers(spark, [(1, "Anna", "BBB"), (2, "Bo", "CCC"), (3, "Cy", "DDD")]), "driver_id",
                    ["first_name"], ["code"], D2, surrogate="driver_key")
    got = rows(v2.select("driver_id", "effective_date", "expiration_date", "is_current", "first_name", "code"),
               "driver_id", "effective_date")
    assert got == [
        (1, dt.date(1900, 1, 1), dt.date(2024, 1, 31), "Expired", "Anna", "AAA"),
        (1, dt.date(2024, 2, 1), dt.date(9999, 12, 31), "Current", "Anna", "BBB"),
        (2, dt.date(1900, 1, 1), dt.date(2024, 1, 31), "Expired", "Bo", None),
        (2, dt.date(2024, 2, 1), dt.date(9999, 12, 31), "Current", "Bo", "CCC"),
        (3, dt.date(1900, 1, 1), dt.date(9999, 12, 31), "Current", "Cy", "DDD")]
    keys = [r[0] for r in v2.select("driver_key").collect()]
    assert sorted(keys) == [1, 2, 3, 4, 5]
    # A source missing driver 3 leaves it current; reverting driver 1 adds a third version.
    v3 = scd2_merge(v2, drivers(spark, [(1, "Anna", "AAA"), (2, "Bo", "CCC")]), "driver_id",
                    ["first_name"], ["code"], dt.datetime(2024, 3, 1), surrogate="driver_key")
    assert v3.where("driver_id = 1").count() == 3
    assert v3.where("driver_id = 3 AND is_current = 'Current'").count() == 1
    assert v3.where("is_current = 'Current'").groupBy("driver_id").count().where("count > 1").count() == 0


def test_scd2_two_changes_same_day_and_rejects_repeats(spark):
    v1 = scd2_merge(None, drivers(spark, [(1, "Ann", "AAA")]), "driver_id", ["first_name"], ["code"], D1)
    v2 = scd2_merge(v1, drivers(spark, [(1, "Ann", "BBB")]), "driver_id", ["first_name"], ["code"], D2)
    v3 = scd2_merge(v2, drivers(spark, [(1, "Ann", "CCC")]), "driver_id", ["first_name"], ["code"], D2)
    got = rows(v3.select("effective_date", "expiration_date", "code"), "effective_date", "expiration_date")
    # The second change of the day leaves an empty version (it ends before it starts).
    assert (dt.date(2024, 2, 1), dt.date(2024, 1, 31), "BBB") in got
    assert (dt.date(2024, 2, 1), dt.date(9999, 12, 31), "CCC") in got
    with pytest.raises(ValueError):
        scd2_merge(v1, drivers(spark, [(1, "A", "X"), (1, "B", "Y")]), "driver_id", ["first_name"], ["code"], D2)


def test_scd1_merge(spark):
    src1 = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id bigint, name string, country string")
    t1 = scd1_merge(None, src1, "id", ["name", "country"], D1, surrogate="k")
    src2 = spark.createDataFrame([(2, "b", "x"), (3, "c", None), (1, "a", "y")], "id bigint, name string, country string")
    t2 = scd1_merge(t1, src2, "id", ["name", "country"], D2, surrogate="k")
    got = rows(t2.select("id", "k", "country", "row_inserted_at", "row_updated_at"), "id")
    assert got == [(1, 1, "y", D1, D2), (2, 2, "x", D1, D1), (3, 3, None, D2, D2)]
    src3 = spark.createDataFrame([(3, "c", None)], "id bigint, name string, country string")
    t3 = scd1_merge(t2, src3, "id", ["name", "country"], dt.datetime(2024, 3, 1), surrogate="k")
    assert rows(t3.select("id", "row_updated_at"), "id") == [(1, D2), (2, D1), (3, D2)]


def test_assign_keys_dense_and_independent_of_partitioning(spark):
    ids = [(i * 7 % 101,) for i in range(101)]
    df = spark.createDataFrame(ids, "id bigint")
    a = {r.id: r.k for r in assign_keys(df.repartition(1), ["id"], "k").collect()}
    b = {r.id: r.k for r in assign_keys(df.repartition(7), ["id"], "k", partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 102))
    assert a[0] == 1 and a[100] == 101
    c = assign_keys(df.where("id > 50"), ["id"], "k", start_after=10)
    assert sorted(r.k for r in c.collect()) == list(range(11, 61))


def test_append_new_rerun_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="append-")
    table = StoredTable(spark, f"{root}/t")
    batch = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 1, None)], "s int, id bigint, v int")
    assert append_new(table.read(), batch, ["s", "id"], table.append) == 3
    assert append_new(table.read(), batch, ["s", "id"], table.append) == 0
    changed = batch.withColumn("v", F.col("v") + 1)
    assert append_new(table.read(), changed, ["s", "id"], table.append) == 0
    assert table.read().count() == 3


def test_upsert_changed_keeps_unchanged_stamps(spark):
    first = spark.createDataFrame([(1, 10), (2, None)], "race_id bigint, v int")
    t1, d1 = upsert_changed(None, first, ["race_id"], ["v"], {"audit": F.lit(1)})
    second = spark.createDataFrame([(1, 11), (2, None), (3, 5)], "race_id bigint, v int")
    t2, d2 = upsert_changed(t1, second, ["race_id"], ["v"], {"audit": F.lit(2)})
    assert rows(t2, "race_id") == [(1, 11, 2), (2, None, 1), (3, 5, 2)]
    assert d2.count() == 2


def test_lookup_as_of_boundaries(spark):
    versions = spark.createDataFrame([
        (1, dt.date(1900, 1, 1), dt.date(2024, 1, 31), "old"),
        (1, dt.date(2024, 2, 1), dt.date(9999, 12, 31), "new")],
        "driver_id bigint, effective_date date, expiration_date date, code string")
    facts = spark.createDataFrame([(10, 1, dt.date(2024, 1, 31)), (11, 1, dt.date(2024, 2, 1)), (12, 2, dt.date(2024, 2, 1)),
                                   (13, 1, None)], "result_id bigint, driver_id bigint, race_date date")
    got = rows(lookup_as_of(facts, versions, "driver_id", "race_date", ["code"]).select("result_id", "code"),
               "result_id")
    assert got == [(10, "old"), (11, "new"), (12, None), (13, None)]


def test_drill_across_null_member_once(spark):
    a = spark.createDataFrame([("1990s", 1), (None, 2)], "decade string, x bigint")
    b = spark.createDataFrame([(None, 3), ("2000s", 4)], "decade string, y bigint")
    got = rows(drill_across([a, b], ["decade"]), F.asc_nulls_first("decade"))
    assert got == [(None, 2, 3), ("1990s", 1, None), ("2000s", None, 4)]


def test_best_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("s", "a", 5), ("s", "b", 5), ("s", "c", 7), ("t", "d", None), ("t", "e", 1)],
                               "g string, team string, v int")
    assert sorted(r.team for r in best_per_group(df, ["g"], "v").collect()) == ["a", "b", "e"]
    assert sorted(r.team for r in best_per_group(df, ["g"], "v", nulls_first=True).collect()) == ["a", "b", "d"]


def test_rollup_children_sum_to_parent(spark):
    df = spark.createDataFrame([("UK", "A", 1), ("UK", "A", 2), ("UK", "B", 3), ("US", None, 4)],
                               "country string, city string, c int")
    out = rollup_hierarchy(df, ["country", "city", "c"], [F.count(F.lit(1)).alias("n")], ["country", "city", "leaf"])
    by_level = {lvl: sum(r.n for r in out.where(F.col("level") == lvl).collect())
                for lvl in ("total", "country", "city", "leaf")}
    assert by_level == {"total": 4, "country": 4, "city": 4, "leaf": 4}
    assert out.where("level = 'city' AND city IS NULL").count() == 1


def test_check_unique_flags_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 1)], "a bigint, b bigint")
    got = rows(check_unique(df, "t", ["a", "b"]).select("key_value", "rows"), "key_value")
    assert got == [("1,1", 2), ("2,null", 1)]


def test_versions_never_overlap(spark):
    versions = None
    sources = [[(1, "A", "X"), (2, "B", "Y")], [(1, "A", "Z"), (2, "B", "Y")], [(1, "A", "X"), (2, "C", None)]]
    days = [D1, D2, dt.datetime(2024, 3, 5)]
    for data, day in zip(sources, days):
        versions = scd2_merge(versions, drivers(spark, data), "driver_id", ["first_name"], ["code"], day,
                              surrogate="driver_key")
    a = versions.alias("a")
    b = versions.alias("b")
    overlaps = a.join(b, (F.col("a.driver_id") == F.col("b.driver_id")) & (F.col("a.driver_key") < F.col("b.driver_key"))
                      & (F.col("a.effective_date") <= F.col("b.expiration_date"))
                      & (F.col("b.effective_date") <= F.col("a.expiration_date")))
    assert overlaps.count() == 0
    assert versions.where("is_current = 'Current'").groupBy("driver_id").count().where("count <> 1").count() == 0

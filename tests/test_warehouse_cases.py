import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from paddock.operators.incremental import reload_members
from paddock.plans import facts, loads, tables
from paddock.sources import SOURCE_SCHEMAS, Sources


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def small_sources(spark):
    """A made-up season: two races, two teams sharing one name, namesake drivers, repeated stops."""
    circuits = frame(spark, "circuits", [(1, "a", "Ring A", "Town", "Italy", None, None, None, None),
                                         (2, "b", "Ring B", "Town", "Spain", None, None, None, None)])
    constructors = frame(spark, "constructors", [(10, "t1", "Same", "Italian", None), (11, "t2", "Same", "British", None)])
    statuses = frame(spark, "finish_statuses", [(1, "Finished"), (2, "+1 Lap"), (3, "Engine")])
    drivers = frame(spark, "drivers", [
        (1, "unidentified", None, None, "\\N", "Driver", None, "\\N", None),
        (2, "ann", None, "ANN", "Ann", "Lee", dt.date(1990, 1, 1), "Italian", None),
        (3, "ann2", None, None, "Ann", "Lee", dt.date(1991, 1, 1), "British", None)])
    races = frame(spark, "races", [
        (100, 1, 2000, 1, 1, "GP A", dt.date(2000, 3, 5), None, None, dt.date(2000, 3, 3), None, None, None, None,
         None, None, None, None, None),
        (101, 1, 2000, 2, 2, "GP B", dt.date(2000, 4, 9), None, None, None, None, None, None, None, None, None,
         None, None, None)])
    results = frame(spark, "results", [
        # Two rows claim position 1 in race 100; the lower result id is the winner.
        (1, 100, 2, 10, None, 1, 1, "1", 1, Decimal("10"), 50, None, 5000000, None, 1, None, None, 1),
        (2, 100, 3, 11, None, 2, 1, "1", 2, Decimal("8"), 50, None, 5000100, None, 2, None, None, 1),
        (3, 100, 1, 10, None, 0, None, "R", 3, Decimal("0"), 10, None, None, None, None, None, None, 3)])
    stops = [(100, 2, s, s, "14:00:00", "x", 20000 + s) for s in range(1, 20)]  # team 10: 19 stops
    stops += [(100, 3, s, s, "14:00:00", "x", 21000) for s in range(1, 21)]  # team 11: 20 stops
    stops += [(100, 3, 21, 40, "14:00:00", "x", 60000), (100, 3, 22, 41, "14:00:00", "x", 60001)]
    stops += [(100, 3, 22, 41, "14:00:00", "x", 60001)]  # exact repeat
    empty = {n: frame(spark, n, []) for n in ("sprint_results", "qualifying", "lap_times", "driver_standings",
                                              "constructor_standings")}
    return Sources(circuits=circuits, constructors=constructors, finish_statuses=statuses, drivers=drivers,
                   races=races, results=results, pit_stops=frame(spark, "pit_stops", stops), **empty)


def test_pit_stop_outliers_and_repeats(spark):
    src = small_sources(spark)
    pits = facts.fact_pit_stop(src)
    assert pits.count() == 19 + 20 + 2
    flags = {r.duration_ms: r.is_outlier for r in pits.where(F.col("stop") >= 21).collect()}
    assert flags == {60000: 0, 60001: 1}
    teams = {r.driver_id: r.constructor_id for r in pits.select("driver_id", "constructor_id").distinct().collect()}
    assert teams == {2: 10, 3: 11}


def test_namesakes_merge_by_name_but_not_by_id(spark):
    src = small_sources(spark)
    by_name = facts.fact_result_basic(src).join(
        src.drivers.select("driver_id", F.concat_ws(" ", "forename", "surname").alias("n")), "driver_id")
    assert by_name.where("n = 'Ann Lee'").select("driver_id").distinct().count() == 2


def test_incremental_load_audit_and_rerun(spark):
    src = small_sources(spark)
    root = tempfile.mkdtemp(prefix="warehouse-")
    first = loads.load_incremental(spark, src, root, dt.datetime(2024, 1, 1)).first()
    assert first.batch_status == "Succeeded"
    # 3 results + 41 distinct stops + 2 races (snapshot inserts).
    assert first.rows_inserted == 3 + 41 + 2
    again = loads.load_incremental(spark, src, root, dt.datetime(2024, 1, 2)).first()
    assert (again.audit_key, again.rows_inserted) == (2, 0)
    counts = {r.table_name: r.rows for r in loads.Warehouse(spark, root).counts().collect()}
    assert counts["fact_race_result"] == 3 and counts["fact_pit_stop"] == 41 and counts["dim_driver"] == 4
    keys = loads.Warehouse(spark, root).table("fact_race_result").select("driver_key").collect()
    assert sorted(r.driver_key for r in keys) == [1, 2, 3]


def test_failed_load_is_audited_and_raised(spark):
    src = small_sources(spark)
    root = tempfile.mkdtemp(prefix="warehouse-")

    def stop(table):
        if table == "fact_qualifying":
            raise RuntimeError("disk full")

    try:
        loads.load_incremental(spark, src, root, dt.datetime(2024, 1, 1), after_step=stop)
    except RuntimeError as exc:
        assert str(exc) == "disk full"
    else:
        raise AssertionError("the error was swallowed")
    audit = loads.Warehouse(spark, root).audit().first()
    assert (audit.batch_status, audit.error_message, audit.rows_inserted) == ("Failed", "disk full", None)


def test_split_loads_equal_one_load(spark):
    src = small_sources(spark)
    one = tempfile.mkdtemp(prefix="warehouse-")
    loads.load_incremental(spark, src, one, dt.datetime(2024, 1, 1))
    split = tempfile.mkdtemp(prefix="warehouse-")
    # Each batch must be self-consistent: a stop borrows its team from the driver's result, and
    # appended rows are never revisited, so the results arrive with the first batch of stops.
    first = src.replace(pit_stops=src.pit_stops.where("stop <= 5"))
    loads.load_incremental(spark, first, split, dt.datetime(2024, 1, 1))
    loads.load_incremental(spark, src, split, dt.datetime(2024, 1, 1))
    for name in ("fact_race_result", "fact_pit_stop", "fact_race_weekend"):
        a = loads.Warehouse(spark, one).table(name).drop("audit_key")
        b = loads.Warehouse(spark, split).table(name).drop("audit_key")
        assert sorted(a.collect()) == sorted(b.collect()), name


def test_load_with_a_repeated_key_changes_nothing(spark):
    src = small_sources(spark)
    root = tempfile.mkdtemp(prefix="warehouse-")
    loads.load_incremental(spark, src, root, dt.datetime(2024, 1, 1))
    before = loads.Warehouse(spark, root).counts().collect()
    with pytest.raises(ValueError, match="results.result_id"):
        loads.load_incremental(spark, src.replace(results=src.results.union(src.results)), root, dt.datetime(2024, 1, 2))
    assert loads.Warehouse(spark, root).counts().collect() == before
    statuses = [r.batch_status for r in loads.Warehouse(spark, root).audit().collect()]
    assert statuses == ["Succeeded", "Failed"]


def test_reload_keeps_keys_and_members(spark):
    old = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k int, id int, name string")
    src = spark.createDataFrame([(5, "e"), (20, "B"), (3, "c")], "id int, name string")
    got = reload_members(old, src, "id", "k", [F.desc("id")])
    assert sorted(map(tuple, got.collect())) == [(1, 10, "a"), (2, 20, "B"), (3, 5, "e"), (4, 3, "c")]


def test_race_keys_survive_a_reload(spark):
    root = tempfile.mkdtemp(prefix="dim-race-")
    first = tables.dim_race(spark, data_dir("sf0.001"), root).collect()
    assert sorted(tables.dim_race(spark, data_dir("sf0.001"), root).collect(), key=str) == sorted(first, key=str)


def test_laps_sent_again_are_passed_over_until_their_load_is_backed_out(spark, monkeypatch):
    t0 = dt.datetime(2000, 3, 5, 14)
    laps = [(race, driver, lap, 1, "1:20.000", 80000, t0) for race in (100, 101) for driver in (2, 3) for lap in (1, 2, 3)]
    first = small_sources(spark).replace(lap_times=frame(spark, "lap_times", laps[:9] + laps[:1]))
    whole = first.replace(lap_times=frame(spark, "lap_times", laps[::-1]))
    root, compared = tempfile.mkdtemp(prefix="laps-"), []
    batch = loads.fact_batch

    def watched(name, src, dimensions):
        if name == "fact_lap_time":
            compared.append({r.race_id for r in src.lap_times.collect()})
        return batch(name, src, dimensions)

    def load(src, day):
        loads.load_incremental(spark, src, root, dt.datetime(2024, 1, day))
        return loads.Warehouse(spark, root).table("fact_lap_time").count()

    monkeypatch.setattr(loads, "fact_batch", watched)
    assert [load(first, 1), load(first, 2), load(whole, 3), load(whole, 4)] == [9, 9, 12, 12]
    # Race 100 came with one lap twice at first, so it is compared once more when it comes without.
    assert compared == [{100, 101}, {100, 101}]
    loads.back_out_load(spark, root, 1)
    assert load(whole, 5) == 12
    teams = loads.Warehouse(spark, root).table("fact_lap_time").select("race_id", "driver_id", "constructor_id").distinct()
    assert {tuple(r) for r in teams.collect()} == {(100, 2, 10), (100, 3, 11), (101, 2, None), (101, 3, None)}

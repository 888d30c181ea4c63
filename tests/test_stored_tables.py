"""Writes that stop midway, earlier states, buckets, and the loads that build on them."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paddock.operators.incremental import append_new
from paddock.operators.storage import StoredTable
from paddock.plans import loads
from test_warehouse_cases import frame, small_sources


def numbers(spark, first, last):
    return spark.range(first, last).withColumn("race_id", F.col("id") % 40)


def failing(df):
    """Rows of which the last one can't be computed, so that a write of them stops midway."""
    return df.repartition(3).withColumn("race_id", F.when(F.col("id") == df.count() - 1, F.raise_error(F.lit("stopped")).cast("long"))
                                        .otherwise(F.col("race_id")))


@pytest.mark.parametrize("bucket_by", [None, "race_id"])
def test_stopped_writes_can_be_repeated(spark, bucket_by):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="table-"), bucket_by=bucket_by)
    for write in (table.append, table.commit):
        with pytest.raises(Exception, match="stopped"):
            write(failing(numbers(spark, 0, 100)))
        assert table.read() is None
    assert append_new(table.read(), numbers(spark, 0, 100), ["id"], table.append) == 100
    with pytest.raises(Exception, match="stopped"):
        table.commit(failing(numbers(spark, 0, 100)))
    with open(os.path.join(table.root, "log", "2"), "w") as file:
        file.write('{"schema": ')  # as if the writer had stopped within its entry
    assert table.versions() == [1]
    assert append_new(table.read(), numbers(spark, 50, 150), ["id"], table.append) == 50
    assert sorted(r.id for r in table.read().collect()) == list(range(150))
    assert table.commit(numbers(spark, 0, 5)).count() == 5
    assert table.read(table.versions()[0]).count() == 100


def test_buckets_limit_reads_and_can_be_replaced(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="table-"), bucket_by="race_id")
    table.append(numbers(spark, 0, 400))
    one = numbers(spark, 7, 8)
    buckets = table.buckets_of(one)
    part = table.read(buckets=buckets)
    assert len(buckets) == 1 and 0 < part.count() < 400 and part.where("id = 7").count() == 1
    assert all(f"bucket={buckets[0]}/" in name for name in part.inputFiles())
    table.replace_buckets(part.where("id <> 7"), buckets)
    assert table.read().count() == 399
    table.replace_buckets(part.limit(0), buckets)
    assert table.read().count() == 400 - part.count()
    assert table.append(numbers(spark, 0, 0)) == 0


def test_batches_of_a_stream_are_added_once_and_compacted(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="table-"), bucket_by="race_id", buckets=4)
    for batch_id in (0, 1, 1, 2, 0, 3):  # two of them are replayed
        table.append_batch(numbers(spark, 40 * batch_id, 40 * batch_id + 40), batch_id)
        table.compact(2)
        held = [table._bucket(folder) for folder in table._folders()]
        assert max(map(held.count, held)) <= 2
    table.append_batch(numbers(spark, 120, 160), 3)  # compaction keeps the id of the last batch
    assert sorted(r.id for r in table.read().collect()) == list(range(160))


def test_load_stopped_within_a_table_is_repaired_by_rerunning(spark, monkeypatch):
    src, root, write = small_sources(spark), tempfile.mkdtemp(prefix="warehouse-"), StoredTable._write
    for name in ("dim_driver", "fact_race_result"):
        def stop(table, df, name=name):
            folders = write(table, df)
            if table.root.endswith(name):
                raise RuntimeError("stopped")
            return folders

        monkeypatch.setattr(StoredTable, "_write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.load_incremental(spark, src, root, dt.datetime(2024, 1, 1))
    monkeypatch.setattr(StoredTable, "_write", write)
    assert loads.load_incremental(spark, src, root, dt.datetime(2024, 1, 1)).first().rows_inserted == 3 + 41 + 2
    counts = {r.table_name: r.rows for r in loads.Warehouse(spark, root).counts().collect()}
    assert (counts["dim_driver"], counts["fact_race_result"], counts["fact_race_weekend"]) == (4, 3, 2)


def test_extracts_late_members_and_removal(spark):
    src, root = small_sources(spark), tempfile.mkdtemp(prefix="warehouse-")
    none = {name: frame(spark, name, []) for name in loads.HEADERS}
    wh = loads.Warehouse(spark, root)

    def state(name):
        rows = wh.table(name)
        return sorted(map(str, rows.drop("audit_key").collect()))

    first = src.replace(drivers=src.drivers.where("driver_id <> 3"), pit_stops=src.pit_stops.limit(0))
    loads.load_incremental(spark, first, root, dt.datetime(2024, 1, 1))
    stops = src.replace(**none, results=src.results.limit(0))
    assert loads.load_incremental(spark, stops, root, dt.datetime(2024, 1, 2)).first().rows_inserted == 41 + 1
    late = src.replace(**none | {"drivers": src.drivers.where("driver_id = 3")}, results=src.results.limit(0), pit_stops=src.pit_stops.limit(0))
    assert loads.load_incremental(spark, late, root, dt.datetime(2024, 1, 3)).first().rows_inserted == 0
    repaired = {(r.fact_table, r.role): (r.repaired, r.unknown) for r in loads.repair_unknown_members(spark, root).collect()}
    assert repaired["fact_race_result", "driver"] == (1, 0) and repaired["fact_pit_stop", "driver"] == (22, 0)
    versions = wh.stored("fact_pit_stop").versions()
    assert all(r.repaired == 0 for r in loads.repair_unknown_members(spark, root).collect())
    assert wh.stored("fact_pit_stop").versions() == versions

    whole = tempfile.mkdtemp(prefix="warehouse-")
    loads.load_incremental(spark, src, whole, dt.datetime(2024, 1, 1))
    names = ("fact_race_weekend", "fact_pit_stop", "fact_race_result")
    # The late driver's key is the last one given, so keys are left out of the comparison.
    plain = {n: sorted(map(str, loads.Warehouse(spark, whole).table(n).drop("audit_key", "driver_key").collect())) for n in names}
    assert {n: sorted(map(str, wh.table(n).drop("audit_key", "driver_key").collect())) for n in names} == plain

    before = {n: state(n) for n in names}
    assert loads.back_out_load(spark, root, 2) == 41
    assert wh.table("fact_pit_stop").count() == 0 and wh.table("fact_race_weekend").where("pit_stop_count > 0").isEmpty()
    loads.load_incremental(spark, stops, root, dt.datetime(2024, 1, 4))
    loads.repair_unknown_members(spark, root)
    assert {n: state(n) for n in names} == before


def test_stored_keys_are_not_broadcast_when_rows_are_appended(spark):
    new = append_new(numbers(spark, 0, 50), numbers(spark, 25, 75), ["id"], lambda rows: rows)
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in new.collect()) == list(range(50, 75))


def test_laps_of_new_races_are_not_compared_with_stored_ones(spark, monkeypatch):
    t0 = dt.datetime(2000, 3, 5, 14)
    laps = {race: [(race, driver, lap, 1, "1:20.000", 80000, t0) for driver in (2, 3) for lap in (1, 2)] for race in (100, 101)}
    root, compared, append = tempfile.mkdtemp(prefix="laps-"), [], loads.append_new

    def watched(stored, rows, grain, write):
        if "lap_ms" in grain:
            compared.append(stored is not None)
        return append(stored, rows, grain, write)

    monkeypatch.setattr(loads, "append_new", watched)
    for day, sent in enumerate([laps[100], laps[101] * 2, laps[100][:3] + laps[101]], 1):
        loads.load_incremental(spark, small_sources(spark).replace(lap_times=frame(spark, "lap_times", sent)), root, dt.datetime(2024, 1, day))
    assert compared == [False, False, True]
    stored = loads.Warehouse(spark, root).table("fact_lap_time")
    assert sorted((r.race_id, r.driver_id, r.lap) for r in stored.collect()) == [row[:3] for race in (100, 101) for row in laps[race]]


def test_facts_are_built_only_if_a_delivery_holds_new_keys(spark, monkeypatch):
    ten, eight = Decimal("10"), Decimal("8")
    src = small_sources(spark).replace(
        qualifying=frame(spark, "qualifying", [(1, 100, 2, 10, None, 1, "1:20.000", None, None), (2, None, 3, 11, None, 2, None, None, None)]),
        driver_standings=frame(spark, "driver_standings", [(1, 100, 2, ten, 1, "1", 1)]),
        constructor_standings=frame(spark, "constructor_standings", [(1, 100, 10, ten, 1, "1", 1)]))
    sprint = frame(spark, "sprint_results", [(1, 100, 2, 10, None, 1, 1, "1", 1, eight, 20, None, None, None, None, 1)])
    # One stop is stored already, but for blanks around its time; the other has no time.
    stops = frame(spark, "pit_stops", [(100, 3, 22, 41, time, "x", 60001) for time in (" 14:00:00 ", None)])
    root, built, batch = tempfile.mkdtemp(prefix="keys-"), [], loads.fact_batch
    names = [name for name in loads.FACT_SOURCES if name != "fact_lap_time"]
    monkeypatch.setattr(loads, "fact_batch", lambda name, *given: built.append(name) or batch(name, *given))

    def load(day, sent):
        """The facts that were built, and the rows stored after the load."""
        built.clear()
        loads.load_incremental(spark, sent, root, dt.datetime(2024, 1, day))
        return [name for name in built if name in names], sum(loads.Warehouse(spark, root).table(name).count() for name in names)

    assert load(1, src) == (names, 3 + 2 + 41 + 1 + 1)
    assert load(2, src) == ([], 48)
    assert load(3, src.replace(sprint_results=sprint)) == (["fact_race_result"], 49)
    assert load(4, src.replace(pit_stops=stops)) == (["fact_pit_stop"], 50)


def test_enriched_laps_are_stored_by_race_where_they_lie(spark):
    t0 = dt.datetime(2000, 3, 5, 14)
    laps = [(race, driver, lap, 1, "1:20.000", 80000, t0) for lap in (2, 1) for driver in (3, 2) for race in (101, 100, 999)]
    src = small_sources(spark).replace(lap_times=frame(spark, "lap_times", laps + laps[:4]))
    stored = loads.load_enriched_star(spark, src, tempfile.mkdtemp(prefix="star-"))["fact_lap_time"]
    assert all("/bucket=" in name for name in stored.inputFiles())
    rows = stored.select("race_id", "driver_id", "lap", "race_year", F.input_file_name().alias("file")).collect()
    assert len(rows) == len(laps) and {(r.race_id, r.race_year) for r in rows} == {(100, 2000), (101, 2000), (999, 0)}
    assert len({(r.race_id, r.file) for r in rows}) == 3
    assert [(r.driver_id, r.lap) for r in rows if r.race_id == 100] == [(2, 1), (2, 2), (3, 1), (3, 2)]

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from paddock.operators.storage import list_children
from paddock.sources import SOURCE_SCHEMAS
from paddock.streaming.lap_feed import append_lap_feed


def _feed(spark, rows, folder, files):
    df = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, position int, time string, "
                                     "milliseconds bigint, received_at timestamp")
    ordered = df.orderBy("received_at").collect()
    size = -(-len(ordered) // files)
    for i in range(files):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.05)
    return df


def test_lap_feed_drops_resends_keeps_corrections(spark):
    t0 = dt.datetime(2024, 3, 1, 14, 0, 0)
    rows = []
    for lap in range(1, 31):
        r = (1, 7, lap, 3, "1:30.000", 90000 + lap, t0 + dt.timedelta(seconds=90 * lap))
        rows.append(r)
        if lap % 5 == 0:
            rows.append(r)  # exact resend
    rows.append((1, 7, 4, 3, "1:31.000", 91000, t0 + dt.timedelta(days=3)))  # late correction
    rows.append((1, 1, 4, None, None, 95000, t0 + dt.timedelta(seconds=400)))  # placeholder driver, null text
    rows.append((1, 1, 4, None, None, 95000, t0 + dt.timedelta(seconds=401)))
    expected = sorted(set(rows))
    results = []
    for files, per_batch in [(6, 1), (3, None)]:
        root = tempfile.mkdtemp(prefix="feed-")
        _feed(spark, rows, f"{root}/feed", files)
        out = append_lap_feed(spark, f"{root}/feed", f"{root}/laps", f"{root}/ckpt", per_batch)
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1] == expected


def test_lap_feed_keeps_rows_that_arrive_days_late(spark):
    t0 = dt.datetime(2024, 3, 10, 14, 0, 0)
    rows = [(2, 9, 1, 1, "1:20.000", 80000, t0), (2, 9, 2, 1, "1:21.000", 81000, t0 - dt.timedelta(days=9))]
    root = tempfile.mkdtemp(prefix="feed-")
    for row in (rows[0], rows[1], rows[1]):
        _feed(spark, [row], f"{root}/feed", 1)
        out = append_lap_feed(spark, f"{root}/feed", f"{root}/laps", f"{root}/ckpt", 1)
    assert sorted(r.lap for r in out.collect()) == [1, 2]


def test_lap_feed_keeps_few_folders_and_drops_resends_beside_parts_of_single_days(spark):
    rows = [(2, 9, day, 1, "1:20.000", 80000, dt.datetime(2024, 3, day, 14)) for day in range(1, 29)]
    root = tempfile.mkdtemp(prefix="feed-")
    old = spark.createDataFrame(rows[:3], SOURCE_SCHEMAS["lap_times"]).withColumn("received_on", F.to_date("received_at"))
    old.write.partitionBy("received_on").parquet(f"{root}/laps")
    _feed(spark, rows, f"{root}/feed", 2)
    out = append_lap_feed(spark, f"{root}/feed", f"{root}/laps", f"{root}/ckpt", 1)
    assert sorted(r.lap for r in out.collect()) == [*range(1, 29)]
    assert len([name for name in list_children(spark, f"{root}/laps") if "=" in name]) == 3  # March is the first of them


def test_lap_feed_restart_does_not_repeat(spark):
    t0 = dt.datetime(2024, 3, 1, 14, 0, 0)
    rows = [(2, 9, lap, 1, "1:20.000", 80000, t0 + dt.timedelta(seconds=80 * lap)) for lap in range(1, 21)]
    root = tempfile.mkdtemp(prefix="feed-")
    _feed(spark, rows[:10], f"{root}/feed", 2)
    append_lap_feed(spark, f"{root}/feed", f"{root}/laps", f"{root}/ckpt", 1)
    _feed(spark, rows[10:] + rows[9:10], f"{root}/feed", 2)
    out = append_lap_feed(spark, f"{root}/feed", f"{root}/laps", f"{root}/ckpt", 1)
    assert out.count() == 20
    assert out.agg(F.count_distinct("lap")).first()[0] == 20

"""Lap-timing feed: append every lap row once to the lap table as it streams in.

Exact resends are identical rows, including the time they were received. Each micro-batch drops
them within itself and against the laps already landed that were received in the same time, however
late they come. Late corrections carry a later ``received_at`` and differ from the original row, so they
are kept. A batch that is replayed after a stop finds its own rows landed and adds only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.incremental import missing_rows
from paddock.operators.storage import by_partition, path_exists
from paddock.sources import SOURCE_SCHEMAS

LAP_COLUMNS = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "received_at"]


def landed_laps(spark: SparkSession, target: str) -> DataFrame:
    """The lap table, partitioned by the month each row was received, which its first day stands for.

    Parts of single days, as earlier feeds wrote them, are read as well.
    """
    schema = SOURCE_SCHEMAS["lap_times"] + ", received_on date"
    return spark.read.schema(schema).parquet(target)


def append_lap_feed(spark: SparkSession, feed_folder: str, target: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Process everything available in the feed, then return the appended lap table."""

    def append(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc("received_at", "month")
        rows = batch.select(*LAP_COLUMNS).distinct().withColumn("received_on", month).persist()
        at = F.unix_micros("received_at")
        spans = rows.groupBy("received_on").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low IS NOT NULL").collect()
        if spans and path_exists(spark, target):
            low, high = (F.timestamp_micros(F.lit(t)) for t in (min(s.low for s in spans), max(s.high for s in spans)))
            landed = landed_laps(spark, target).where(F.trunc("received_on", "month").isin([s.received_on for s in spans]))
            rows_new = missing_rows(rows, landed.where(F.col("received_at").between(low, high)), LAP_COLUMNS)
        else:
            rows_new = rows
        rows_new = by_partition(rows_new, ["received_on"]).sortWithinPartitions("received_on", "received_at")
        rows_new.write.mode("append").partitionBy("received_on").parquet(target)
        rows.unpersist()

    reader = spark.readStream.schema(SOURCE_SCHEMAS["lap_times"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(feed_folder).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return landed_laps(spark, target).select(*LAP_COLUMNS)

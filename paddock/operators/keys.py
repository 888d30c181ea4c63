"""Dense, repeatable surrogate keys without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root


def assign_keys(df: DataFrame, order: list[str | Column], key: str,
                start_after: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n (plus ``start_after``) in ``order``, densely and repeatably.

    Rows are range-partitioned on the order columns and sorted within each partition, then
    materialised once with a reliable checkpoint so the sampled range bounds and row
    positions can no longer change. Per-partition row counts (one row per partition, a size
    bounded by the partition count) give each partition its offset, which is broadcast back.
    ``order`` must identify rows uniquely for the numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    keyed = ranked.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    keyed = keyed.withColumn(key, (base + F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
    return keyed.drop("_part", "_pos", "_offset", "_first")

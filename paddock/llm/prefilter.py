"""Keeping texts out of a shuffle when few of them have a partner in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def mark_candidates(documents: DataFrame, keys: DataFrame, column: str = "_candidate") -> DataFrame:
    """``documents`` with a flag that is true for every row whose ``doc_id`` is in ``keys``.

    The ids are hashed into a bitmap of at most 4 MB, which is small enough to broadcast whatever the
    number of keys. Some rows without a partner are flagged too; more of them the more keys there are.
    """
    bucket = F.bitmap_bucket_number(F.pmod(F.xxhash64("doc_id"), F.lit(BITS)))
    place = F.bitmap_bit_position(F.pmod(F.xxhash64("doc_id"), F.lit(BITS)))
    bits = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    joined = documents.withColumn("_bucket", bucket).withColumn("_place", place).join(F.broadcast(bits), "_bucket", "left")
    byte = F.conv(F.hex(F.substr("_bits", F.shiftright("_place", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), F.col("_place") % 8)).cast("long") % 2 == 1
    return joined.withColumn(column, F.coalesce(bit, F.lit(False))).drop("_bucket", "_place", "_bits")

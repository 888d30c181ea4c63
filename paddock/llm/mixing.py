"""Mixing document sources to target weights with a low-discrepancy schedule.

The documents of a source are shuffled and laid end to end; the line of words is cut into equal
blocks. Golden-ratio points, mapped through the cumulative target weights, say which source each
slot of the mix takes from, and the slots of a source walk through its blocks in order. So every
stretch of the mix holds the sources in nearly their target proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import new_work_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words in the mix for each word of the corpus
MOST_PASSES = 2
BLOCK_WORDS = 100
STRETCHES = 4096  # of each source and of the schedule, so that no running sum has one large group
GOLDEN = 0.6180339887498949


def running_start(rows: DataFrame, key: str, stretch: Column, order: list[Column], size: str, name: str) -> DataFrame:
    """Sum of ``size`` over the rows of ``key`` before each one, in order of ``stretch`` and ``order``.

    Stretches are summed first and each is then worked out alone, so a key may hold most rows.
    """
    rows = rows.withColumn("_stretch", stretch)
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "_stretch").agg(F.sum(size).alias("_sum"))
    sums = sums.withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(key, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    rows = rows.join(sums, [key, "_stretch"])
    return rows.withColumn(name, F.col("_base") + F.col("_inside")).drop("_stretch", "_base", "_inside")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, source_no`` for ``sizes (source, source_size)``.

    Sources in code point order, null last, weigh 3, 1, 2 and so on. A target stops at twice the
    source's size; what is over is shared by weight among the others. The sources that stop are
    those with the least size for their weight, so one running sum in that order finds the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(order) - 1).alias("source_no")
    rows = sizes.select("source", "source_size", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS) + 1))
    rows = rows.withColumn("most", MOST_PASSES * F.col("source_size"))
    every = Window.partitionBy(F.lit(0))
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", left / weight)
    stays = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    rows = rows.withColumn("level", F.max(stays).over(every))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"), "source_no")


def schedule(targets: DataFrame) -> DataFrame:
    """``slot, source_no, block, pass``: which block each slot of the mix takes.

    A source's blocks are taken in order and then again, but never more than twice.
    """
    spark = targets.sparkSession
    sources = targets.filter("target > 0").orderBy("source_no").collect()  # a row per source
    total, low, bands = sum(row.target for row in sources), 0.0, []
    for row in sources:
        bands.append(F.struct(F.lit(low).alias("low"), F.lit(row.source_no).alias("source_no"),
                              F.lit(row.source_size).alias("source_size")))
        low += row.target / total
    slots = spark.range(round(total / BLOCK_WORDS)).withColumnRenamed("id", "slot")
    band = F.element_at(F.filter(F.array(*bands), lambda b: b["low"] <= F.col("slot") * F.lit(GOLDEN) % 1), -1)
    slots = slots.select("slot", band.alias("b")) if bands else slots.withColumn(
        "b", F.lit(None).cast("struct<low:double,source_no:int,source_size:bigint>"))
    slots = slots.select("slot", "b.source_no", "b.source_size", F.lit(1).alias("one"))
    slots = running_start(slots, "source_no", F.floor(F.col("slot") * STRETCHES / F.lit(total / BLOCK_WORDS + 1)),
                          [F.col("slot")], "one", "rank")
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return slots.select("slot", "source_no", (F.col("rank") % blocks).alias("block"),
                        F.floor(F.col("rank") / blocks).alias("pass")).filter(F.col("pass") < MOST_PASSES)


def mix_sources(documents: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents``: its pieces, and a row per document.

    Pieces are ``slot, pass, doc_id, size, begin, length``: words of a document, from 0, that a slot takes.
    The second table has ``doc_id, size, source_size, target, taken``. A null text has no words;
    rows that share an id are separate documents. The order depends on a hash of id and size, so
    reruns agree.
    """
    spark = documents.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = table(documents.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", size).alias("place")), "sizes")
    targets = table(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    rows = rows.join(targets, rows.source.eqNullSafe(targets.source)).drop("source")
    stretch = F.shiftrightunsigned("place", 52)
    rows = table(running_start(rows, "source_no", stretch, [F.col("place"), F.col("doc_id")], "size", "at"), "laid")
    end = F.col("at") + F.col("size")
    blocks = rows.filter("size > 0").select("doc_id", "source_no", "at", "size", F.explode(F.sequence(
        F.floor(F.col("at") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
    pieces = blocks.join(schedule(targets), ["source_no", "block"])
    begin = F.greatest("at", F.col("block") * BLOCK_WORDS)
    pieces = pieces.select("slot", "pass", "doc_id", "size", "source_no", "at", (begin - F.col("at")).alias("begin"),
                           (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("length"))
    pieces = table(pieces, "pieces")
    taken = pieces.groupBy("source_no", "at").agg(F.sum("length").alias("taken"))
    whole = rows.filter("size > 0").join(taken, ["source_no", "at"], "left").unionByName(
        rows.filter("size = 0"), allowMissingColumns=True)
    return pieces, whole.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_documents(documents: DataFrame, work: str) -> DataFrame:
    """``documents`` as the mix holds them: one row for each pass that takes any of a document.

    Rows come in the order of the schedule, each at the first slot that takes from it.
    Where a pass takes only some blocks of a document, its row has the words of these blocks. Rows
    that share an id and a number of words get the most that the pass takes of one of them.
    """
    pieces, _ = mix_sources(documents, work)
    takes = pieces.groupBy("doc_id", "size", "source_no", "at", "pass").agg(
        F.min("begin").alias("begin"), F.sum("length").alias("length"), F.min("slot").alias("slot"))
    takes = takes.groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), "pass").agg(
        F.max_by(F.struct("begin", "length"), "length").alias("_part"), F.min("slot").alias("_slot")).drop("pass")
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    joined = documents.withColumn("_words", size).join(
        takes, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))
    joined = joined.repartitionByRange("_slot").sortWithinPartitions("_slot")
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), 1)
    some = F.array_join(F.slice(words, F.col("_part.begin").cast("int") + 1, F.col("_part.length").cast("int")), " ")
    whole = F.col("_words") == F.col("_part.length")
    return joined.withColumn("text", F.when(whole, F.col("text")).otherwise(some)).select(documents.columns)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source and target of every document, and the words that the mix takes from it."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "mix"))[1]

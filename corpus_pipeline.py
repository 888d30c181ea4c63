"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written as Parquet
and read again as the ``docs`` of the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.mixing import mix_documents
from paddock.llm.near_dedup import drop_near_duplicates
from paddock.llm.packing import default_tokenizer, pack_documents
from paddock.llm.quality_rules import quality_column, quality_model
from paddock.llm.substring_dedup import remove_repeats
from paddock.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.withColumn("_quality", quality_column("text", model)).filter("_quality.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return drop_near_duplicates(docs, new_work_dir(spark, "near"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    left = remove_repeats(docs, new_work_dir(spark, "repeats"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions that the source weights ask for; some occur twice, some in part."""
    mixed = mix_documents(docs, new_work_dir(spark, "mix"))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 4096 tokens, as pieces of documents with their ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

"""Every stage on rows that are null, empty, repeated or share an id, with extra columns of clashing names."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.llm import mixing, near_dedup, packing, quality_rules, substring_dedup
from paddock.session import new_work_dir

WORDS = [f"w{i}" for i in range(130)]  # made-up text
LONG = " ".join(WORDS)
ROWS = [
    (1, LONG, "a"), (1, LONG, "a"), (2, LONG, "a"), (3, None, "a"), (4, "", None), (5, " \n\t", "b"), (None, LONG, "b"),
    (6, "one two three", None), (6, " ".join(reversed(WORDS)), "b"), (None, None, None), (7, "x " * 30_000, "a"),
    (8, "\x00 ퟿ é é " + LONG, "c"),
]
EXTRA = ["size", "pass", "group", "items", "symbols", "digest", "kept", "n_removed", "first", "component_id", "place", "begin"]


def keep_good(docs, work):
    model = quality_rules.quality_model(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))
    return docs.withColumn("_quality", quality_rules.quality_column("text", model)).filter("_quality.kept").select(docs.columns)


STAGES = {
    "quality": (keep_good, {1: 2, 2: 1, None: 1, 6: 1, 8: 1}),  # short texts and repeated words fail
    "near": (near_dedup.drop_near_duplicates, {1: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 1, None: 1}),
    "repeats": (substring_dedup.remove_repeats, {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 1, 8: 1, None: 2}),
    "mix": (mixing.mix_documents, None),
    "pack": (lambda docs, work: packing.pack_documents(docs, os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"), None),
}


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.withColumns({name: F.lit(name) for name in EXTRA})


@pytest.mark.parametrize("name", STAGES)
def test_odd_rows(spark, name):
    stage, want = STAGES[name]
    docs = table(spark, ROWS)
    out = stage(docs, new_work_dir(spark, "t"))
    assert len(set(out.columns)) == len(out.columns)
    rows = out.collect()
    if want:
        counts = {}
        for r in rows:
            counts[r.doc_id] = counts.get(r.doc_id, 0) + 1
        assert counts == want
    if name == "pack":
        ends = sum(r.start + r.length == r.doc_tokens for r in rows)
        assert ends == len(ROWS)
    else:
        assert all(r["pass"] == "pass" and r["size"] == "size" for r in rows)


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, name):
    assert STAGES[name][0](table(spark, []), new_work_dir(spark, "t")).count() == 0

"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is its k smallest values. Inverted
lists of the retained values bring documents together, the sketch of their union estimates the
similarity, and full shingle sets confirm each link.

Frequent values are kept out of the lists without losing pairs: similar documents share so many
retained values that one of them is always among the rarest few of each sketch.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.graph import components
from paddock.llm.prefilter import mark_candidates
from paddock.llm.words import BASE, mix, slices, words_of
from paddock.operators.keys import assign_keys
from paddock.session import new_work_dir

SHINGLE = 5
SKETCH = 24
MISS = 1e-6  # chance that a linked pair shares fewer retained values than asked for
BLOCK_ITEMS = 2_000_000  # shingles or sketch values that one task compares

Test = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def least_shared(percent: int) -> list[int]:
    """For a sketch of n values, how many of them a document of that similarity shares at least."""
    p, least = percent / 100, [1]
    for n in range(1, SKETCH + 1):
        total, m = 0.0, 0
        while (total := total + math.comb(n, m) * p**m * (1 - p) ** (n - m)) < MISS:
            m += 1
        least.append(max(m, 1))
    return least


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; under five words the whole text is one."""
    for part in slices(texts):
        words = words_of(texts[part], lower=True)
        shingles, start = words.windows(SHINGLE)
        cut = np.searchsorted(start, words.first)
        for i, n in enumerate(words.counts):
            if n >= SHINGLE or n == 0:
                yield np.unique(shingles[cut[i] : cut[i + 1]])
            else:
                whole = np.full(1, n, np.uint64)
                for h in words.hashes[words.first[i] : words.first[i + 1]]:
                    whole = mix(whole * BASE + h)
                yield whole


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(len(s), int(s.sum().view(np.int64)) if len(s) else 0, int(mix(s).sum().view(np.int64)) if len(s) else 0,
                 s[:SKETCH].view(np.int64)) for s in shingle_sets([t or "" for t in frame["text"]])]
        yield pd.DataFrame(rows, columns=["n_shingles", "sum_a", "sum_b", "items"]).assign(doc_id=frame["doc_id"].values)


def _links(ids: np.ndarray, sets: list[np.ndarray], source: np.ndarray, tied: np.ndarray, similar: Test) -> tuple[list, np.ndarray]:
    """Links that join the similar sets of one block, and the part that each set ends up in.

    A source is compared with all sets in one pass; sets that are ``tied`` start in one part. Once
    all sets that had no pass of their own, sources or not, lie in one part, no further link can
    join anything.
    """
    size = np.array([len(s) for s in sets])
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(size)])
    part, links, mark = np.where(tied, tied.argmax(), np.arange(len(sets))), [], np.zeros(item.max() + 1, np.int64)
    unasked, largest = np.ones(len(sets), bool), -1
    while len(left := np.flatnonzero(source & unasked)):
        i = left[np.argmax(part[left] != largest)]
        if (part[unasked] == part[i]).all():
            break
        unasked[i] = False
        own = item[first[i] : first[i + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[item], first[:-1])
        mark[own] = 0
        near = np.flatnonzero(similar(i, shared, size))
        parts, at = np.unique(part[near], return_index=True)
        links += [(ids[i], ids[near[k]]) for p, k in zip(parts, at) if p != part[i]]
        part[np.isin(part, parts)] = part[i]
        largest = np.bincount(part).argmax()
    return links, part


def linked(rows: DataFrame, percent: int, sketches: bool, work: str) -> DataFrame:
    """Links ``a, b`` that join the similar documents of each group in ``rows (group, doc_id, items)``.

    A group beyond ``BLOCK_ITEMS`` is dealt over blocks that all hold its first document. What
    isn't tied to that document is then compared with every block, so no link is lost and no task
    holds a whole large group.
    """
    least = np.array(least_shared(percent))

    def compare(ids: np.ndarray, items: np.ndarray, source: np.ndarray, tied: np.ndarray, split: bool) -> list[tuple]:
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in items]

        def exact(i: int, shared: np.ndarray, size: np.ndarray) -> np.ndarray:
            return 100 * shared >= percent * (size[i] + size - shared)

        def estimated(i: int, shared: np.ndarray, size: np.ndarray) -> np.ndarray:
            near = shared >= least[np.minimum(size[i], size)]
            at = np.flatnonzero(near)
            both = np.full((len(at), 2 * SKETCH), np.iinfo(np.uint64).max)
            for row, j in enumerate(at):
                both[row, : size[i]], both[row, SKETCH : SKETCH + size[j]] = sets[i], sets[j]
            both.sort(axis=1)
            twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != np.iinfo(np.uint64).max)
            rank = 1 + np.cumsum(~twice, axis=1)
            near[at] = (twice & (rank <= SKETCH)).sum(axis=1) >= least[np.minimum(size[i], size[at])]
            near[i] = True
            return near

        links, part = _links(ids, sets, source, tied, estimated if sketches else exact)
        # In one of several blocks: name what isn't tied to the group's first document.
        return links + [(a, None) for a in ids[(part != part[0]) & source] if split]

    def compare_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each run of rows with one key is a block; the last of a batch may go on in the next."""
        rest = None
        for frame in itertools.chain(frames, [None]):
            if frame is not None:
                rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if rest is None:
                return
            keys = rest[["group", "block", "split"]].to_numpy()
            cuts = np.concatenate([[0], 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))])
            cuts = np.append(cuts, len(keys)) if frame is None else cuts
            ids, items, source, tied = (rest[c].to_numpy() for c in ("doc_id", "items", "source", "tied"))
            found = [(*link, keys[i, 0]) for i, j in zip(cuts, cuts[1:]) if j > i + 1 or keys[i, 2] >= 0
                     for link in compare(ids[i:j], items[i:j], source[i:j], tied[i:j], keys[i, 2] >= 0)]
            yield pd.DataFrame(found, columns=["a", "b", "group"]).astype("Int64")
            rest = rest.iloc[cuts[-1] :].reset_index(drop=True)

    def compared(blocks: DataFrame) -> DataFrame:
        key = ["group", "block", "split"]
        ordered = blocks.repartition(*key).sortWithinPartitions(*key, "doc_id", F.desc("source"))
        return ordered.mapInPandas(compare_groups, "a long, b long, group long")

    spark = rows.sparkSession
    rows.write.parquet(f"{work}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/rows")
    large = rows.groupBy("group").agg(F.sum(F.size("items")).alias("n"), F.min("doc_id").alias("pivot"))
    large = large.filter(F.col("n") > BLOCK_ITEMS).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ITEMS).cast("int"))
    large.write.parquet(f"{work}/large")
    large = spark.read.schema(large.schema).parquet(f"{work}/large")
    dealt = rows.join(large, "group", "left").withColumn("split", F.when(F.col("blocks") > 0, 0).otherwise(-1))
    block = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = dealt.withColumn("block", F.explode(F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))))
    found = compared(dealt.select("group", "block", "split", "doc_id", "items", F.lit(True).alias("source"),
                                  F.lit(False).alias("tied")))
    found.write.parquet(f"{work}/found")
    found = spark.read.schema(found.schema).parquet(f"{work}/found")
    links = found.dropna(subset=["b"]).select("a", "b")
    if large.isEmpty():
        return links
    loose = found.filter("b is null").select("group", F.col("a").alias("doc_id")).distinct()
    away = rows.join(loose, ["group", "doc_id"]).join(large.select("group", "blocks"), "group")
    chunks = away.groupBy("group").agg(F.ceil(F.sum(F.size("items")) / BLOCK_ITEMS).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), "chunks").cast("int")
    asked = away.join(chunks, "group").select("group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                              chunk.alias("split"), "doc_id", "items", F.lit(True).alias("source"),
                                              F.lit(False).alias("tied"))
    loose = loose.withColumn("loose", F.lit(True))
    against = rows.join(large, "group").join(chunks, "group").join(loose, ["group", "doc_id"], "left").select(
        "group", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("split"), "doc_id",
        "items", F.lit(False).alias("source"), F.col("loose").isNull().alias("tied"))
    late = compared(asked.union(against))
    return links.union(late.dropna(subset=["b"]).select("a", "b"))


def near_duplicates(documents: DataFrame, work: str, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Documents are linked if their shingle sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id reachable over links. A text that is null or has no words is
    linked with nothing. Documents with equal sets are compared once. Rows that share an id count
    as one document.
    """
    spark = documents.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    sketches = table(documents.select("doc_id", "text").mapInPandas(
        _sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, items array<long>"), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = table(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("first_id")), "classes")
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    postings = firsts.select("doc_id", F.explode("items").alias("value"))
    counts = table(postings.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"), "counts")
    common = postings.join(counts, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common"))
    size, least = F.size("items"), F.array(*map(F.lit, least_shared(percent)))
    listed = size - F.element_at(least, size + 1) + 1 - (size - F.size("common"))  # of the rarest, those in a list
    lists = firsts.join(common, "doc_id").filter(listed > 0).select(
        F.explode(F.slice("common", F.lit(1), listed)).alias("c"), "doc_id", "items")
    candidates = linked(lists.select(F.col("c.value").alias("group"), "doc_id", "items"), percent, True, f"{work}/lists")
    clusters = table(components(candidates, f"{work}/clusters"), "cluster")

    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["group", "doc_id"]].assign(
                items=[s.view(np.int64) for s in shingle_sets([t or "" for t in frame["text"]])])

    clusters = clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
    members = mark_candidates(documents.select("doc_id", "text"), clusters).filter("_candidate").drop("_candidate")
    members = members.join(clusters, "doc_id")
    sets = members.mapInPandas(full_sets, "group long, doc_id long, items array<long>").filter(F.size("items") > 0)
    links = linked(sets, percent, False, f"{work}/sets")
    roots = components(links, f"{work}/components").withColumnRenamed("node", "first_id")
    classes = table(classes.join(roots, "first_id", "left").select(
        *same, F.coalesce("root", "first_id").alias("component")), "roots")
    return sketches.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, work: str, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, or one of several rows with it.

    Where rows share an id, or have none, each is judged by its own text.
    """
    if not documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        rows = documents.select(F.struct(*[F.col(c) for c in documents.columns]).alias("row"))
        rows = assign_keys(rows, [F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text")], "doc_id")
        return drop_near_duplicates(rows.select("doc_id", "row.text", "row"), work, percent).select("row.*")
    dropped = near_duplicates(documents, work, percent).filter("doc_id <> component_id").select("doc_id")
    dropped.write.parquet(f"{work}/dropped")
    dropped = documents.sparkSession.read.schema(dropped.schema).parquet(f"{work}/dropped")
    marked = mark_candidates(documents, dropped)
    left = marked.filter("_candidate").join(dropped, "doc_id", "left_anti").select(documents.columns)
    return left.union(marked.filter("not _candidate").select(documents.columns))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document at a similarity of 0.85, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "near"), 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

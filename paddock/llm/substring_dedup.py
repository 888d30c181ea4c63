"""Removal of long passages that an earlier document already holds, found by recompression.

Each text is parsed in rounds. A round names runs of one word, then pairs of neighbouring symbols
whose names drew a left and a right coin. Names and coins depend on content alone, so equal
passages get equal symbols on every executor, but for a few at their edges. For each window of
words the parse keeps the highest symbol that nothing outside the window has shaped: two equal
windows always keep the same one. Only windows whose symbol occurs in several documents can
repeat, and only those are compared, by fingerprints of 96 bits over their words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.prefilter import mark_candidates
from paddock.llm.words import BASE, Words, mix, slices, words_of
from paddock.session import new_work_dir

WINDOW = 50
ROUNDS = 6
SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)  # of the last 32 bits of a fingerprint
WORD = re.compile(r"[^\x20\x09-\x0D]+")

ONE = np.uint64(1)
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # name, shaped from, shaped to, words


def _name_runs(level: Level) -> Level:
    """One symbol for each run of equal symbols; the neighbours show where a run ends."""
    name, low, high, size = level
    start = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]) | (name == 0))
    times = np.diff(np.append(start, len(name)))
    after = np.minimum(start + times, len(name) - 1)
    named = np.where(times > 1, mix(name[start] + times.astype(np.uint64) * BASE) | ONE, name[start])
    return (named, np.minimum(np.minimum.reduceat(low, start), low[np.maximum(start - 1, 0)]),
            np.maximum(np.maximum.reduceat(high, start), high[after]), np.add.reduceat(size, start))


def _name_pairs(level: Level, number: int) -> Level:
    """Join each left symbol with a right one after it; a symbol left over depends on its neighbour."""
    name, low, high, size = level
    coin = (name >> np.uint64(8 + number)) & ONE == 1
    real = name != 0
    left = np.append(coin[:-1] & ~coin[1:] & real[:-1] & real[1:], False)
    right = np.concatenate([[False], left[:-1]])
    name, low, high, size = name.copy(), low.copy(), high.copy(), size.copy()
    for at, other in ((np.flatnonzero((coin | left) & real), 1), (np.flatnonzero(~coin & ~right & real), -1)):
        low[at], high[at] = np.minimum(level[1][at], level[1][at + other]), np.maximum(level[2][at], level[2][at + other])
    at = np.flatnonzero(left)
    name[at] = mix(name[at] * BASE + name[at + 1] + np.uint64(number)) | ONE
    size[at] += size[at + 1]
    keep = ~right
    return name[keep], low[keep], high[keep], size[keep]


def _paint(level: Level, window: int, best: np.ndarray) -> None:
    """Give each window still without a symbol the longest one of this level that fits inside."""
    name, low, high, size = level
    free = np.concatenate([[0], np.cumsum(best == 0)])
    begin = np.maximum(high - window, 0)
    use = np.flatnonzero((name != 0) & (high - low <= window))
    use = use[free[low[use] + 1] > free[begin[use]]]
    value = (np.minimum(size[use], 255).astype(np.uint64) << np.uint64(56)) | (name[use] >> np.uint64(8))
    begin, end = begin[use], low[use] + 1
    scale = np.frexp(end - begin)[1] - 1  # the range is covered by two of this power of two
    tables = [np.zeros(len(best), np.uint64) for _ in range(window.bit_length())]
    for k, table in enumerate(tables):
        at = scale == k
        np.maximum.at(table, begin[at], value[at])
        np.maximum.at(table, end[at] - (1 << k), value[at])
    for k in range(len(tables) - 1, 0, -1):
        half = 1 << (k - 1)
        np.maximum(tables[k - 1], tables[k], out=tables[k - 1])
        np.maximum(tables[k - 1][half:], tables[k][:-half], out=tables[k - 1][half:])
    np.copyto(best, tables[0], where=best == 0)


def window_symbols(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each window inside one text, and the word at which the window starts."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = np.arange(len(text) - window + 1) if len(text) >= window else np.empty(0, np.int64)
    starts = starts[text[starts] == text[starts + window - 1]]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    place = np.arange(len(text)) + text + 1  # a nameless symbol stands before and after each text
    n = len(text) + len(words.counts) + 1
    name = np.zeros(n, np.uint64)
    name[place] = words.hashes | ONE
    levels = [(name, np.arange(n), np.arange(1, n + 1), np.ones(n, np.int64))]
    levels.append(_name_pairs(_name_runs(levels[0]), 0))
    for number in range(1, ROUNDS):
        levels.append(_name_pairs(levels[-1], number))
    best = np.ones(n, np.uint64)
    best[place[starts]] = 0
    while levels:
        _paint(levels.pop(), window, best)
    return best[place[starts]], starts


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text its number of words, a digest of them, and ranges of windows by symbol."""
    for frame in frames:
        texts = frame["text"].tolist()
        for part in slices(texts):
            words = words_of(texts[part])
            symbol, start = window_symbols(words)
            new = np.flatnonzero(np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (np.diff(start) > 1)])[: len(start)])
            count = np.diff(np.append(new, len(start)))
            cut = np.searchsorted(start[new], words.first)
            first = start[new] - np.repeat(words.first[:-1], np.diff(cut))
            piece = lambda values: [values[a:b] for a, b in zip(cut, cut[1:])]
            yield frame.iloc[part][["doc_id", "text_key"]].assign(
                n_words=words.counts,
                digest=[hashlib.sha256(b" ".join(t.encode().split())).digest()[:16] for t in texts[part]],
                symbols=piece(symbol[new].view(np.int64)), starts=piece(first), counts=piece(count))


def _fingerprint(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each window in the given ranges of each text."""
    for frame in frames:
        texts = frame["text"].tolist()
        for part in slices(texts):
            words = words_of(texts[part])
            prints, start = words.windows(WINDOW)
            seconds = words.windows(WINDOW, SECOND_BASE)[0]
            wanted = np.zeros(len(words.hashes) + 1, bool)
            for first, last, ranges in zip(words.first, words.first[1:], frame["ranges"].iloc[part]):
                for r in ranges:
                    wanted[min(first + r["start"], last) : min(first + r["start"] + r["count"], last)] = True
            keep = wanted[start]
            row = np.searchsorted(words.first, start[keep], side="right") - 1
            ids = frame.iloc[part][["doc_id", "text_key"]].iloc[row]
            yield ids.assign(print=prints[keep].view(np.int64), second=(seconds[keep] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                             start=start[keep] - words.first[row])


def _remove(text: str, starts: list[int]) -> tuple[str, int]:
    """``text`` without the words of the windows at ``starts``, and how many words that takes."""
    spans = [m.span() for m in WORD.finditer(text)]
    gone = np.zeros(len(spans) + 1, np.int64)
    np.add.at(gone, np.array(starts), 1)
    np.add.at(gone, np.array(starts) + WINDOW, -1)
    gone = np.cumsum(gone)[:-1] > 0
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at : spans[begin][0]])
        at = spans[end][0] if end < len(spans) else len(text)
    return "".join(kept) + text[at:], int(gone.sum())


def find_repeats(documents: DataFrame, work: str) -> DataFrame:
    """Windows of 50 words that also start in a document with a smaller ``doc_id``.

    Returns ``doc_id, text_key, window_starts``; ``text_key`` tells rows apart that share an id.
    Tables that several steps need are written below ``work``. A group of exact copies is compared
    through its first document, so its size doesn't matter.
    """
    spark = documents.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).dropna()
    parsed = table(texts.mapInPandas(_parse, "doc_id long, text_key long, n_words long, digest binary, "
                                     "symbols array<long>, starts array<int>, counts array<int>"), "parsed")
    parsed = parsed.filter(F.col("n_words") >= WINDOW)
    firsts = parsed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    firsts = table(firsts, "firsts")
    ranges = parsed.join(firsts, "doc_id", "left_semi").select(
        "doc_id", F.explode(F.arrays_zip("symbols", "starts", "counts")).alias("r")).select(
        "doc_id", F.col("r.symbols").alias("symbol"), F.col("r.starts").alias("start"), F.col("r.counts").alias("count"))
    several = lambda df, *key: df.groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last")
    shared = table(several(ranges, "symbol").drop("first"), "symbols")
    wanted = table(ranges.join(shared, "symbol").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count")).alias("ranges")), "ranges")
    asked = mark_candidates(texts, wanted).filter("_candidate").drop("_candidate").join(wanted, "doc_id")
    windows = table(asked.mapInPandas(
        _fingerprint, "doc_id long, text_key long, print long, second int, start int"), "windows")
    repeated = table(several(windows, "print", "second"), "repeated")
    found = windows.join(repeated, ["print", "second"]).filter("first < doc_id").select("doc_id", "text_key", "start")
    found = found.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("window_starts"))
    copies = parsed.join(firsts, "doc_id", "left_anti").select("doc_id", "text_key", F.sequence(
        F.lit(0), F.col("n_words").cast("int") - WINDOW).alias("window_starts")).distinct()
    return table(found.union(copies), "found")


def remove_repeats(documents: DataFrame, work: str) -> DataFrame:
    """``documents`` without the words that repeat a window of an earlier document.

    The layout of what stays is kept, and a column ``n_removed`` is added or replaced. Texts that are null,
    short or without an id stay as they are; rows that share an id never shorten each other.
    """
    repeats = find_repeats(documents, work).withColumnRenamed("doc_id", "_id").withColumnRenamed("text_key", "_key")

    @F.pandas_udf("text string, n_removed long")
    def shorten(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if s is None else _remove(t, s) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    marked = mark_candidates(documents, repeats.select(F.col("_id").alias("doc_id")))
    joined = marked.filter("_candidate").join(
        repeats, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    joined = joined.withColumn("_short", shorten("text", "window_starts"))
    joined = joined.withColumns({"text": F.col("_short.text"), "n_removed": F.col("_short.n_removed")})
    whole = marked.filter("not _candidate").withColumn("n_removed", F.lit(0).cast("long"))
    columns = [*(c for c in documents.columns if c != "n_removed"), "n_removed"]
    return joined.select(columns).union(whole.select(columns))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words before and taken from each document, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = remove_repeats(documents, new_work_dir(spark, "repeats"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    left = left.select("doc_id", "n_removed", words.alias("kept"))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "))) + 1)
    return left.select("doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"))

"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Where a token of either ends at the same byte, there is a
shared cut. An interval is divided at a shared cut near its middle, found by bisection, and both parts
are divided in turn; an interval without a cut inside is a group.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import slices
from paddock.session import new_work_dir

# How the byte-level vocabulary divides a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def shared_cuts(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the tokens that end together, in order.

    Both arrays hold the ends of the tokens of several texts on end; ``texts`` holds the ends of the
    texts. All open intervals are divided side by side. Where the tokens at the middle of an interval
    don't end together, the next one is tried in the following pass, at last those before the middle.
    """
    at_a, at_b = np.searchsorted(a, texts), np.searchsorted(b, texts)
    found = [(at_a, at_b)]
    a0, b0 = np.append(0, at_a + 1)[:-1], np.append(0, at_b + 1)[:-1]
    a1, b1, tried = at_a, at_b, np.zeros(len(texts), np.int64)
    while len(a0):
        open_ = (a1 - a0 > tried) & (b1 > b0)  # the last tokens of an interval end together anyway
        a0, a1, b0, b1, tried = (x[open_] for x in (a0, a1, b0, b1, tried))
        i = (a1 - a0) // 2 + tried
        i = a0 + np.where(i < a1 - a0, i, i - (a1 - a0))
        j = np.searchsorted(b, a[i])
        cut = b[j] == a[i]
        i, j, rest = i[cut], j[cut], ~cut
        found.append((i, j))
        none = np.zeros(len(i), np.int64)
        a0, a1 = np.concatenate([a0[rest], a0[cut], i + 1]), np.concatenate([a1[rest], i, a1[cut]])
        b0, b1 = np.concatenate([b0[rest], b0[cut], j + 1]), np.concatenate([b1[rest], j, b1[cut]])
        tried = np.concatenate([tried[rest] + 1, none, none])
    return tuple(np.sort(np.concatenate(x)) for x in zip(*found))


class TokenPair:
    """Two tokenizers whose tokens are aligned: a byte-level one (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        letters = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if any(model["vocab"][token] != 256 + i for i, token in enumerate(merged)):
            raise ValueError(f"the ids in {byte_level} don't follow the order of its merges")
        ranks = {bytes(map(letters.get, token)): i for token, i in model["vocab"].items() if i < 256 + len(merged)}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.b_lengths = np.array([*map(len, self.b_bytes)])
        if len(names) * len(ranks) >= 1 << 32:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        ids = range(max(len(names), len(ranks)))
        self.written = np.array([f"{i}{mark}" for i in ids for mark in ",|;"], object)

    def align(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """``n_a, n_b, n_groups, groups, links`` of each text."""
        tokens = []
        for text, b in zip(texts, self.b.encode(list(texts), num_threads=1)):
            spelled = b and b"".join(map(self.b_bytes.__getitem__, b)) == f" {text}".encode()
            tokens.append((self.a.encode_to_numpy(f" {text}"), np.array(b)) if spelled else ((), ()))
        a, b = (np.concatenate([np.empty(0), *x]).astype(np.int64) for x in zip(*tokens))
        n_a, n_b = (np.array([*map(len, x)]) for x in zip(*tokens))
        if not len(a):
            yield from [(0, 0, 0, "", b"")] * len(texts)
            return
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        last_a, last_b = shared_cuts(a_ends, b_ends, a_ends[np.cumsum(n_a)[n_a > 0] - 1])
        links = (a[last_a] * len(self.b_bytes) + b[last_b]).astype("<u4")
        # Each token is written with the mark that follows it; a group's A tokens come before its B tokens.
        a_marks, b_marks = 3 * a, 3 * b
        a_marks[last_a] += 1
        b_marks[last_b] += 2
        before_a = np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
        before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + before_a], marks[np.arange(len(b)) + before_b] = a_marks, b_marks
        ends = np.cumsum(n_a)
        groups = np.searchsorted(last_a, ends)
        for n, m, end, g0, g1 in zip(n_a.tolist(), n_b.tolist(), (ends + np.cumsum(n_b)).tolist(), [0, *groups.tolist()], groups.tolist()):
            yield n, m, g1 - g0, "".join(self.written[marks[end - n - m : end]])[:-1], links[g0:g1].tobytes()


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The tokens of both tokenizers for each document, in groups between shared cuts.

    ``byte_level`` is the file of a byte-level vocabulary (A), ``pieces`` that of a sentencepiece
    model with byte fallback (B); both read a space and the text, and strings of special tokens are
    plain text. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` has 32 bits for the last
    tokens of each group: A's id times the size of B's vocabulary, plus B's id.

    A text that is null, empty or not spelled by both token sequences has no tokens. Repeated rows
    are aligned once each; an empty table gives an empty result.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = None
        for batch in batches:
            pair = pair or TokenPair(byte_level, pieces)
            ids, texts = batch.column("doc_id"), batch.column("text")
            lengths = texts.cast(pa.large_string()).fill_null("").to_pylist()
            for part in slices(lengths):
                rows = list(zip(*pair.align(lengths[part])))
                yield pa.RecordBatch.from_arrays(
                    [ids[part], *(pa.array(c, t) for c, t in zip(rows, [pa.int64()] * 3 + [pa.string(), pa.binary()]))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each link occurs in all documents.

    Two linked tokens end together, so one is an ending of the other. The number of different links
    is therefore at most the number of bytes in both vocabularies, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for column in (batch.column("links")[i : i + 500] for i in range(0, len(batch), 500)):
                codes, n = np.unique(np.frombuffer(b"".join(column.to_pylist()), "<u4"), return_counts=True)
                links, at = np.unique(np.concatenate([links, codes]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"link": pa.array(links, pa.int64()), "n": counts})

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame, pieces: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its links.

    ``n_best`` counts the links that no other link of the same B token outnumbers; ``count_sum`` adds
    up how often each link occurs in ``counts``, whose size has the bound that ``link_counts`` states.
    """
    size = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    table = counts.toPandas().sort_values("link")
    best = table["n"].eq(table["n"].groupby(table["link"] % size).transform("max"))
    known = aligned.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(np.uint32), table["n"].to_numpy(np.int64), best.to_numpy(bool)))
    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*kept).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, top = known.value
        for batch in batches:
            rates = []
            for row in batch.column("links"):
                at = np.searchsorted(links, np.frombuffer(row.as_buffer() or b"", "<u4"))
                rates.append((len(at), int(top[at].sum()), int(n[at].sum())))
            columns = zip(*rates) if rates else [[]] * 3
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *(pa.array(c, pa.int64()) for c in columns)],
                                             schema.names)

    return aligned.mapInArrow(rate, schema)


def align_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document, with a digest of the groups."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(tokenizers, "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_tokens(documents, os.path.join(tokenizers, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    path = new_work_dir(spark, "alignment")
    aligned.write.parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)
    return rate_links(aligned, link_counts(aligned), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

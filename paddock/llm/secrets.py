"""Secrets in texts: passwords and keys by their surroundings or form, other random strings by their tokens.

A vocabulary of tokens is learned from ordinary text and code, so words cost few tokens and random
strings many. A long string with few characters a token is taken for a secret, unless it has the form
of a digest or an identifier.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The kinds of secret that a pattern finds. The value of an assignment has 6 characters or more.
PATTERNS = {
    "assign": re.compile(r"(?=[pstaPSTA])(?:password|passwd|secret|token|api_?key)"
                         r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20}[A-Za-z0-9+/_=-]*+")
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")  # a lone word has neither
DIGEST = re.compile(r"(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128})", re.IGNORECASE)
WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})"
IDENTIFIER = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"  # a UUID
    r"|[0-9TZ+/_=-]+"  # numbers, dates and times
    rf"|[+/_=-]*{WORD}(?:[+/_=-]+{WORD})*[+/_=-]*")  # words and short numbers, joined
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SPANS = "array<struct<kind string, start int, end int>>"


@cache
def _vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, vocabulary: str, ratio: float) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in a text, by start, then kind."""
    spans = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text)
             if kind != "assign" or len(m[1]) >= ASSIGNED]
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if (MIXED.search(word) and not DIGEST.fullmatch(word) and not IDENTIFIER.fullmatch(word)
                and not any(start < m.end() and m.start() < end for _, start, end in spans)
                and len(word) <= ratio * len(_vocabulary(vocabulary).encode_ordinary(word))):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda span: span[1])  # kinds stay in the order of the patterns


def secret_spans(text: Column | str, vocabulary: str, ratio: float = 1.7) -> Column:
    """The secrets in a text as an array of ``kind, start, end``; places count code points.

    Kinds are ``assign`` (a value given to a password, secret, token or API key), ``access`` (a cloud
    access key), ``hex`` (24 hexadecimal digits or more) and ``random``: 20 characters or more, at most
    ``ratio`` to a token of ``vocabulary`` (a file of ranks), outside the other spans. Digests in
    capitals, UUIDs, numbers and joined words are not ``random``. A null or empty text has none.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(([dict(zip(("kind", "start", "end"), span)) for span in find_spans(t.as_py() or "", vocabulary, ratio)]
                         for t in texts), pa.list_(kind))

    return find(text)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: how many of each kind, where, and a digest of the patterns' finds."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", secret_spans("text", vocabulary).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(listed(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))

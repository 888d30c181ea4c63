"""Secrets by pattern and by characters per token. All credentials here are made up for the tests."""

import hashlib
import os
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm.secrets import find_spans, scan_documents, secret_spans

KEY = "qX7bT2vK9mZ4pL8wR3nJ6hD1"  # made up


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def plain_spans(text):
    """The rules read literally: every leftmost match, the failing ones dropped afterwards."""
    keyword = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token", "apikey", "api#key"))
    assign = keyword.replace("[##]", "_") + ")[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [("assign", *m.span()) for m in re.finditer("(?:" + assign, text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: s[1])


@settings(max_examples=400, deadline=None)
@given(parts=st.lists(st.sampled_from([
    "password", "PassWd", "secret", "token", "api_key", "APIKEY", "toKen", "ſecret", ":", "=", " ", "\n", '"', "'", "abc", "abcdef", "x.y-z/1",
    "AKIA", "AKIAAKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "😀"]), max_size=14))
def test_patterns(parts, vocabulary):
    text = "".join(parts)
    assert [s for s in find_spans(text, vocabulary, 1.7) if s[0] != "random"] == plain_spans(text)


def test_random_strings(vocabulary):
    def kinds(text):
        return [s[0] for s in find_spans(f"see {text} there", vocabulary, 1.7)]

    assert kinds(KEY) == ["random"]
    assert kinds(f"token={KEY}") == ["assign"]  # reported once
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "2024-01-01T00-00-00-000", "MAX_RETRY_COUNT_2_FOR_ALL", "getUserAccountSettingsForName",
                     hashlib.sha1(b"x").hexdigest().upper(), "Donaudampfschifffahrtsgesellschaft", "-" * 60, "4111111111111111111111",
                     string.ascii_uppercase):
        assert kinds(harmless) == [], harmless


def test_column(spark, vocabulary):
    rows = [(1, f"😀 {KEY}"), (1, f"😀 {KEY}"), (2, None), (3, ""), (None, "a1-" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, found string")
    out = docs.withColumn("spans", secret_spans("found", vocabulary)).collect()
    assert [[tuple(s) for s in r.spans] for r in out[:4]] == [[("random", 2, 2 + len(KEY))]] * 2 + [[], []]
    assert len(out) == 5
    assert docs.limit(0).select(secret_spans("found", vocabulary)).count() == 0


def test_report_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in scan_documents(spark, folder).collect():
        want = plain_spans(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in want) for kind in ("assign", "access", "hex")]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert {*filter(None, listed.split(","))} <= {*r.spans.split(",")}

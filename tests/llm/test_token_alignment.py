"""Aligned tokens against encodings of whole texts and shared ends found by set intersection."""

import collections
import os

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from paddock.llm.token_alignment import align_tokens, link_counts, rate_links, shared_cuts

# Made-up texts.
TEXTS = ["The  quick brown\n\n fox can't   jump ", "Größenordnungsmäßig naïve café, 12 345.67 €", "中文没有空格的句子", " ", "\n", None, "",
         "▁ not spelled", "<|endoftext|> and </s> <0x41> are text", "a\x00b\x1c c  é 👩‍👩‍👧", "x" * 5000 + " y", "The quick brown fox", "The quick brown fox"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def by_brute_force(text, a_model, b_model):
    """Groups of ids between the ends that both encodings share."""
    letters = {c: b for b, c in zip(range(256), _byte_letters())}
    a = a_model.encode(f" {text}", add_special_tokens=False)
    a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
    b = b_model.encode(text)
    b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else
               b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes)]
    shared, groups, start = sorted({*ends[0]} & {*ends[1]}), [], 0
    for end in shared:
        groups.append(([i for i, e in zip(a.ids, ends[0]) if start < e <= end], [i for i, e in zip(b, ends[1]) if start < e <= end]))
        start = end
    return groups


def _byte_letters():
    plain, extra = {*range(33, 127), *range(161, 173), *range(174, 256)}, 256
    for b in range(256):
        yield chr(b) if b in plain else chr(extra)
        extra += b not in plain


def test_groups_and_counts(spark, files):
    a_model = tokenizers.Tokenizer.from_file(files[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    want = [by_brute_force(t, a_model, b_model) if t else [] for t in TEXTS]
    counts = collections.Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)

    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").withColumn("groups", F.lit("clash"))
    aligned = align_tokens(docs, *files)
    rated = {r.doc_id: r for r in rate_links(aligned, link_counts(aligned), files[1]).collect()}
    assert len(rated) == len(TEXTS)
    for i, groups in enumerate(want):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        n = [counts[a[-1], b[-1]] for a, b in groups]
        top = sum(m == best[b[-1]] for m, (_, b) in zip(n, groups))
        r = rated[i]
        assert (r.groups, r.n_a, r.n_b) == (text, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups)), i
        assert (r.n_groups, r.n_links, r.n_best, r.count_sum) == (len(groups), len(groups), top, sum(n)), i


def test_empty_table(spark, files):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert rate_links(aligned, link_counts(aligned), files[1]).count() == 0


def test_cuts_of_random_ends():
    rng = np.random.default_rng(1)
    for _ in range(300):
        texts = np.cumsum(rng.integers(1, 60, rng.integers(1, 5)))
        ends = [np.union1d(rng.integers(1, texts[-1] + 1, rng.integers(0, 40)), texts) for _ in range(2)]
        a, b = shared_cuts(*ends, texts)
        assert ends[0][a].tolist() == ends[1][b].tolist() == sorted({*ends[0]} & {*ends[1]})

"""Quality rules, passage removal, near-duplicates and packing against brute force on made-up texts."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import near_dedup, quality_rules
from paddock.llm.near_dedup import near_duplicates
from paddock.llm.packing import WordTokens, default_tokenizer, difference_partition, pack_corpus, pack_documents, pack_lengths
from paddock.llm.substring_dedup import remove_repeats
from paddock.llm.words import words_of
from paddock.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, edited copies, long runs and odd rows."""
    rng = random.Random(3)
    words = lambda n, v=4000: [f"w{rng.randrange(v)}" for _ in range(n)]
    base, passage = words(300), words(60)
    out = [" ".join(base), " ".join(base), None, "", " \n ", "one two", "One  two", "a " * 200, "b " + "a " * 120 + "c",
           " ".join(passage), " ".join(passage[:49])]
    for k in (1, 4, 30):
        copy = list(base)
        for i in rng.sample(range(300), k):
            copy[i] = "new"
        out.append(" ".join(copy))
    out += [" ".join(words(rng.randrange(10, 90)) + passage + words(20)) for _ in range(6)]
    out += [" ".join(words(150, 2)) for _ in range(6)]  # two words only: much repeats
    return out + ["x" * 100_000 + " end"]


def test_passages_of_earlier_documents_go(spark, texts):
    docs = documents(spark, texts).withColumn("start", F.lit(1)).withColumn("first", F.lit("kept"))
    found = remove_repeats(docs, new_work_dir(spark, "t"))
    assert found.columns == [*docs.columns, "n_removed"]
    got = {r.doc_id: ((r.text or "").split(), r.n_removed) for r in found.collect()}
    first = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        assert got[i] == ([w for j, w in enumerate(words) if j not in gone], len(gone)), i


def components_by_brute_force(texts, percent):
    sets = []
    for text in texts:
        w = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [near_dedup.BLOCK_ITEMS, 600])
def test_near_duplicates(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ITEMS", block)  # the small one deals groups over blocks
    found = near_duplicates(documents(spark, texts), new_work_dir(spark, "t"), 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == components_by_brute_force(texts, 85)


def test_chain_over_two_blocks_is_one_group(spark, monkeypatch):
    """The first document leads to the last only over a link between two blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_ITEMS", 40)
    dealt = {0: [], 1: []}
    for r in spark.range(1, 50).select("id", F.pmod(F.xxhash64("id"), F.lit(2)).alias("block")).collect():
        dealt[r.block].append(r.id)
    chain = [0, dealt[0][0], dealt[1][1], dealt[1][0]]
    rows = [(7, doc_id, list(range(2 * i, 2 * i + 20))) for i, doc_id in enumerate(chain)]  # neighbours share 18 of 22
    links = near_dedup.linked(spark.createDataFrame(rows, "group long, doc_id long, items array<long>"), 80, False,
                              new_work_dir(spark, "t"))
    assert {frozenset(r) for r in links.collect() if r.a != r.b} == {frozenset(pair) for pair in zip(chain, chain[1:])}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert near_duplicates(docs, new_work_dir(spark, "t")).count() == 0
    assert remove_repeats(docs, new_work_dir(spark, "t")).count() == 0
    assert pack_documents(docs, default_tokenizer()).count() == 0


def test_differencing_gives_near_equal_windows():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 100) for _ in range(400)]
    windows = difference_partition(sizes, 20)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400)) and max(sums) - min(sums) <= 3


def test_every_token_is_packed_once():
    for lengths, capacity, windows in (([1, 10, 10, 25, 7, 3, 3, 9, 40], 10, 11), ([6, 6, 6], 10, 3), ([], 10, 0), ([10], 10, 1),
                                       ([600] * 512, 1000, 308)):
        pieces = pack_lengths(lengths, capacity)
        tokens = sorted((d, s + i) for d, s, n, _, _ in pieces for i in range(n))
        assert tokens == [(d, i) for d, n in enumerate(lengths) for i in range(n)]
        places = [(w, o + i) for _, _, n, w, o in pieces for i in range(n)]
        assert len(set(places)) == len(places) and max((o for _, o in places), default=0) < capacity
        assert windows <= len({w for w, _ in places}) <= 1.03 * windows


def test_packed_corpus_holds_the_tokenizers_ids(spark, data_root):
    folder, model = os.path.join(data_root, "sf0.001"), WordTokens(default_tokenizer()).tokenizer
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {i: np.array(model.encode(t, add_special_tokens=False).ids + [2], "<u4") for i, t in texts.items()}
    found, at, fill = pack_corpus(spark, folder).collect(), dict.fromkeys(texts, 0), {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        at[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : at[r.doc_id]].tobytes())
    assert at == {i: len(x) for i, x in ids.items()}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 4096 and sum(fill.values()) > 0.9 * 4096 * len(fill)


def test_cached_words_give_the_tokenizers_ids():
    words = WordTokens(default_tokenizer())
    text = "Straße, don't STOP!! naïve_x e\u0301t\u00e9 a\u00a0b  İstanbul ΟΔΟΣ 12-3 <|endoftext|>x ###\n\r\t'll"
    assert np.frombuffer(words.of(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_statistics_and_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    model = quality_rules.quality_model(docs, labels.filter(~held))
    judged = docs.select("doc_id", quality_rules.quality_column("text", model).alias("q")).join(labels.filter(held), "doc_id")
    judged = judged.filter("quality is not null and not q.base_failed").select("quality", "q.probability").collect()
    assert np.mean([(r.probability >= 0.5) == (r.quality == 1) for r in judged]) > 0.95
    # Made-up rows: a repeated line, a repeated triple and a null text.
    odd = documents(spark, ["a b c\na b c\n\n\nd# |", None])
    rows = odd.select("doc_id", quality_rules.quality_column("text", model).alias("q")).orderBy("doc_id").select("q.*").collect()
    assert tuple(rows[0])[:5] == (8, 9, 2, 1, 6) and tuple(rows[1])[:5] == (0, 0, 0, 0, 0)
    assert not rows[0].kept and not rows[1].kept


def test_quality_score_is_the_same_in_any_batch(texts):
    model = quality_rules._fit([t or "" for t in texts], np.arange(len(texts)) % 2.0)
    values = [t or "" for t in texts]
    together = quality_rules._scores(words_of(values), model)
    alone = [quality_rules._scores(words_of([v]), model)[0] for v in values]
    assert together.tolist() == alone


def test_clean_text_under_a_repeated_id_stays(spark):
    rng = random.Random(5)
    one, other = (" ".join(f"w{rng.randrange(4000)}" for _ in range(100)) for _ in range(2))  # made-up texts
    docs = spark.createDataFrame([(1, one), (2, one), (2, other), (3, "")], "doc_id long, text string")
    left = near_dedup.drop_near_duplicates(docs, new_work_dir(spark, "t"))
    assert sorted(map(tuple, left.collect())) == [(1, one), (2, other), (3, "")]

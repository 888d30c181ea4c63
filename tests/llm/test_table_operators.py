"""Archives, URL rules, rule ensemble, mixing, fingerprints and chat formatting on made-up rows."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm import chat, fingerprints, mixing, quality_ensemble, url_templates, warc
from paddock.session import new_work_dir


def test_archives_round_trip(spark):
    # Made-up pages: equal long payloads, a payload that looks like a record, odd urls and nulls.
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    rows = [(1, "http://a.org/x", long), (2, "http://b.org/", long), (3, None, None), (4, "http://a.org/\r\nX: y", "short"),
            (5, "http://c.org/", "short"), (6, "http://a.org/x", long)]
    path = new_work_dir(spark, "t")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    merged = [r.asDict() for r in warc.merge_index(warc.read_index(spark, path)).collect()]
    for r in merged:
        payload = (dict((p, h) for p, _, h in rows)[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {r["page_id"]: r["refers_to"] for r in merged} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    assert [r["url_key"] for r in merged] == sorted(r["url_key"] for r in merged)


def test_loser_tree_merges_runs():
    rng = random.Random(5)
    row = lambda: (rng.choice("abc"), "t", rng.randrange(9), "", 0, "", None, "f", rng.randrange(99))
    for k in (0, 1, 2, 5, 8, 200):
        runs = [sorted((row() for _ in range(rng.randrange(1, 9))), key=warc._order) for _ in range(k)]
        runs.sort(key=lambda run: warc._order(run[0]))
        assert list(map(warc._order, warc.merge_runs(runs))) == sorted(warc._order(r) for run in runs for r in run)


def test_index_is_merged_over_many_ranges(spark):
    # Made-up captures: one URL holds a third of them, some lack a page, and rows repeat.
    rng = random.Random(6)
    rows = [(rng.choice(["org,a)/", f"org,b)/{i % 70}", f"com,ü)/{i}"]), f"2024-01-0{1 + i % 3}", None if i % 50 == 0 else i // 2, "response",
             5, "d", None, f"archive{i % 7}", i // 7) for i in range(3000)]
    by_archive = sorted(rows, key=lambda r: (r[7], warc._order(r)))
    for given in (by_archive, rows, []):
        merged = [tuple(r) for r in warc.merge_index(spark.createDataFrame(given, warc.INDEX).coalesce(3)).collect()]
        assert merged == sorted(given, key=warc._order)


def test_url_rules_and_templates(spark):
    host, path = url_templates.split_url("url")
    urls = [("HTTP://Www.Example.NET/en/a?b", "example.net/en/", "www.example.net", "/en/a"), ("http://x.net", None, "x.net", ""),
            ("http://x.net/", "net/", "x.net", "/"), (None, None, "", ""), ("no scheme", None, "", ""),
            ("http://a.org/fr/x#y://z", "org/fr/", "a.org", "/fr/x")]
    df = spark.createDataFrame(urls, "url string, rule string, host string, path string")
    got = df.select("url", url_templates.matching_rule(host, path, url_templates.RULES), host, path).collect()
    assert [tuple(r) for r in got] == urls
    pages = [("h", f"/bad/{i}", True) for i in range(60)] + [("h", f"/good/{i}", i % 20 == 0) for i in range(60)]
    rows = url_templates.url_templates(spark.createDataFrame(pages, "host string, path string, bad boolean"), new_work_dir(spark, "t"))
    judged = {r.template: r.rejected for r in url_templates.judge_templates(rows).collect()}
    assert judged == {"/bad/*": True, "/good/*": False}


def test_small_and_deep_sections_keep_their_template(spark):
    pages = [("h", f"/s{i % 50}/{i}", i % 50 == 7) for i in range(2000)]  # one section of 2 % is bad
    pages += [("h", f"/a/b/c/d/{'bad' if i % 2 else 'good'}/{i}", i % 2 == 1) for i in range(80)]
    rows = url_templates.url_templates(spark.createDataFrame(pages, "host string, path string, bad boolean"), new_work_dir(spark, "t"))
    assert rows.count() == len(pages)
    judged = {r.template for r in url_templates.judge_templates(rows).filter("rejected").collect()}
    assert judged == {"/s7/*", "/a/b/c/d/bad/*"}


def test_a_dense_row_of_shares_is_not_one_branch(spark):
    bad = [0, 0, 0, *range(4, 49, 4), 50]
    pages = [("h", f"/{t}", i < n) for t, n in enumerate(bad) for i in range(50)] + [("clean", "/", False)] * 4400
    judged = url_templates.judge_templates(spark.createDataFrame(pages, "host string, template string, bad boolean"))
    rejected = {r.template: r.rejected for r in judged.collect()}
    assert rejected["/15"] and not any(rejected[t] for t in ("/0", "/1", "/2", "/3", "/"))


def test_rule_ensemble_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    found = quality_ensemble.score_documents(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) > 0.9 * len(found)
    assert quality_ensemble.fit_rules(quality_ensemble.with_statistics(
        spark.createDataFrame([], "text string, quality int"))).weights == {}


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice([0, 3, 50, 400])), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(600)]
    rows.append((600, None, "empty"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    _, found = mixing.mix_sources(docs, new_work_dir(spark, "t"))
    found = found.collect()
    sizes, taken = Counter(), Counter()
    source = {i: s for i, _, s in rows}
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and abs(taken[source[r.doc_id]] - r.target) <= 500
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) < 0.05 * sum(sizes.values())
    mixed = mixing.mix_documents(docs, new_work_dir(spark, "t"))
    assert mixed.select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == sum(taken.values())


def test_mix_is_in_the_order_of_the_schedule(spark):
    rows = [(i, "w " * 100, "abc"[i // 300]) for i in range(900)]  # ids go by source; all of "a" is taken twice
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), new_work_dir(spark, "t"))
    found = mixed.select("doc_id", "source").collect()
    whole = Counter(r.source for r in found)
    for i in range(0, len(found) - 99, 100):
        part = Counter(r.source for r in found[i : i + 100])
        assert all(abs(part[s] - 100 * n / len(found)) < 5 for s, n in whole.items())
    assert all(a.doc_id != b.doc_id for a, b in zip(found, found[1:]))


def test_fingerprints():
    rng = random.Random(4)
    text = " ".join(f"{rng.random():.6f}" for _ in range(400))
    a = fingerprints.fingerprint_text(text)
    edited = fingerprints.fingerprint_text(text[:1500] + "changed" + text[1500:])
    other = fingerprints.fingerprint_text(" ".join(f"{rng.random():.6f}" for _ in range(400)))
    assert a == fingerprints.fingerprint_text(text) and fingerprints.compare_fingerprints(a, a) == 1
    assert fingerprints.compare_fingerprints(a, edited) > 0.8 and fingerprints.compare_fingerprints(a, other) < 0.3
    assert fingerprints.compare_fingerprints(fingerprints.fingerprint_text(""), a) == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>", "\\<|a|>\\\\", "<|>", "", None, "<\\s>", "a<"])
def test_chat_round_trip(spark, text):
    # Made-up turns that hold the template's own control strings.
    turns = [(7, 1, "assistant", text), (7, 0, "user", text), (8, 0, "assistant", "x"), (8, 0, None, text)]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = found.select("conv_id", "valid", chat.read_turns(chat.formatted_text("segments")).alias("turns"),
                        chat.learned_text("segments").alias("learned")).orderBy("conv_id").collect()
    assert [tuple(t) for t in rows[0].turns] == [("user", text or ""), ("assistant", text or "")]
    assert rows[0].learned == (text or "") and rows[0].valid and not rows[1].valid


def test_roles_that_look_like_marks(spark):
    # Made-up roles.
    turns = [(1, n, role, f"text {n}") for n, role in enumerate(["end", "</s>", "|>", "", "/s", "<|end|>", "user"])]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = found.select(chat.read_turns(chat.formatted_text("segments")).alias("turns")).first().turns
    assert [tuple(t) for t in read] == [(role, text) for _, _, role, text in turns]

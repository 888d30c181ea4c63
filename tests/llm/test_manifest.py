"""Proofs of the Merkle manifest against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from paddock.llm.manifest import fold, prove_rows, row_digest
from paddock.session import new_work_dir


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and the steps from each of them to it."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                step = "".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])
                for leaf in below[k]:
                    proofs[leaf].append(step)
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
    return nodes[0], proofs


ROWS = {
    "several levels": [("a", i, digest(str(i))) for i in range(600)] + [(f"g{i}", 1, digest(f"{i}")) for i in range(10)]
    + [(None, None, digest("z")), (None, 4, digest("y")), ("b", 1, digest("q")), ("b", 1, digest("q")), ("é", 1, digest("e"))],
    "one run and one node": [("a", i, digest(str(i))) for i in range(9)],
    "lone row": [("a", 1, digest("1"))],
    "none": [],
}


@pytest.mark.parametrize("name", ROWS)
def test_proofs(spark, name):
    rows = ROWS[name]
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumns(
        {c: F.lit(c) for c in ("number", "tree", "row", "run")})
    found = prove_rows(leaves, "lang", "doc_id", "leaf", new_work_dir(spark, "t")).withColumn("folded", fold("leaf", "proof")).collect()
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups]
    trees = [tree([m[2] for m in group]) for group in members]
    root, upper = tree([t[0] for t in trees]) if rows else (None, [])
    want = [(*m, subroot, root, steps + above) for group, (subroot, proofs), above in zip(members, trees, upper)
            for m, steps in zip(group, proofs)]
    got = [(r.lang, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r.folded == root and r.run == "run" for r in found)


def test_row_digest(spark):
    df = spark.createDataFrame([(7, "é", None), (None, "", "1:")], "a long, b string, c string")
    got = [r[0] for r in df.select(row_digest({"a": "a", "b": F.col("b"), "c": "c"})).collect()]
    assert got == [digest("1:7", "2:é", "-"), digest("-", "0:", "2:1:")]

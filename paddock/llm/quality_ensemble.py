"""A sparse rule ensemble that scores text quality from a few statistics.

Small decision trees are grown on labelled documents; every path from a root is a rule, a
conjunction of bounds on statistics. A lasso logistic regression gives most rules no weight. What
is left becomes one Spark expression, so scoring needs no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
PER_WORD = {
    "symbols": r"[#*$%&|<>]", "marks": "[!?]", "capitals": r"\p{Lu}", "digits": r"\p{Nd}", "stops": r"[.,;:]",
    "lines": r"\n", "repeats": r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]+) \1(?![^\x20\x09-\x0D])",
}
STATISTICS = ("words", "length", "distinct", *PER_WORD)

Rule = tuple[tuple[int, str, float], ...]  # bounds: number of the statistic, <= or >, value


@dataclass
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of good quality from the columns that ``with_statistics`` adds."""
        total = reduce(lambda a, b: a + b, (F.when(_holds(rule), w).otherwise(0.0) for rule, w in self.weights.items()),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule) -> Column:
    tests = [F.col(f"_{STATISTICS[i]}") <= v if sign == "<=" else F.col(f"_{STATISTICS[i]}") > v for i, sign, v in rule]
    return reduce(lambda a, b: a & b, tests)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the statistics of each whole text as ``_words``, ``_length`` and so on.

    Null and empty texts have 0 for all. ``_distinct`` is the share of different words, the others
    from ``_symbols`` on are counts per word.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumn("_words", F.regexp_count(text, F.lit(WORD)).cast("double"))
    per_word = lambda c: (c / F.greatest("_words", F.lit(1.0))).cast("double")
    different = F.size(F.array_remove(F.array_distinct(F.split(text, r"[\x20\x09-\x0D]+")), ""))
    return rows.withColumns({"_length": per_word(F.length(text)), "_distinct": per_word(different)} | {
        f"_{name}": per_word(F.regexp_count(text, F.lit(pattern))) for name, pattern in PER_WORD.items()})


def tree_rules(description: str) -> set[Rule]:
    """The conditions of every path from the root, read from a tree's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, int(found[2]), found[3], float(found[4]))]
            rules.add(tuple(sorted(step[1:] for step in path)))
    return rules


def fit_rules(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.0001) -> RuleEnsemble:
    """Fit on ``rows`` with statistics and a ``quality`` of 0 or 1; the same rows give the same rules.

    Labels of one kind only, or no rows, give a constant score of their smoothed mean.
    """
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleEnsemble(math.log(share / (1 - share)), {})
    names = [f"_{name}" for name in STATISTICS]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    data = data.select("features", F.col("quality").cast("double").alias("label"), *names)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.5").fit(data)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble(math.log(good / (n - good)), {})
    flags = data.select("label", *(_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    flags = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(flags)
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(flags.select("label", "features"))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(float(model.intercept), {rule: w for rule, w in weights if w})


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Marks the quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str, train_rows: int = 6000) -> DataFrame:
    """Quality score of every document, from rules fitted on at most ``train_rows`` labelled ones.

    The rows to learn from are chosen by a hash of their id, outside the held-out quarter.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(F.col("quality").isNotNull() & ~held_out())
    sample = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    path = new_work_dir(spark, "rules")
    with_statistics(documents.join(F.broadcast(sample), "doc_id")).drop("text").coalesce(4).write.parquet(path)
    # One partition: the sample is small, and every training step would otherwise start many tiny tasks.
    rows = spark.read.parquet(path).coalesce(1)
    model = fit_rules(rows.sortWithinPartitions(*rows.columns))
    scored = with_statistics(documents).select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

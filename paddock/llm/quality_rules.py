"""Quality rules for documents: text statistics plus a calibrated n-gram classifier.

``quality_model`` fits a logistic regression on hashed word and character n-grams of a bounded
sample of labelled documents and calibrates its probabilities on rows that the fit has not seen.
``quality_column`` scores whole texts in Arrow batches and applies fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import BASE, Words, mix, slices, words_of

BUCKETS = 1 << 16  # of each n-gram family: words, word pairs, runs of four characters
FAMILIES = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.3

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class QualityModel:
    """Weights per family and bucket, the intercept, and the calibration ``slope * z + shift``."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each ``first[i]:first[i + 1]``, empty ranges included.

    Each range is added up by itself, so that its sum doesn't depend on the others.
    """
    values = values.astype(np.float64 if values.dtype.kind == "f" else np.int64)
    sums, filled = np.zeros(len(first) - 1, values.dtype), np.diff(first) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values[: first[-1]], first[:-1][filled])
    return sums


def _grams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each family the bucket of every n-gram and the index of each text's first one."""
    top = np.uint64(48)
    pairs, at_word = words.windows(2)
    codes, n = words.codes.astype(np.uint64), max(len(words.codes) - 3, 0)
    runs = np.zeros(n, np.uint64)
    for j in range(4):
        runs = runs * BASE + codes[j : j + n]
    ends = (words.at[1:, None] - np.arange(1, 5)).ravel()  # runs from here would reach into the next text
    inside = np.ones(n, bool)
    inside[ends[(ends >= 0) & (ends < n)]] = False
    inside = np.flatnonzero(inside)
    return [
        ((words.hashes >> top).astype(np.int64), words.first),
        ((pairs >> top).astype(np.int64), np.searchsorted(at_word, words.first)),
        ((mix(runs[inside]) >> top).astype(np.int64), np.searchsorted(inside, words.at)),
    ]


def _scores(words: Words, model: QualityModel) -> np.ndarray:
    z = np.full(len(words.counts), model.intercept)
    for (bucket, first), weights in zip(_grams(words), model.weights):
        z += _sums(weights[bucket], first) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(model.slope * z + model.shift, -30, 30)))


def _statistics(texts: list[str], words: Words) -> dict[str, np.ndarray]:
    triples, start = words.windows(3)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    _, which, times = np.unique(triples ^ mix(text[start] + BASE), return_inverse=True, return_counts=True)
    repeated = start[times[which] > 1]
    covered = np.zeros(len(words.hashes), np.int64)
    for j in range(3):
        covered[repeated + j] = 1
    dup_lines = []
    for t in texts:
        seen: set[str] = set()
        dup_lines.append(0)
        for line in t.split("\n"):
            if line in seen:
                dup_lines[-1] += bool(line.strip(" \t\r\x0b\x0c"))
            seen.add(line)
    return {
        "n_words": words.counts,
        "word_chars": np.array([len(t) - sum(map(t.count, " \t\n\r\x0b\x0c")) for t in texts], np.int64),
        "n_symbols": np.array([sum(map(t.count, "#*$%&|<>")) for t in texts], np.int64),
        "n_dup_lines": np.array(dup_lines, np.int64),
        "n_repeat_words": _sums(covered, words.first),
    }


def _design(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse training rows in blocks: row number, feature number and the share of its family."""
    for part in slices(texts):
        for family, (bucket, first) in enumerate(_grams(words_of(texts[part]))):
            n = np.diff(first)
            row = np.repeat(np.arange(len(n)), n)
            cell, times = np.unique(row * BUCKETS + bucket[first[0] : first[-1]], return_counts=True)
            yield ((cell // BUCKETS + part.start).astype(np.int32), (cell % BUCKETS + family * BUCKETS).astype(np.int32),
                   (times / n[cell // BUCKETS]).astype(np.float32))


def _fit(texts: list[str], label: np.ndarray, steps: int = 80, penalty: float = 1e-6) -> QualityModel:
    """Gradient descent with per-weight step sizes; every fourth row is kept for calibration."""
    blocks = list(_design(texts))
    held = np.arange(len(texts)) % 4 == 3
    if min(np.bincount(label[~held].astype(int), minlength=2)) == 0:
        held[:] = False
    use = ~held
    weights, intercept = np.zeros(FAMILIES * BUCKETS), 0.0
    mean, square = np.zeros(FAMILIES * BUCKETS + 1), np.zeros(FAMILIES * BUCKETS + 1)

    def margins() -> np.ndarray:
        return sum(np.bincount(row, weights[feature] * share, minlength=len(texts)) for row, feature, share in blocks) + intercept

    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(margins(), -30, 30))) - label) * use / use.sum()
        slope = penalty * weights
        for row, feature, share in blocks:
            slope += np.bincount(feature, error[row] * share, minlength=len(weights))
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.5 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    z = margins()
    z, y = (z[held], label[held]) if held.any() else (z, label)
    a, b = 1.0, 0.0
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))

    def loss(a: float, b: float) -> float:
        return (np.logaddexp(0, a * z + b) - target * (a * z + b)).sum() + 5e-4 * (a - 1) ** 2

    for _ in range(50):  # Newton's method on the two calibration values, with shorter steps where one overshoots
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        g, w = p - target, p * (1 - p) + 1e-9
        hessian = np.array([[(w * z * z).sum() + 1e-3, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(g * z).sum() + 1e-3 * (a - 1), g.sum()])
        while np.abs(step).max() > 1e-9 and loss(a - step[0], b - step[1]) > loss(a, b):
            step = step / 2
        a, b = a - step[0], b - step[1]
    return QualityModel(weights.reshape(FAMILIES, BUCKETS).astype(np.float32), intercept, float(a), float(b))


def quality_model(documents: DataFrame, labels: DataFrame, train_rows: int = 2000) -> QualityModel:
    """Fit the classifier on at most ``train_rows`` labelled documents, chosen by a hash of the id.

    Rows with a null ``quality`` or text do not take part. Without labels of both kinds the model
    gives every text a high probability, so that only the text statistics decide.
    """
    sample = labels.filter(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    rows = documents.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        group = group.sample(frac=1, random_state=0)
        m = _fit(group["text"].tolist(), group["quality"].to_numpy())
        return pd.DataFrame({"weights": [m.weights.tobytes()], "rest": [[m.intercept, m.slope, m.shift]]})

    fitted = rows.groupBy().applyInPandas(fit, "weights binary, rest array<double>")
    kinds = sample.select("quality").distinct().count()
    found = fitted.collect() if kinds == 2 else []
    if not found:
        return QualityModel(np.zeros((FAMILIES, BUCKETS), np.float32), 0.0, 1.0, 5.0)
    weights = np.frombuffer(found[0].weights, np.float32).reshape(FAMILIES, BUCKETS)
    return QualityModel(weights, *found[0].rest)


def quality_column(text: Column | str, model: QualityModel) -> Column:
    """A struct for each text: its statistics, ``base_failed``, ``probability`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with more than half of their words in repeated
    three-word windows. A null text counts as an empty one: no words, so it fails.
    """

    @F.pandas_udf(f"{STATISTICS}, base_failed boolean, probability double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        values, parts = [t or "" for t in texts], []
        for part in slices(values):
            words = words_of(values[part])
            parts.append(pd.DataFrame(_statistics(values[part], words) | {"probability": _scores(words, model)}))
        out = pd.concat(parts)
        out["base_failed"] = (out.n_words < MIN_WORDS) | (
            100 * out.n_repeat_words > MAX_REPEATED_PERCENT * out.n_words)
        out["kept"] = ~out.base_failed & (out.probability >= MIN_PROBABILITY)
        return out[[*(c.split()[0] for c in STATISTICS.split(", ")), "base_failed", "probability", "kept"]]

    return judge(text)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, with the classifier fitted on the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.select("doc_id", quality_column("text", model).alias("q")).select("doc_id", "q.*")

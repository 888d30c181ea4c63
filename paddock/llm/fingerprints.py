"""Context-triggered piecewise hashes of documents, and their likeness.

A rolling hash over seven characters cuts a text where its content says so, and each piece gives
one character of a signature. An edit changes only the characters of the pieces it touches, so
signatures of related texts stay close in edit distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.words import BASE, mix

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
ROLL = 7
LEAST_BLOCK = 3
LONGEST = 64
COMMON_RUN = 4  # signature characters in a row that unrelated texts hardly ever share


def _signature(values: np.ndarray, rolling: np.ndarray, block: int) -> str:
    """One character for each piece that ends where the rolling hash is a multiple of ``block``."""
    if not len(values):
        return ""
    start = np.concatenate([[0], 1 + np.flatnonzero(rolling[:-1] % np.uint64(block) == 0)])
    place = np.arange(len(values)) - np.repeat(start, np.diff(np.append(start, len(values))))
    total = np.add.reduceat(mix(values + place.astype(np.uint64) * BASE), start)
    return LETTERS[(mix(total) >> np.uint64(58)).astype(int)].tobytes().decode()


def fingerprint_text(text: str) -> str:
    """``block:signature:signature at twice the block``; equal texts have equal fingerprints."""
    values = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolling = np.zeros(len(values), np.uint64)
    for j in range(min(ROLL, len(values))):
        rolling[j:] = rolling[j:] + (values[: len(values) - j] + np.uint64(1)) * BASE ** np.uint64(j + 1)
    rolling = mix(rolling)
    block = LEAST_BLOCK
    while block * LONGEST < len(text):
        block *= 2
    fine = _signature(values, rolling, block)
    while len(fine) < LONGEST // 2 and block > LEAST_BLOCK:
        block //= 2
        fine = _signature(values, rolling, block)
    return f"{block}:{fine}:{_signature(values, rolling, 2 * block)}"


def _likeness(a: str, b: str) -> float:
    """Twice the longest common subsequence over both lengths; 0 without a common run.

    This is the edit distance with insertions and deletions, scaled to 0-1. The subsequence is
    found with one bit per character.
    """
    if a == b:
        return 1.0
    run = max(1, min(COMMON_RUN, len(a) // 2, len(b) // 2))
    if not a or not b or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(
            b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & every
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def compare_fingerprints(a: str, b: str) -> float:
    """Likeness from 0 to 1; fingerprints whose blocks differ by more than a factor of 2 get 0."""
    if a == b:
        return 1.0
    (m, a1, a2), (n, b1, b2) = a.split(":"), b.split(":")
    if m == n:
        return max(_likeness(a1, b1), _likeness(a2, b2) if a2 and b2 else 0.0)
    if int(m) == 2 * int(n):
        return _likeness(a1, b2)
    if int(n) == 2 * int(m):
        return _likeness(a2, b1)
    return 0.0


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text; null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t or "") for t in texts])

    return of(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprints from 0 to 1; 0 where one is null."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([compare_fingerprints(x, y) if x and y else 0.0 for x, y in zip(left, right)])

    return of(a, b)

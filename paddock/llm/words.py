"""Words and word windows of whole texts as numpy arrays, for use inside Spark tasks.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Words and
windows are named by 64-bit hashes that depend on nothing but their characters, so every
executor gives equal words equal names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: Sequence[str], most: int = 300_000) -> Iterator[slice]:
    """Consecutive texts of at most ``most`` characters together; a longer text stands alone.

    This bounds the arrays below without cutting any text.
    """
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are the words of text i; ``codes[at[i]:]`` its characters."""

    hashes: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int, base: np.uint64 = BASE) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of ``size`` words inside one text, and the word it starts at.

        Hashes by another odd ``base`` are independent of the first.
        """
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total *= base
            total += self.hashes[j : j + n]
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        start = np.flatnonzero(text[:n] == text[size - 1 :])
        return mix(total[start]), start


def words_of(texts: Sequence[str], lower: bool = False) -> Words:
    """The words of each text; ``lower`` maps A-Z to a-z first."""
    joined = "\n".join(texts).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, np.uint32)
    solid = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(solid.astype(np.int8), prepend=0, append=0)
    starts = np.flatnonzero(edges == 1)
    lengths = np.flatnonzero(edges == -1) - starts
    at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, at)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first, codes, at)
    chars = codes[solid].astype(np.uint64)
    if lower:
        chars += np.uint64(32) * ((chars >= 65) & (chars <= 90)).astype(np.uint64)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(offsets, lengths)
    powers = np.full(lengths.max(), BASE)
    powers[0] = 1
    chars = (chars + np.uint64(1)) * np.multiply.accumulate(powers)[place]
    return Words(mix(np.add.reduceat(chars, offsets)), first, codes, at)

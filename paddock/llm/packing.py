"""Packing token streams into fixed-size training sequences with little padding.

Full windows are cut from long documents first. The remainders of a block of documents are then
spread over windows by Karmarkar-Karp differencing: partial partitions with opposing imbalances
are merged until one near-equal partition is left.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_DOCUMENTS = 512
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 200_000
LONG_WORD = 100  # in characters; longer ones aren't remembered, which bounds the memory

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference_partition(sizes: list[int], k: int) -> list[list[int]]:
    """Spread items over ``k`` windows of near-equal sums; returns the items of each window.

    A partial partition lists its non-empty windows by falling sum. The two with the largest
    imbalance are merged, the fullest windows of one with the emptiest of the other.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        a, b = (a, b) if len(a) >= len(b) else (b, a)
        alone = k - len(b)
        b = b[::-1]
        merged = a[:alone] + [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[alone:], b)] + b[max(len(a) - alone, 0) :]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == k else 0
        heapq.heappush(heap, (least - merged[0][0], i, merged))
    windows = [items for _, items in heap[0][2]] if heap else []
    return windows + [[] for _ in range(k - len(windows))]


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window, offset) that cover every token once.

    Full windows are cut from a document. The remainders are spread over as few windows as could hold
    them, and over more as long as one of these exceeds ``capacity``. They stay whole unless that adds a
    window for every fifty or more; then the longest are halved, and so on.
    """
    pieces, window = [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, window, 0))
            window += 1
    rests = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(lengths) if n % capacity]
    if not rests:
        return pieces
    least, longest = -(-sum(n for _, _, n in rests) // capacity), capacity
    while True:
        sizes, k = [n for _, _, n in rests], least
        bins = difference_partition(sizes, k)
        while over := sum(max(sum(sizes[i] for i in b) - capacity, 0) for b in bins):
            k += -(-over // capacity)
            bins = difference_partition(sizes, k)
        longest //= 2
        if k <= least + 1 + least // 50 or longest < 64:
            break
        rests = [(doc, at, min(longest, start + n - at)) for doc, start, n in rests for at in range(start, start + n, longest)]
    for b in bins:
        offset = 0
        for doc, start, n in (rests[i] for i in b):
            pieces.append((doc, start, n, window, offset))
            offset += n
        window += 1
    return pieces


class WordTokens(dict):
    """The token ids of single words, as little-endian 32-bit integers, worked out when first met.

    Right for tokenizers that split at white space and drop it, which is checked. Letters followed
    by ASCII symbols are looked up as two parts, so that a new word costs little.
    """

    SPLIT = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        if self._encode("One two\nthree.") != b"".join(map(self._encode, ("One", "two", "three."))):
            raise ValueError(f"{path} doesn't drop white space between words")
        table = {c: self._bytes(chr(c)) for c in range(0xC0, 0x100)}
        probe = "Straße"
        self.table = table if self._letters(probe, table) == self._encode(probe) else None

    def _bytes(self, char: str) -> str:
        steps = self.tokenizer.pre_tokenizer.pre_tokenize_str(char)
        return steps[0][0] if steps else char

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str, table: dict) -> bytes:
        letters = word.lower() if word.isascii() else word.lower().translate(table)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters)])

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONG_WORD:
            return self._encode(word)
        if len(self) > CACHED_WORDS:
            self.clear()
        parts = self.table and self.SPLIT.fullmatch(word)
        if not parts:
            found = self._encode(word)
        elif parts[2] or not word.islower():
            found = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        else:
            found = self._letters(word, self.table)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of token sequences of at most ``capacity`` tokens; each document ends with ``end_id``.

    ``ids`` holds a piece's tokens as little-endian 32-bit integers. Each task packs its own
    documents in blocks, so nothing is shuffled and memory is bounded by a block and the longest
    text. A null text counts as empty and yields ``end_id`` alone; repeated rows are packed once
    each. ``sequence_id`` is unique but not dense.
    """
    last = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        base = TaskContext.get().partitionId() << 40
        block: list[tuple[int, bytes]] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base, held
            pieces = pack_lengths([len(ids) // 4 for _, ids in block], capacity)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([block[p[0]][0] for p in pieces], pa.int64()),
                "start": pa.array([p[1] for p in pieces], pa.int64()),
                "length": pa.array([p[2] for p in pieces], pa.int64()),
                "ids": pa.array([block[p[0]][1][4 * p[1] : 4 * (p[1] + p[2])] for p in pieces], pa.binary()),
                "doc_tokens": pa.array([len(block[p[0]][1]) // 4 for p in pieces], pa.int64()),
                "sequence_id": pa.array([base + p[3] for p in pieces], pa.int64()),
                "offset": pa.array([p[4] for p in pieces], pa.int64()),
            })
            base += 1 + max(p[3] for p in pieces)
            block.clear()
            held = 0

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.of(text.as_py() or "") + last
                block.append((doc_id, ids))
                held += len(ids) // 4
                if len(block) >= BLOCK_DOCUMENTS or held >= BLOCK_TOKENS:
                    yield from flush()
        if block:
            yield from flush()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with a checksum of its tokens and its place in a sequence."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

"""Finding benchmark passages inside documents.

An exact index of the items' word shingles names the items that a document shares a
shingle with, and where. Around these places every window as long as the item gets a
SimHash, kept up to date from running sums, and is compared with the item's block by
block: two fingerprints within the radius are close in one block at least. The windows
that pass are compared exactly by the weighted similarity of their word shingles.

Windows that share no shingle with an item have a similarity of zero and are left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
# Fingerprints of windows with a similarity of 0.8 differ in about 10 of 64
# bits (standard deviation 3); the radius leaves five deviations of room.
RADIUS = 24
BLOCKS = 8
# Benchmark items matched in one pass over the documents. This many texts go to
# every executor; a larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000

# ASCII punctuation and white space separate words; letters are lower-cased.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

LEAKS = "array<struct<item_id: long, first_word: long, last_word: long, similarity: double>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without ASCII punctuation."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


class BenchmarkIndex:
    """Fingerprints and shingles of benchmark items, for matching documents."""

    def __init__(self, items: list[tuple[int | None, str]], similarity: float = SIMILARITY, radius: int = RADIUS):
        self.similarity, self.radius = similarity, radius
        self.vocabulary: dict[bytes, int] = {}
        self.items = []  # (item id, number of words, shingle size, shingle counts)
        self.at: dict[tuple[int, ...], list[int]] = defaultdict(list)  # shingle: items that have it
        prints = []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if not words:
                continue
            size = min(SHINGLE, len(words))
            counts = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
            for s in counts:
                self.at[s].append(len(self.items))
            prints.append(self._fingerprints([*counts.elements()], len(words) - size + 1)[0])
            self.items.append((item_id, len(words), size, counts))
        self.sizes = sorted({i[2] for i in self.items})
        self.prints = np.array(prints, dtype=np.uint64)
        self.blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)

    @staticmethod
    def _fingerprints(shingles: list[tuple[int, ...]], window: int) -> np.ndarray:
        """SimHash of every run of ``window`` shingles. Each further copy of a shingle
        in a run votes with a hash of its own, or repeats would outvote the rest."""
        inside, entering, leaving = Counter(), [], []
        for i, s in enumerate(shingles):
            if i >= window:
                old = shingles[i - window]
                leaving.append((old, inside[old]))
                inside[old] -= 1
            inside[s] += 1
            entering.append((s, inside[s]))
        known = {s: xxhash.xxh64_intdigest(repr(s)) for s in set(entering)}

        def votes(some: list) -> np.ndarray:
            hashes = np.array([known[s] for s in some], dtype=np.uint64)
            return np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int32)

        sums = votes(entering)[window - 1 :]
        sums[1:] -= votes(leaving)
        return np.packbits(2 * sums > window, axis=1).view(np.uint64).ravel()

    def _within_radius(self, item: int, prints: np.ndarray) -> np.ndarray:
        """Which fingerprints lie within the radius of an item's.

        If all blocks differed in more than ``radius // BLOCKS`` bits, the whole
        would differ in more than the radius; so the blocks are tested first."""
        bits = np.bitwise_count(prints.view(np.uint8).reshape(-1, BLOCKS) ^ self.blocks[item])
        found = np.flatnonzero((bits <= self.radius // BLOCKS).any(axis=1))
        return found[np.bitwise_count(prints[found] ^ self.prints[item]) <= self.radius]

    def leaks(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """Each item found in the text: its id, the first and last word of the
        most similar window (the earliest, if several), and the similarity."""
        words = words_of(text)
        # Words outside the benchmark count down from -1, each with a number of its own.
        others = {w: -1 - k for k, w in enumerate(dict.fromkeys(w for w in words if w not in self.vocabulary))}
        ids = [self.vocabulary[w] if w in self.vocabulary else others[w] for w in words]
        # Positions where only words of the benchmark follow, by shingle size.
        unknown = np.concatenate([[0], np.cumsum(np.array(ids, dtype=np.int64) < 0)])
        hits: dict[int, set[int]] = defaultdict(set)
        for size in self.sizes:
            if len(ids) >= size:
                for p in np.flatnonzero(unknown[size:] == unknown[:-size]).tolist():
                    for item in self.at.get(tuple(ids[p : p + size]), ()):
                        hits[item].add(p)
        found = []
        for item, places in hits.items():
            best = self._best_window(ids, item, sorted(places))
            if best:
                found.append((self.items[item][0], *best))
        return sorted(found, key=lambda f: (f[0] is None, f[0] or 0, f[1:]))

    def _best_window(self, ids: list[int], item: int, places: list[int]) -> tuple[int, int, float] | None:
        _, length, size, counts = self.items[item]
        window = length - size + 1
        # A window of similarity s shares at least this many shingles with the item.
        needed = max(1, int(np.ceil(2 * window * self.similarity / (1 + self.similarity) - 1e-9)))
        best = None
        starts: list[range] = []
        for k in range(len(places)):
            if k + needed <= len(places) or needed > len(places):
                low, high = max(0, places[k] - window + 1), min(places[k], max(0, len(ids) - length))
                low = max(low, starts[-1].stop) if starts else low
                if low <= high:
                    if starts and starts[-1].stop == low:
                        starts[-1] = range(starts[-1].start, high + 1)
                    else:
                        starts.append(range(low, high + 1))
        for span in starts:
            shingles = [tuple(ids[p : p + size]) for p in range(span.start, min(span.stop - 1 + window, len(ids) - size + 1))]
            if len(shingles) < window:  # the document is shorter than the item
                window = len(shingles)
            for w in self._within_radius(item, self._fingerprints(shingles, window)).tolist():
                inside = Counter(shingles[w : w + window])
                common = sum(min(n, inside[s]) for s, n in counts.items())
                similarity = common / (window + counts.total() - common)
                if similarity >= self.similarity and (best is None or similarity > best[2]):
                    best = (span.start + w, span.start + w + window + size - 2, similarity)
        return best


def _leak_column(spark, items: list[tuple[int, str]], text: Column, similarity: float) -> Column:
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = BenchmarkIndex(shared.value, similarity)
        for texts in batches:
            yield pd.Series([index.leaks(t) for t in texts], dtype=object)

    return leaks(text)


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The distinct benchmark items in lists of at most about ``ITEMS_PER_PASS``."""
    items = benchmark.select(F.col(item_col).cast("long").alias("i"), F.col(text_col).alias("t")).distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    for k in range(passes):
        yield [(r.i, r.t) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == k).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document row and benchmark item found in it: the document's
    id, ``item_id``, the first and last word of the most similar window (words
    from 0) and its ``similarity``.

    Similarity is the weighted Jaccard coefficient of five-word shingles, each
    weighted by how often it occurs; an item of fewer words is one shingle.
    NULL and blank texts and items match nothing, items without an id are reported
    with a NULL ``item_id``, an empty table on either side gives no rows, repeated
    documents are reported each. Other columns are not read.
    """
    found = None
    for items in _passes(benchmark, item_col, item_text_col):
        part = docs.select(F.col(id_col), _leak_column(docs.sparkSession, items, F.col(text_col), similarity).alias("leaks"))
        part = part.select(F.col(id_col), F.inline("leaks"))
        found = part if found is None else found.union(part)
    if found is None:
        return docs.limit(0).select(F.col(id_col), F.inline(F.lit(None).cast(LEAKS)))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds an item; all columns stay."""
    clean = docs
    for items in _passes(benchmark, item_col, item_text_col):
        clean = clean.where(F.size(_leak_column(docs.sparkSession, items, F.col(text_col), similarity)) == 0)
    return clean

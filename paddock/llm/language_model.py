"""Text probabilities from a hierarchical Pitman-Yor language model.

Words are customers of Chinese restaurants. Each preceding word has a restaurant of
its own; every table there sends a customer to the restaurant of single words, which
all share. Gibbs sweeps seat the customers anew, and the predictive probabilities of
the sweeps are averaged.

A block of documents is held as its distinct pairs of word and preceding word with the
documents that have them. Words are dealt to shares by a hash, and a block has one row
of compressed numbers per share: training and scoring match whole rows, not pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

END = b"\n"  # the token after the last word and before the first; no word can hold it
# Restaurants by a hash of the preceding word. The totals of all go to every executor.
CONTEXTS = 1 << 20
SHARES = 1 << 10  # of the words, by other bits of the hash
SLICE = 1 << 14  # restaurants whose totals are added up together
PAIRS = 1_000_000  # seated together
BLOCK_TOKENS, BLOCK_DOCS = 4_000_000, 32_000
DISCOUNT, STRENGTH = 0.6, 1.0
# Words in order, each one's number of pairs; by pair: context, uses in training, number of documents; by document of a pair: its slot, uses.
POSTINGS = ("block long, share int, words binary, sizes binary, contexts binary, trained binary, spread binary, slots binary, counts binary, "
            "docs array<struct<id: long, held_out: boolean, n_tokens: long>>")


def packed(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers from 0: all lowest bytes, then all second ones, as far as needed."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + zlib.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def unpacked(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(raw[1:]), dtype=np.uint8).reshape(raw[0], -1)
    numbers = planes[0].astype(np.int64)
    for k in range(1, len(planes)):
        numbers |= planes[k].astype(np.int64) << 8 * k
    return numbers


def packed_contexts(contexts: np.ndarray) -> bytes:
    """As steps from one to the next, which are short for frequent words."""
    return packed(np.diff(contexts, prepend=0) % CONTEXTS)


def unpacked_contexts(raw: bytes) -> np.ndarray:
    return np.cumsum(unpacked(raw)) % CONTEXTS


def starts_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys (from 0) begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def tokens_of(text: bytes | None) -> list[bytes]:
    """A text's words between ASCII white space, A-Z lower-cased, and one end."""
    return [*(text or b"").lower().split(), END]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Postings of each block by share, and a row with its documents."""
    words, texts, docs, number, total, part = {END: 0}, [], [], 0, 0, 0

    def close() -> Iterator[pd.DataFrame]:
        hashes = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words))
        order = np.argsort(hashes >> 22, kind="stable")
        names, place, shares = np.array([*words, None], dtype=object)[order], np.argsort(order), hashes[order] >> 22
        lengths, ids = [len(t) for t in texts], np.concatenate(texts)
        words.clear()
        texts.clear()
        # Word, context and slot as one number, in place: this is the largest array.
        uses = place[ids]
        uses <<= 20
        uses |= (hashes % CONTEXTS)[np.roll(ids, 1)]  # the end of a text also stands before the first word of the next
        del ids
        uses <<= 15
        uses |= np.repeat(np.arange(len(docs)), lengths)
        uses.sort()
        learnt = np.array([not d[1] for d in docs])
        rows, edges = [], np.append(starts_of(shares), len(names))
        for a, b, some in zip(edges, edges[1:], np.split(uses, np.searchsorted(uses, edges[1:-1] << 35))):
            first = starts_of(some)
            count, some = np.diff(first, append=len(some)), some[first]
            slot, pair = some & 0x7FFF, some >> 15
            at = starts_of(pair)
            pair = pair[at]
            rows.append((part << 24 | number, shares[a], zlib.compress(b" ".join(names[a:b]), 1), packed(np.diff(starts_of(pair >> 20), append=len(pair))),
                         packed_contexts(pair % CONTEXTS), packed(np.add.reduceat(learnt[slot] * count, at)), packed(np.diff(at, append=len(slot))),
                         packed(slot), packed(count), None))
        rows.append((part << 24 | number, -1, *[None] * 7, docs))
        yield pd.DataFrame(rows, columns=["block", "share", "words", "sizes", "contexts", "trained", "spread", "slots", "counts", "docs"])

    for batch in batches:
        for part, doc, held_out, text in zip(batch["part"], batch["id"].astype(object), batch["held_out"], batch["text"]):
            tokens = tokens_of(text)
            for w in tokens:
                if w not in words:
                    words[w] = len(words)
            texts.append(np.fromiter(map(words.__getitem__, tokens), dtype=np.int32, count=len(tokens)))
            docs.append((None if pd.isna(doc) else int(doc), bool(held_out), len(tokens)))
            total += len(tokens)
            if total >= BLOCK_TOKENS or len(docs) == BLOCK_DOCS:
                yield from close()
                words, texts, docs, number, total = {END: 0}, [], [], number + 1, 0
    if docs:
        yield from close()


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator:
    return (row for batch in batches for row in batch.itertuples(index=False))


def _names(row) -> list[bytes]:
    return zlib.decompress(row.words).split(b" ")


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each share with the pairs of all blocks, from rows in the order of shares."""

    def added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        key, count = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key, kind="stable")
        key, count = key[order], count[order]
        at = starts_of(key)
        return [key[at]], [np.add.reduceat(count, at)]

    for share, rows in groupby(_rows(batches), lambda row: row.share):
        words, keys, counts, waiting = {}, [], [], 0
        for row in rows:
            ids = np.array([words.setdefault(w, len(words)) for w in _names(row)])
            keys.append(np.repeat(ids, unpacked(row.sizes)) << 20 | unpacked_contexts(row.contexts))
            counts.append(unpacked(row.trained))
            waiting += len(keys[-1])
            if waiting > max(PAIRS, len(keys[0])):
                (keys, counts), waiting = added(keys, counts), 0
        (key,), (count,) = added(keys, counts)
        yield pd.DataFrame({"share": [share], "words": [zlib.compress(b" ".join(words), 1)], "sizes": [packed(np.bincount(key >> 20))],
                            "contexts": [packed_contexts(key % CONTEXTS)], "trained": [packed(count)]})


def seat(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Number of tables of each dish after seating its customers one after another.

    ``new_table`` is the weight of a new table with the dish. A customer opens one
    with that weight against the customers seated less the tables' discounts. Beyond
    16 customers, a sixteenth of them at a time is seated with the same chance.
    """
    tables = (customers > 0).astype(np.int64)
    seated, waiting = tables.copy(), np.flatnonzero(customers > 1)
    while len(waiting):
        n, t = seated[waiting], tables[waiting]
        group = np.minimum(np.maximum(1, n // 16), customers[waiting] - n)
        tables[waiting] += rng.binomial(group, new_table[waiting] / (new_table[waiting] + n - DISCOUNT * t))
        seated[waiting] += group
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


class Seating:
    """Totals of all restaurants, given which each word's customers can be seated
    on their own: customers and tables by context, those of the shared restaurant,
    and the number of outcomes (the words of the training texts and one for all others)."""

    def __init__(self, customers: np.ndarray, tables: np.ndarray, shared_customers: float, shared_tables: float, outcomes: int):
        self.customers, self.tables, self.outcomes = customers, tables, outcomes
        self.shared_customers, self.shared_tables = shared_customers, shared_tables

    def __getstate__(self) -> dict:
        return vars(self) | {"customers": packed(self.customers), "tables": packed(self.tables)}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state | {"customers": unpacked(state["customers"]), "tables": unpacked(state["tables"])})

    def sweep(self, word: np.ndarray, context: np.ndarray, count: np.ndarray, sweeps: int, rng: np.random.Generator):
        """Seat words ``sweeps`` times. ``word`` numbers the word of each pair of word
        and context from 0, in order. Returns the last tables by pair and by word, and
        the average predictive probability of each pair."""
        starts = starts_of(word)
        tables, average = (count > 0).astype(np.int64), np.zeros(len(word))
        new_in_shared = (STRENGTH + DISCOUNT * self.shared_tables) / self.outcomes
        new_in_context = STRENGTH + DISCOUNT * self.tables[context]
        for _ in range(sweeps):
            sent = np.add.reduceat(tables, starts)
            shared = seat(sent, np.full(len(sent), new_in_shared), rng)
            parent = ((sent - DISCOUNT * shared + new_in_shared) / (STRENGTH + self.shared_customers))[word]
            tables = seat(count, new_in_context * parent, rng)
            average += (count - DISCOUNT * tables + new_in_context * parent) / (STRENGTH + self.customers[context]) / sweeps
        return tables, shared, average


def _pairs(rows: Iterable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word (numbered from 0), context and count of the pairs of some merged rows at a time."""
    parts, waiting = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, contexts, counts = map(np.concatenate, zip(*parts))
        return np.repeat(np.arange(len(sizes)), sizes), contexts, counts

    for row in rows:
        parts.append((unpacked(row.sizes), unpacked_contexts(row.contexts), unpacked(row.trained)))
        waiting += len(parts[-1][1])
        if waiting >= PAIRS:
            yield joined()
            parts, waiting = [], 0
    if parts:
        yield joined()


def _totals(words: DataFrame, measure: Callable) -> tuple[np.ndarray, int]:
    """Sums by context, and one over words, of what ``measure`` returns for pairs."""
    schema = "slice int, numbers binary"

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_context, over_words = np.zeros(CONTEXTS, dtype=np.int64), 0
        for word, context, count in _pairs(_rows(batches)):
            numbers, more = measure(word, context, count)
            by_context += np.bincount(context, numbers, CONTEXTS).astype(np.int64)
            over_words += int(more)
        slices = [np.array([over_words]), *by_context.reshape(-1, SLICE)]
        yield pd.DataFrame({"slice": range(len(slices)), "numbers": map(packed, slices)})

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": group["slice"][:1], "numbers": [packed(sum(map(unpacked, group["numbers"])))]})

    found = words.select("sizes", "contexts", "trained").mapInPandas(measured, schema).groupBy("slice").applyInPandas(added, schema)
    sums = {r.slice: unpacked(bytes(r.numbers)) for r in found.collect()}
    none = np.zeros(SLICE, dtype=np.int64)
    return np.concatenate([sums.get(k + 1, none) for k in range(CONTEXTS // SLICE)]), int(sums.get(0, none)[0])


def _reseated(words: DataFrame, now: Seating, seed: int) -> Seating:
    """The totals after seating all words given the totals before."""
    known = words.sparkSession.sparkContext.broadcast(now)

    def seated(word: np.ndarray, context: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, int]:
        tables, shared, _ = known.value.sweep(word, context, count, 2, np.random.default_rng([seed, len(word), int(context[0])]))
        return tables, shared.sum()

    tables, shared = _totals(words, seated)
    return Seating(now.customers, tables, tables.sum(), shared, now.outcomes)


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    rounds: int = 3, averaged: int = 4, seed: int = 11) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all: the row's id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one-half word frequencies) and ``score``
    (log10 probability under the model, each word given the one before).

    A word not seen in training counts as one more outcome in both scores.
    ``10 ** (-score / n_tokens)`` is the perplexity. A NULL or empty text is its end
    alone. Without training rows all words are unknown. Repeated rows count and are
    scored each; other columns are not read.
    """
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    postings = stored(rows.mapInPandas(_blocks, POSTINGS), "postings")
    listed = postings.where("share < 0").select("block", F.posexplode("docs").alias("slot", "doc"))
    postings = postings.where("share >= 0")
    by_share = postings.select("share", "block", "words", "sizes", "contexts", "trained").repartition("share").sortWithinPartitions("share", "block")
    words = stored(by_share.mapInPandas(_merged, "share int, words binary, sizes binary, contexts binary, trained binary"), "words")
    customers, _ = _totals(words, lambda word, context, count: (count, 0))
    tables, v = _totals(words, lambda word, context, count: (count > 0, np.count_nonzero(np.bincount(word, count))))
    n = int(customers.sum())
    state = Seating(customers, tables, tables.sum(), v, v + 1)
    for k in range(rounds):
        state = _reseated(words, state, seed + k)
    shared = docs.sparkSession.sparkContext.broadcast(state)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fit the words of some shares, which come first, then look up those of each block: uses in training by word, score by pair."""
        rng, numbers, keys, scores, totals = np.random.default_rng(seed), {}, [], [], []

        def named(rows: Iterable) -> Iterator:
            for row in rows:
                numbers.update(zip(_names(row), range(len(numbers), 1 << 62)))
                yield row

        for block, rows in groupby(_rows(batches), lambda row: row.block):
            if block < 0:
                before = 0
                for word, context, count in _pairs(named(rows)):
                    keys.append((word + before) << 20 | context)
                    scores.append(np.log10(shared.value.sweep(word, context, count, averaged, rng)[2]))
                    totals.append(np.add.reduceat(count, starts_of(word)))
                    before += len(totals[-1])
                key, score, total = map(np.concatenate, (keys, scores, totals))
                continue
            found = []
            for row in rows:
                word = np.array([numbers[w] for w in _names(row)])
                at = np.searchsorted(key, np.repeat(word, unpacked(row.sizes)) << 20 | unpacked_contexts(row.contexts))
                # To a millionth, and from 1, since a fitted probability can come out a little above 1.
                found.append((block, row.share, packed(total[word]), packed(np.rint((1 - score[at]) * 1e6))))
            yield pd.DataFrame(found, columns=["block", "share", "totals", "scores"])

    fitted = words.withColumn("block", F.lit(-1).cast("long"))
    matched = postings.select("block", "share", "words", "sizes", "contexts").unionByName(fitted, allowMissingColumns=True)
    values = matched.repartition("share").sortWithinPartitions("block", "share").mapInPandas(scored, "block long, share int, totals binary, scores binary")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add the values of each share, which follow its uses, to the documents of the block."""
        for block, rows in groupby(_rows(batches), lambda row: row.block):
            sums, held = np.zeros((3, BLOCK_DOCS)), 0
            for uses, value in zip(rows, rows):
                slot, count, spread, total = map(unpacked, (uses.slots, uses.counts, uses.spread, value.totals))
                base, sizes = np.log10((total + 0.5) / (n + 0.5 * (v + 1))), unpacked(uses.sizes)
                for k, by_pair in enumerate((np.repeat(total > 0, sizes), np.repeat(base, sizes), 1 - unpacked(value.scores) / 1e6)):
                    more = np.bincount(slot, np.repeat(by_pair, spread) * count)
                    sums[k, : len(more)] += more
                held = max(held, len(more))  # every document has its end, so no slot before the last is free
            yield pd.DataFrame({"block": block, "slot": np.arange(held), "n_known": sums[0, :held], "base": sums[1, :held], "score": sums[2, :held]})

    both = postings.select("block", "share", "sizes", "spread", "slots", "counts").unionByName(values, allowMissingColumns=True)
    sums = both.repartition("block").sortWithinPartitions("block", "share", F.isnotnull("scores")).mapInPandas(
        summed, "block long, slot int, n_known double, base double, score double")
    return listed.join(sums, ["block", "slot"]).select(
        F.col("doc.id").alias(id_col), "doc.held_out", "doc.n_tokens", F.col("n_known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")

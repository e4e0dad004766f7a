"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer can't match a run of white space of any length; such runs are cut.
LONG_BLANK = re.compile(r"(\s{10000})")
LENGTHS = (512, 1024, 2048, 4096, 8192)
SEQUENCE_COST = 64.0  # what a sequence costs besides its tokens, in tokens
POOL = 20_000  # pieces packed together

PLACES = "sequence_id long, capacity int, place int, {id} {kind}, first_token long, n_tokens int"


class TokenCounter:
    """Counts the tokens of a text. Runs of over 10,000 white space characters are
    tokenised in parts of that length."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str | None) -> int:
        return sum(len(self.encoding.encode_ordinary(part)) for part in LONG_BLANK.split(text or ""))


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: float = SEQUENCE_COST) -> list[tuple[int, int]]:
    """Place pieces of the given sizes into sequences: per piece, the number of
    its sequence and that sequence's length.

    Pieces go in by falling size, each into the open sequence it fills best. If
    it fits none, a sequence opens at the length that costs least per token it
    can still be filled with. At the end each sequence shrinks to the shortest
    permitted length that holds its contents.
    """
    lengths = tuple(sorted(lengths))
    rooms: list[tuple[int, int]] = []  # free tokens and number of each open sequence
    placed, filled, left = [0] * len(sizes), [], sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: ((n + cost) / max(1, min(n, left)), n))
            number = len(filled)
            filled.append(0)
        placed[i], filled[number] = number, filled[number] + size
        left -= size
        if room > size:
            insort(rooms, (room - size, number))
    final = [next(n for n in lengths if n >= f) for f in filled]
    return [(number, final[number]) for number in placed]


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   lengths: tuple[int, ...] = LENGTHS, cost: float = SEQUENCE_COST) -> DataFrame:
    """Where each document goes: ``sequence_id``, its ``capacity`` in tokens, the
    piece's ``place`` in it, the document's id, and the piece's ``first_token`` and
    ``n_tokens``. ``vocabulary`` is the path of a byte-pair rank file.

    A document longer than the longest sequence is cut into full sequences and a
    rest. Pieces are packed in pools of about 20,000 where they lie, without a shuffle,
    so memory stays bounded and a lost task is repeated alike. A document without
    tokens (NULL or empty text) gets one piece of no tokens. Repeated rows are
    packed each; other columns are not read.
    """
    longest, kind = max(lengths), docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, pool, opened = TokenCounter(shared.value), [], 0

        def close() -> pd.DataFrame:
            nonlocal opened
            spots = pack([n for _, _, _, n in pool], lengths, cost)
            out = pd.DataFrame(
                [(part << 33 | (opened + s), c, i, f, n) for (part, i, f, n), (s, c) in zip(pool, spots)],
                columns=["sequence_id", "capacity", id_col, "first_token", "n_tokens"])
            out.insert(2, "place", out.groupby("sequence_id").cumcount())
            opened += 1 + max(s for s, _ in spots)
            pool.clear()
            return out

        for batch in batches:
            for part, doc, text in zip(batch["part"], batch["id"].astype(object), batch["text"]):
                n = count(text)
                doc = None if pd.isna(doc) else doc
                pool += [(part, doc, f, min(longest, n - f)) for f in range(0, max(n, 1), longest)]
                if len(pool) >= POOL:
                    yield close()
        if pool:
            yield close()

    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(packed, PLACES.format(id=f"`{id_col}`", kind=kind))

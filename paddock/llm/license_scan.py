"""License notices in documents, exact phrases and notices with small errors.

A notice with at most k errors, cut into k + 1 pieces, has one piece without an
error. The pieces are searched for exactly; around each one found, the regex
library matches the whole notice with bounded errors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short phrases that name a license on their own.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Short notices and the license each stands for.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under the creative commons attribution": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "free and unencumbered software released into the public domain": "unlicense",
    "permission is hereby granted free of charge to any person": "mit",
}
LETTERS_PER_ERROR = 12
CHARACTER_BYTES = 4  # of UTF-8, at most

# Everything but ASCII digits and letters and non-ASCII characters separates words.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
FOUND = "struct<n_words: long, exact: array<struct<label: string, first_word: long, last_word: long>>, fuzzy: array<struct<label: string, first_word: long, last_word: long, errors: int>>>"


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _closest(found: set[tuple]) -> list[tuple]:
    """Notices that differ little match the same words; only those with the fewest errors stay."""
    ordered = sorted(found, key=lambda f: f[1])
    firsts, reach = [f[1] for f in ordered], max((f[2] - f[1] for f in ordered), default=0)
    near = lambda f: ordered[bisect_left(firsts, f[1] - reach) : bisect_right(firsts, f[2])]
    return [f for f in ordered if not any(g[3] < f[3] and f[1] <= g[2] for g in near(f))]


class NoticeFinder:
    """Finds phrases exactly and notices with up to one error per 12 letters."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self.phrases = [(f" {p} ".encode(), label, p.count(" ")) for p, label in phrases.items()]
        self.notices = []
        for notice, label in notices.items():
            errors = len(notice) // LETTERS_PER_ERROR
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            seeds = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
            self.notices.append((label, len(notice), errors, seeds, regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")))

    def find(self, text: str | None) -> dict:
        words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
        line = b" %s " % b" ".join(words)
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
        before = lambda at: int(np.searchsorted(spaces, at))  # spaces before a place, so the number of its word
        exact = [(label, n := before(at), n + more) for p, label, more in self.phrases for at in _places(line, p)]
        fuzzy = set()
        for label, length, errors, seeds, pattern in self.notices:
            done = -length  # a notice that lost letters can seem to begin before the text
            for at in sorted({p - offset for seed, offset in seeds for p in _places(line, seed)}):
                if at < done:
                    continue
                # Every error can put in a whole character, before the piece found and behind it.
                low = max(0, at - (CHARACTER_BYTES + 1) * errors)
                near = line[low : at + length + (CHARACTER_BYTES + 1) * errors].decode("utf-8", "replace")
                if match := pattern.search(near):
                    first = before(low) + near.count(" ", 0, match.start() + 1) - 1
                    last = first + match.group().strip().count(" ")
                    fuzzy.add((label, max(0, first), min(last, len(words) - 1), sum(match.fuzzy_counts)))
                    done = at + length // 2
        fuzzy = _closest(fuzzy)
        return {"n_words": len(words), "exact": sorted(exact, key=lambda x: (x[1], x[0])), "fuzzy": sorted(fuzzy, key=lambda x: (x[1], x[0]))}


def notices_column(text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """Per text: the number of words, the ``exact`` phrases and the ``fuzzy`` notices
    with their labels and first and last words. NULL and empty texts have none."""

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(phrases, notices)
        for texts in batches:
            yield pd.DataFrame([finder.find(t) for t in texts], columns=["n_words", "exact", "fuzzy"])

    return found(F.col(text_col))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``exact`` and ``fuzzy``."""
    return docs.select(F.col(id_col), notices_column(text_col).alias("found")).select(id_col, "found.*")

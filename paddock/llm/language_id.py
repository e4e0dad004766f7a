"""Language identification by unigram models over word pieces.

Each language has its own probabilities of the pieces of one fixed, public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, from a forward pass; a text's is the product over its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

UNKNOWN = "und"
LETTERS_AT_ONCE = 200_000  # bounds the memory for words scored together
KNOWN_WORDS = 200_000
LEAST_DOCS = 50  # of each language, if it has as many, however many languages there are
# White space, ASCII signs and digits separate words.
_SEPARATORS = {c: " " for c in range(128) if not chr(c).isalpha()}
_ASCII_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[str]:
    """A text's words in lower case; runs without any letter are left out."""
    return [w for w in (text or "").lower().translate(_SEPARATORS).split() if w.isascii() or any(map(str.isalpha, w))]


def stretches_of(text: str | None) -> list[bytes]:
    """A text cut at ASCII separators alone. ``words_of`` the stretches are those of
    the text, but cutting bytes is many times faster."""
    return (text or "").encode("utf-8", "replace").translate(_ASCII_LETTERS).split()


def _letters(strings: list[str]) -> np.ndarray:
    """Strings of one length as code points: [position, string]."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), dtype=np.uint32).reshape(len(strings), -1).T.astype(np.uint64)


def _extended(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """64-bit hashes of strings that grow by one letter each, at their beginning."""
    mixed = (hashes ^ letters) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def _same_length(words: Iterable[str]) -> Iterator[list[str]]:
    """The words in lists of one length each, of about ``LETTERS_AT_ONCE`` letters at most."""
    by_length = defaultdict(list)
    for w in words:
        by_length[len(w)].append(w)
    for length, members in by_length.items():
        many = max(1, LETTERS_AT_ONCE // length)
        yield from (members[at : at + many] for at in range(0, len(members), many))


@dataclass
class LanguageModel:
    """``pieces`` gives each piece its column in ``chances`` (languages by pieces);
    the last column is for a character outside the vocabulary.

    Chances of a word's beginnings shrink with every letter, so only their ratios are
    kept: words of any length are summed over all their segmentations."""

    languages: list[str]
    priors: np.ndarray
    pieces: dict[str, int]
    chances: np.ndarray

    def __post_init__(self):
        by_length = defaultdict(list)
        for piece in self.pieces:
            by_length[len(piece)].append(piece)
        self.longest = max(by_length, default=1)
        self.hashes = {}  # by piece length: sorted hashes and the pieces' columns
        for length, pieces in by_length.items():
            hashes = np.zeros(len(pieces), dtype=np.uint64)
            for letters in _letters(pieces)[::-1]:
                hashes = _extended(hashes, letters)
            order = np.argsort(hashes)
            self.hashes[length] = hashes[order], np.array([self.pieces[p] for p in pieces], dtype=np.int32)[order]

    def _pieces_ending(self, letters: np.ndarray, low: int, high: int) -> np.ndarray:
        """Column of the piece that ends with each letter from ``low`` to ``high``:
        [letter, piece length - 1, word]. The column after the last one means none."""
        out = np.full((high - low, min(high, self.longest), letters.shape[1]), len(self.pieces) + 1, dtype=np.int32)
        hashes = np.zeros((high - low, letters.shape[1]), dtype=np.uint64)
        for n in range(out.shape[1]):
            first = max(0, n - low)  # letters before it have too few in front of them
            hashes[first:] = _extended(hashes[first:], letters[low + first - n : high - n])
            if n + 1 in self.hashes:
                known, columns = self.hashes[n + 1]
                at = np.minimum(np.searchsorted(known, hashes[first:]), len(known) - 1)
                out[first:, n] = np.where(known[at] == hashes[first:], columns[at], len(self.pieces) + 1)
        single = out[:, 0]
        single[single > len(self.pieces)] = len(self.pieces)
        return out

    def _growth(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per letter of words of one length: the pieces that end there, the chance of each
        such piece as the last one, and the sum of these: [(piece length - 1,) word, language].
        Chances are relative to that of the beginning before the letter."""
        letters, table = _letters(words), np.vstack([self.chances.T, np.zeros(len(self.languages))])
        before = np.ones((1, len(words), len(self.languages)))
        step = max(1, LETTERS_AT_ONCE // len(words))
        for low in range(0, len(letters), step):
            for ending in self._pieces_ending(letters, low, min(low + step, len(letters))):
                ending = ending[: len(before)]
                parts = before * table[ending]
                grown = parts.sum(axis=0)
                yield ending, parts, grown
                before = np.concatenate([np.ones_like(before[:1]), before[: self.longest - 1] / grown])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        scores = {}
        for some in _same_length(dict.fromkeys(words)):
            scores.update(zip(some, sum(np.log(grown) for _, _, grown in self._growth(some))))
        return np.array([scores[w] for w in words]).reshape(len(words), len(self.languages))

    def stretch_scores(self, stretches: list[bytes]) -> np.ndarray:
        """Log-probability of each stretch in each language, and its number of words."""
        words = [words_of(s.decode("utf-8")) for s in stretches]
        out = np.zeros((len(words), len(self.languages) + 1))
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        np.add.at(out[:, :-1], owner, self.word_scores([w for some in words for w in some]))
        np.add.at(out[:, -1], owner, 1)
        return out

    def refit(self, counts: dict[str, np.ndarray]) -> None:
        """One step of expectation-maximisation: expected uses of each piece over
        all segmentations of the counted words become its new chance."""
        uses = np.full_like(self.chances, 1e-2)
        for words in _same_length(counts):
            # Backwards from the words' ends: how often a cut falls before each letter,
            # shared out among the pieces that can end there.
            steps = [(ending, parts / grown) for ending, parts, grown in self._growth(words)]
            cuts = np.zeros((len(steps) + 1, len(words), len(self.languages)))
            cuts[-1] = np.stack([counts[w] for w in words])
            for end in range(len(steps), 0, -1):
                ending, shares = steps.pop()
                used = shares * cuts[end]
                cuts[end - len(used) : end] += used[::-1]
                for k in range(len(self.languages)):
                    uses[k] += np.bincount(ending.ravel(), used[:, :, k].ravel(), uses.shape[1] + 1)[:-1]
        self.chances = uses / uses.sum(axis=1, keepdims=True)


def _docs_per_language(counts: list[int], max_docs: int) -> int:
    """The most rows of one language that keep all within ``max_docs``: rare
    languages are taken whole and leave their room to the others."""
    room, each = max_docs, max_docs
    for k, n in enumerate(sorted(counts)):
        each = room // (len(counts) - k)
        if n > each:
            break
        room -= n
    return max(LEAST_DOCS, each)


def train_languages(docs: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang",
                    max_docs: int = 8000, words_per_language: int = 20_000, rounds: int = 4) -> LanguageModel:
    """Learn from the rows with a text and a language.

    At most about ``max_docs`` rows are used, picked from each language by a hash of
    the text; rare languages are taken whole, so none is missing. Of each language the
    ``words_per_language`` most frequent words are used. ``vocabulary`` is
    the path of a sentencepiece model, of which only the list of pieces is used.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    key = F.xxhash64("text")
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min(key).alias("least")), "languages")
    totals = {r.lang: r.n for r in sizes.collect()}
    parts = F.ceil(F.col("n") / _docs_per_language([*totals.values()], max_docs))
    # The least hash is always taken, or a language of few different texts could go missing.
    picked = (F.pmod(key, parts) == 0) | (key == F.col("least"))
    sample = stored(labelled.join(F.broadcast(sizes), "lang").where(picked).select("lang", "text"), "sample")
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x40\x5B-\x60\x7B-\x7F\s]+")).alias("word"))
    counts = words.where(r"word rlike '[\\p{L}]'").groupBy("lang", "word").agg(F.count("*").alias("n"))
    languages = sorted(totals)
    seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    counts = stored(counts, "word-counts")
    for k, lang in enumerate(languages):
        for r in counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "word").limit(words_per_language).collect():
            seen[r.word][k] += r.n
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    names = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
    pieces = {p: i for i, p in enumerate(sorted(p for p in names if words_of(p) == [p]))}
    priors = np.log(np.array([totals[k] for k in languages], dtype=float) / max(1, sum(totals.values())))
    fitted = LanguageModel(languages, priors, pieces, np.full((len(languages), len(pieces) + 1), 1 / (len(pieces) + 1)))
    for _ in range(rounds if seen else 0):
        fitted.refit(seen)
    return fitted


def language_column(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """``struct<language, score>`` per text: the likeliest language and its
    probability. ``und`` with score 0 for a text that is NULL or has no letter, or
    when no language was learnt."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<language: string, score: double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        # Per stretch: its score in each language and its number of words.
        known, table = {}, np.zeros((0, len(fitted.languages) + 1))
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                split = [stretches_of(t) if fitted.languages else [] for t in texts.iloc[at : at + 500]]
                if len(known) > KNOWN_WORDS:
                    known, table = {}, table[:0]
                if new := list(set().union(*split) - known.keys()):
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    table = np.vstack([table, fitted.stretch_scores(new)])
                for stretches in split:
                    uses = np.fromiter(map(known.__getitem__, stretches), dtype=np.int64, count=len(stretches))
                    *total, words = table[uses].sum(axis=0)
                    if not words:
                        rows.append((UNKNOWN, 0.0))
                        continue
                    total = fitted.priors + total
                    best = int(total.argmax())
                    rows.append((fitted.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["language", "score"])

    return identify(F.col(text_col))

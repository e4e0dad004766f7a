"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel of two words sums, over the three-letter subsequences they share, a
weight that decays with the letters skipped. An insult with letters inserted,
dropped or set apart by signs keeps most of its subsequences and so stays close
to the insult itself. The machine is trained in the space that landmark words
span (the Nyström approximation). As every kernel value is a sum over shared
subsequences, the trained machine folds into one weight per subsequence, and a
text is scored in one pass over its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

SPAN = 5  # a subsequence reaches over this many letters after its first
DECAY = 0.7
OFFSETS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]
TOP = 3  # a text is judged by this many of its words
CODES = 1 << 21  # three letter classes of seven bits


def letter_classes(text: str | None) -> np.ndarray:
    """Each letter as a class from 1 to 127, white space as 0; signs and digits are dropped.
    The letters of an alphabet lie close together, so each has a class of its own."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    latin = (points >= 97) & (points <= 122)
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    classes = np.where(latin, points - 96, np.where(blank, 0, 27 + points % 101)).astype(np.uint32)
    return classes[latin | blank | (points > 127)]


def join_spaced_letters(classes: np.ndarray) -> np.ndarray:
    """Drop the blanks inside runs of four or more single letters, as in ``x y z w``."""
    blank = np.concatenate([[True], classes == 0, [True]])
    single = ~blank[1:-1] & blank[:-2] & blank[2:]
    at = np.flatnonzero(single)
    if len(at) < 4:
        return classes
    linked = np.diff(at) == 2
    edges = np.flatnonzero(np.diff(np.concatenate([[0], linked.astype(np.int8), [0]])))
    drop = np.zeros(len(classes), dtype=bool)
    for first, last in zip(edges[::2], edges[1::2]):
        if last - first >= 3:
            drop[at[first] + 1 : at[last] : 2] = True
    return classes[~drop]


def word_sums(classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per word: the sum of ``weights`` over its subsequences, each decayed by its
    span, over the norm of the decay weights; words under three letters give 0."""
    inside = classes > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.float32)
    word = np.cumsum(~inside, dtype=np.int32)
    sums, norms = np.zeros(len(classes), dtype=np.float32), np.zeros(len(classes), dtype=np.float32)
    for a, b in OFFSETS:
        n = len(classes) - b
        if n <= 0:
            continue
        same = (word[:n] == word[b:]) & inside[:n]
        codes = (classes[:n] << 14) | (classes[a : a + n] << 7) | classes[b:]
        decay = np.float32(DECAY ** (b + 1))
        sums[:n] += weights[codes] * same * decay
        norms[:n] += same * (decay * decay)
    total, norm = np.add.reduceat(sums, starts), np.add.reduceat(norms, starts)
    return total / np.sqrt(np.maximum(norm, 1e-9))


def subsequences(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a word's subsequences and their normalised weights."""
    classes = letter_classes(word)
    codes = [(classes[: -b] << 14) | (classes[a : a + len(classes) - b] << 7) | classes[b:] for a, b in OFFSETS if b < len(classes)]
    decay = np.repeat([DECAY ** (b + 1) for _, b in OFFSETS if b < len(classes)], [len(c) for c in codes])
    return np.concatenate([*codes, []]).astype(np.int64), decay / np.sqrt(max(1e-9, float(decay @ decay)))


@dataclass
class ToxicityModel:
    """``weights`` per subsequence and ``bias`` of the machine, and the ``curve`` that
    turns a text's highest word values into a log-odds."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(CODES, dtype=np.float32))
    bias: float = 0.0
    curve: np.ndarray = field(default_factory=lambda: np.zeros(TOP + 1))

    def margins(self, text: str | None) -> np.ndarray:
        """The machine's values for the most toxic distinct words, highest first;
        clean values stand in for missing words."""
        values = np.unique(word_sums(join_spaced_letters(letter_classes(text)), self.weights))[-TOP:] + self.bias
        return np.clip(np.concatenate([values[::-1], np.full(TOP - len(values), -1.0)]), -1, 1)

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margins(text) @ self.curve[:-1] + self.curve[-1], -30, 30))))


def _hinge(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both classes
    weighing the same in total, by Newton steps on the examples inside the margin."""
    share = weights * np.where(labels > 0, 0.5 / weights[labels > 0].sum(), 0.5 / weights[labels < 0].sum())
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-9])
    w, before = np.zeros(x.shape[1]), None
    for _ in range(40):
        inside = labels * (x @ w) < 1
        if before is not None and (inside == before).all():
            break
        near, weight = x[inside], share[inside]
        step = np.linalg.solve((near * weight[:, None]).T @ near + penalty, near.T @ (weight * labels[inside]))
        w, before = step if before is None else (w + step) / 2, inside
    return w[:-1], float(w[-1])


def _logistic(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and intercept of a logistic curve, by Newton steps."""
    x = np.hstack([values, np.ones((len(values), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hess, x.T @ (p - labels) + 0.1 * w)
    return w


def _machine(bad: dict[str, int], good: list[str], landmarks: int) -> ToxicityModel:
    """Fit the machine on example words; the first of each kind serve as landmarks.
    A toxic word weighs as much as the documents it marks."""
    weights = np.array([*bad.values()] + [1] * len(good), dtype=float)
    bad = list(bad)
    words = {w: subsequences(w) for w in bad + good}
    marks = bad[: landmarks // 2] + good[: landmarks // 2]
    used = np.unique(np.concatenate([words[w][0] for w in marks]))
    place = np.full(CODES, len(used))
    place[used] = np.arange(len(used))
    base = np.zeros((len(used) + 1, len(marks)), dtype=np.float32)
    for k, w in enumerate(marks):
        np.add.at(base[:, k], place[words[w][0]], words[w][1])
    values, axes = np.linalg.eigh((base.T @ base).astype(np.float64))
    keep = values > 1e-4
    root = axes[:, keep] / np.sqrt(values[keep])
    # Only the subsequences that a word has add to its kernel values.
    features = np.stack([words[w][1] @ base[place[words[w][0]]] for w in bad + good]) @ root
    w, bias = _hinge(features, np.array([1.0] * len(bad) + [-1.0] * len(good)), weights)
    weights = np.zeros(CODES, dtype=np.float32)
    weights[used] = (base @ (root @ w))[:-1]
    return ToxicityModel(weights, bias)


def _word_values(model: ToxicityModel) -> Column:
    """The machine's value for each row of a column ``word`` of words made of letters."""

    @F.pandas_udf("double")
    def value(words: pd.Series) -> pd.Series:
        return pd.Series(word_sums(letter_classes(" ".join(words)), model.weights).astype("float64"))

    return value("word")


def _margins(model: ToxicityModel) -> Column:
    @F.pandas_udf("array<double>")
    def margins(texts: pd.Series) -> pd.Series:
        return pd.Series([model.margins(t) for t in texts])

    return margins("text")


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_docs: int = 12_000, landmarks: int = 600, rounds: int = 2) -> ToxicityModel:
    """Train on the texts whose id has a label.

    At most about ``max_docs`` labelled documents are used, picked by a hash of
    their id. A word is an example of toxic language when at least three
    documents hold it and nearly all of these are toxic. Examples of clean language are
    the words most common in clean documents and, after each round, the clean
    words that the machine took for toxic. Rows with a NULL id, text or label
    teach nothing; contradicting labels of one id both count. Without examples of
    both kinds every text scores the same.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("y")).distinct()
    parts = max(1, -(-known.count() // max_docs))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = stored(sample.join(F.broadcast(picked), "id"), "labelled")
    words = sample.select("y", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where("length(word) between 3 and 40").groupBy("word").agg(F.sum("y").alias("bad"), F.sum(1 - F.col("y")).alias("good"))
    counts = stored(counts, "words")
    top = counts.where("bad >= 3 and bad >= 8 * good").orderBy(F.desc(F.expr("bad - good")), "word").limit(600)
    bad = {r.word: r.bad - r.good for r in top.collect()}
    good = [r.word for r in counts.where("good > bad").orderBy(F.desc("good"), "word").limit(2000).collect()]
    if not bad or not good:
        return ToxicityModel()
    model = _machine(bad, good, landmarks)
    for _ in range(rounds):
        mistaken = counts.where("good > bad").select("word", _word_values(model).alias("value")).orderBy(F.desc("value"), "word").limit(1500)
        good = list(dict.fromkeys([r.word for r in mistaken.collect()] + good))
        model = _machine(bad, good, landmarks)
    pairs = sample.select("y", _margins(model).alias("margins")).toPandas()
    if pairs["y"].nunique() == 2:
        model.curve = _logistic(np.stack(pairs["margins"].to_list()), pairs["y"].to_numpy())
    return model


def toxicity_column(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is toxic. NULL, empty and
    letterless texts get the probability of a text without a toxic word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for texts in batches:
            yield pd.Series([fitted.probability(t) for t in texts], dtype="float64")

    return score(F.col(text_col))

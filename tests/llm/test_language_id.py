"""Segmentations counted one by one, and long words. All texts are made up for the tests."""

import random
from decimal import Decimal

import numpy as np

from paddock.llm.language_id import LanguageModel, language_column, train_languages
from paddock.llm.queries import vocabulary_file

LONG = "abcabcabcabc"
PIECES = {p: i for i, p in enumerate(["a", "b", "c", "ab", "bca", LONG[:9], LONG])}


def _model():
    chances = np.random.default_rng(3).random((2, len(PIECES) + 1))
    return LanguageModel(["x", "y"], np.zeros(2), PIECES, chances / chances.sum(axis=1, keepdims=True))


def _segmentations(word):
    """Every way to cut a word into pieces; other letters stand alone."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        piece = PIECES.get(word[:n], len(PIECES) if n == 1 else None)
        if piece is not None:
            yield from ([piece, *rest] for rest in _segmentations(word[n:]))


def test_scores_and_expected_uses_count_every_segmentation():
    model, words = _model(), {LONG: np.array([3.0, 0.0]), "abqca": np.array([1.0, 2.0]), "b": np.array([0.0, 5.0])}
    uses = np.full_like(model.chances, 1e-2)
    for word, times in words.items():
        for k in range(2):
            ways = [(cut, np.prod(model.chances[k, cut])) for cut in _segmentations(word)]
            total = sum(chance for _, chance in ways)
            assert np.isclose(model.word_scores([word])[0, k], np.log(total))
            for cut, chance in ways:
                np.add.at(uses[k], cut, times[k] * chance / total)
    model.refit(words)
    assert np.allclose(model.chances, uses / uses.sum(axis=1, keepdims=True))


def test_words_of_any_length_keep_all_segmentations():
    model = LanguageModel(["x"], np.zeros(1), {"a": 0, "aa": 1}, np.array([[0.01, 0.002, 0.988]]))
    last, whole = Decimal(1), Decimal("0.01")
    for _ in range(4999):
        last, whole = whole, Decimal("0.01") * whole + Decimal("0.002") * last
    assert np.isclose(model.word_scores(["a" * 5000])[0, 0], float(whole.ln()))


def test_languages_without_spaces_are_learnt(spark):
    rng = random.Random(8)
    lists = {"en": "the house garden water which through people always night would".split(),
             "fi": "talo puutarha vesi joka kautta ihmiset aina yöllä olisi minun".split()}
    texts = [("".join(rng.choices(words, k=40)), lang) for lang, words in lists.items() for _ in range(60)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    model = train_languages(spark.createDataFrame(texts[::2], docs.schema), vocabulary_file("piece_bpe_32k.model"))
    assert docs.where(language_column(docs, model)["language"] != docs["lang"]).count() == 0
    empty = train_languages(docs.limit(0), vocabulary_file("piece_bpe_32k.model"))
    assert {r[0] for r in docs.select(language_column(docs, empty)["language"]).collect()} == {"und"}

"""Spelling variants against a search that tries every edit of every word. All words are made up for the tests."""

import random
import re
import string
from collections import Counter

import pytest

from paddock.llm.spelling_variants import group_spelling_variants, nearest_words, word_counts

SCHEMA = "text string, word string, n string, start string"


def frame(spark, texts):
    return spark.createDataFrame([(t, "x", None, "y") for t in texts], SCHEMA).repartition(4)


def every_edit(counts, ratio):
    """Expected rows: word, form, root, n, n_near and form_n."""
    letters, found = sorted({c for w in counts for c in w}), {}
    for w, n in counts.items():
        near = {w[:i] + w[i + 1 :] for i in range(len(w))}
        near |= {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near = (near & counts.keys()) - {w}
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        found[w] = (best if best and counts[best] >= ratio * n else None, len(near))
    rows = set()
    for w, (form, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, counts[w], n_near, counts.get(form)))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_equals_trying_every_edit(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(1, 6))) for _ in range(500)] + ["aaaaa", "aaaa", "aaa"]
    texts = [" ".join(words[int(len(words) * rng.random() ** 4)] for _ in range(400)) for _ in range(12)]
    counts = Counter(w for t in texts for w in t.split())
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    found = [tuple(r) for r in group_spelling_variants(frame(spark, texts), least_length=3, least_count=2, ratio=2).collect()]
    assert len(found) == len(set(found)) and set(found) == every_edit(counts, 2)


def test_words_are_runs_of_letters(spark):
    texts = [None, "", " 12 --", "Été été ÉTÉ", "don't", "a" * 30_000, "x1y X", "x1y X"]
    expected = Counter(r.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(map(tuple, word_counts(frame(spark, texts)).collect())) == expected
    assert group_spelling_variants(frame(spark, [])).count() == group_spelling_variants(frame(spark, [None])).count() == 0
    with pytest.raises(ValueError):
        group_spelling_variants(frame(spark, texts), ratio=1)


def test_ties_go_to_the_first_word(spark):
    words = spark.createDataFrame([("color", 9), ("colors", 9), ("coloru", 9), ("colour", 3), ("far", 50)], "word string, n long")
    found = {r.word: (r.n_near, r.near, r.near_n) for r in nearest_words(words).collect()}
    assert found == {"color": (3, "colors", 9), "colors": (2, "color", 9), "coloru": (2, "color", 9), "colour": (1, "color", 9)}

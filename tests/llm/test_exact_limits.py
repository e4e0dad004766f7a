"""Edits and sizes at the edge of what the operators promise. All texts and vectors are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from paddock.llm.license_scan import LETTERS_PER_ERROR, NOTICES, NoticeFinder
from paddock.llm.vector_search import search


def test_every_allowed_edit_of_a_notice_is_found():
    rng, finder = random.Random(5), NoticeFinder()
    for i in range(600):
        notice = rng.choice(list(NOTICES))
        letters = list(notice)
        for _ in range(len(notice) // LETTERS_PER_ERROR):  # characters of one to four bytes
            at, kind = rng.randrange(len(letters)), rng.randrange(3)
            letters[at] = [letters[at] + rng.choice("x’é😀"), rng.choice("x’é😀"), ""][kind]
        edited = "".join(letters)
        if edited != " ".join(edited.split()):
            continue  # a word was left out whole, so its space goes too: one more error
        text = "é’ words " * rng.randrange(9) + edited + " more’ words" * rng.randrange(9)
        assert NOTICES[notice] in {label for label, *_ in finder.find(text)["fuzzy"]}, edited
    curly = finder.find("licensed’ under’ the’ gnu general public license")
    assert [f[:3] for f in curly["fuzzy"]] == [("gpl", 0, 6)]


def test_texts_full_of_notices_take_no_longer_per_notice():
    notice = "released under the mit license"
    found = NoticeFinder().find(" ".join([notice] * 20_000))
    assert [f[:3] for f in found["fuzzy"]] == [("mit", 5 * i, 5 * i + 4) for i in range(20_000)]
    assert found["exact"] == [("mit", 5 * i + 3, 5 * i + 4) for i in range(20_000)]


def test_large_components_keep_their_exact_score(spark):
    rows = lambda *vectors: spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = search(rows([4e6, 1.0], [1.0, 0.0], [0.0, 4e6]), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 64 * 64 * 4_000_000), (2, 64 * 64 * 4_000_000)]
    with pytest.raises(ValueError):
        search(rows([1e9]), F.col("vec_id") == 0)

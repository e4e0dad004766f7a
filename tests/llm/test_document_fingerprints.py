"""Document fingerprints on made-up texts."""

import random

from pyspark.sql import functions as F

from paddock.llm.document_fingerprints import HASHES, band_lexicon, likeness, with_fingerprints

SCHEMA = "doc_id long, text string, own string, _own_0 string"


def texts(n, seed, length=120):
    """Texts over words of very different frequency, so that a band of them exists."""
    rng = random.Random(seed)
    return [" ".join(f"w{int(2000 * rng.random() ** 3)}" for _ in range(length)) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)


def test_lexicon_holds_the_words_of_the_band(spark):
    rows = texts(300, 1) + [None, "", "... !"]
    holders = {}
    for i, text in enumerate(rows):
        for word in set((text or "").split()):
            holders.setdefault(word, set()).add(i)
    expected = {w for w, docs in holders.items() if 303 / 64 <= len(docs) <= 303 / 8 and w.isalnum()}
    found = band_lexicon(frame(spark, enumerate(rows)), least_idf=3, most_idf=6)
    assert {w for slot in found for w in slot.split()} == expected != set()
    assert not any(band_lexicon(frame(spark, [])))


def test_edited_texts_stay_alike_and_others_do_not(spark):
    rows = texts(200, 2)
    other = texts(200, 3)
    cut = lambda text, share: text[: int(len(text) * share)]
    edited = [cut(a, 2 / 3) + " " + cut(b, 1 / 3) for a, b in zip(rows, other)]
    docs = spark.createDataFrame(list(enumerate(zip(rows, edited, other))), "id long, t struct<a: string, b: string, c: string>").select("id", "t.*")
    marked = with_fingerprints(docs, band_lexicon(docs, "a", 3, 7), x="a", y="b", z="c")
    assert marked.columns == ["id", "a", "b", "c", "x", "y", "z"]
    near, far = zip(*marked.select(likeness(F.col("x"), F.col("y")), likeness(F.col("x"), F.col("z"))).collect())
    assert all(0 <= v <= 1 for v in near + far)
    assert sum(a > b for a, b in zip(near, far)) >= 190
    assert sum(near) / 200 > 0.3 and sum(far) / 200 < 0.05


def test_odd_texts(spark):
    long = "x" * 50_000 + " 1 " * 20_000 + texts(1, 4, 20_000)[0]
    rows = [(1, None), (2, ""), (3, " \n"), (None, "Some words"), (4, "some, WORDS!"), (5, "some other words"), (6, long), (6, long)]
    marked = with_fingerprints(frame(spark, rows), band_lexicon(frame(spark, rows)), marks="text")
    found = {}
    for row in marked.collect():
        assert len(row.marks) == HASHES and (row.own, row["_own_0"]) == ("x", None)
        found.setdefault(row.doc_id, set()).add(tuple(row.marks))
    assert found[1] == found[2] == found[3] == {(None,) * HASHES}
    assert found[None] == found[4] != found[5]  # case and signs do not count
    assert len(found[6]) == 1
    a, b = F.lit(None).cast("array<bigint>"), F.array(F.lit(None).cast("bigint"))
    assert spark.range(1).select(likeness(b, b)).first()[0] == 1.0

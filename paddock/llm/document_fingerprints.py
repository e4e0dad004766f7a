"""Document fingerprints that survive edits (I-Match with randomised lexicons).

Very common words say little about a document, and very rare ones are often slips that
a copy lacks. Only words between the two count: those whose inverse document frequency
lies in a band. A fingerprint is a list of hashes, each of a document's sorted distinct
words in one random subset of that lexicon. An edit changes the subsets that hold a
word it touched and leaves the others. Subsets come in several sizes, so that some hold
about one word of a short document and others about one of a long document. Everything
here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSETS = 16  # of each size
SHARES = (8, 4, 4, 4, 4)  # the largest subsets hold an eighth of the lexicon, the next ones a quarter of that, ...
HASHES = 1 + SUBSETS * len(SHARES)  # the first one is of the whole lexicon
LEAST_SUBSETS = 6  # that must hold a word before smaller subsets are compared
SLOTS = 1 << 14


def _words(text: Column) -> Column:
    """The distinct lower-cased runs of letters and digits."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def band_lexicon(docs: DataFrame, text_col: str = "text", least_idf: float = 4.0, most_idf: float = 8.0) -> list[str]:
    """Words whose log2(documents / documents with the word) lies in the band, packed
    into ``SLOTS`` lists by their hash.

    All documents are counted; NULL texts hold no words. There are at most
    2^``most_idf`` times as many such words as a document has on average, however large
    the corpus is, so that the result fits on the driver. Without documents it is empty.
    """
    total = docs.count()
    uses = docs.select(F.explode(_words(F.col(text_col))).alias("word")).groupBy("word").count()
    band = uses.where(F.col("count").between(total / 2**most_idf, total / 2**least_idf))
    slots = [""] * SLOTS
    for row in band.groupBy(_slot(F.col("word")).alias("slot")).agg(F.array_join(F.array_sort(F.collect_list("word")), " ").alias("words")).toLocalIterator():
        slots[row["slot"]] = f" {row['words']} "
    return slots


def with_fingerprints(docs: DataFrame, lexicon: list[str], **texts: str) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``name="text column"``.

    A fingerprint is an array of ``HASHES`` hashes, NULL for a subset without a word of
    the text. A text without any word of the lexicon is known by all its words. Equal
    texts have equal fingerprints; NULL and empty texts have only NULLs. Rows and other
    columns stay as they are.
    """
    known = F.split(F.lit("|".join(lexicon)), r"\|")
    in_band = lambda w: F.contains(F.element_at(known, _slot(w) + 1), F.concat(F.lit(" "), w, F.lit(" ")))
    hashes = lambda words: F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    part = lambda terms, seed, share: F.filter(terms, lambda term: F.pmod(F.xxhash64(term, seed), F.lit(share)) == 0)
    digest = lambda terms: F.when(F.size(terms) > 0, F.xxhash64(terms))
    steps = lambda name: [f"_{name}_{i}" for i in range(len(SHARES) + 2)]
    for name, text in texts.items():
        # Each step is a column of its own that two later ones read, so that Spark works it out once.
        words, lexical, *sizes = steps(name)
        docs = docs.withColumn(words, _words(F.col(text))).withColumn(lexical, F.filter(words, in_band))
        docs = docs.withColumn(lexical, hashes(F.when(F.size(lexical) > 0, F.col(lexical)).otherwise(F.col(words))))
        docs = docs.withColumn(sizes[0], F.transform(F.sequence(F.lit(1), F.lit(SUBSETS)), lambda seed: part(lexical, seed, SHARES[0])))
        for larger, smaller, share in zip(sizes, sizes[1:], SHARES[1:]):
            first_seed = 1 + SUBSETS * sizes.index(smaller)
            docs = docs.withColumn(smaller, F.transform(larger, lambda terms, i: part(terms, i + first_seed, share)))
        docs = docs.withColumn(name, F.concat(F.array(digest(F.col(lexical))), *[F.transform(c, digest) for c in sizes])).drop(*steps(name))
    return docs


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among
    subsets of one size, for the size at which it is greatest. Equal ones have 1."""
    pairs = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False)).cast("int")))
    values = lambda size: F.filter(F.slice(pairs, 2 + SUBSETS * size, SUBSETS), lambda p: p.isNotNull())
    least = lambda size: 1 if size == 0 else LEAST_SUBSETS
    share = lambda size: F.aggregate(values(size), F.struct(F.lit(0).alias("same"), F.lit(0).alias("all")),
                                     lambda s, p: F.struct((s["same"] + p).alias("same"), (s["all"] + 1).alias("all")),
                                     lambda s: F.when(s["all"] >= least(size), s["same"] / s["all"]).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(*map(share, range(len(SHARES)))))

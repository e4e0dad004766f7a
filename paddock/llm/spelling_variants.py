"""Spelling variants of words: pairs that differ by one inserted, deleted or replaced letter.

Every word gets an end mark and is written out in all its rotations (a permuterm index).
A rotation that ends in the edited letter reads the same without it in both words: a
replaced letter leaves two equal beginnings, an inserted one a beginning that is the whole
rotation of the shorter word. In sorted order these stand together, so one scan over each
group of equal beginnings finds all neighbours. A group holds at most one word per letter
of the alphabet, and one more.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "$"  # sorts apart from all letters


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``word`` and its number of uses ``n``: maximal runs of letters, A-Z lower-cased.

    NULL and empty texts hold no words; repeated rows count each time."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(letters), F.lit(0))).alias("run")).groupBy("run").count()
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.groupBy(lower.alias("word")).agg(F.sum("count").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of all words: ``start`` is the rotation (``whole``), or what comes
    before its last letter. ``first`` tells whether that letter begins a run of equal ones;
    leaving out any other one of the run gives the same shorter word again."""
    marked, at = F.concat("word", F.lit(END)), F.col("at")
    turned = lambda left_out: F.concat(F.substring(marked, at + 1, F.length(marked)), F.substring(marked, F.lit(1), at - left_out))
    first = (at == 1) | (F.substring("word", at, F.lit(1)) != F.substring("word", at - 1, F.lit(1)))
    entry = lambda left_out, whole, first: F.struct(turned(left_out).alias("start"), F.lit(whole).alias("whole"), first.alias("first"))
    both = F.when(at > 0, F.array(entry(0, True, F.lit(False)), entry(1, False, first))).otherwise(F.array(entry(0, True, F.lit(False))))
    places = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
    return places.select(F.struct((-F.col("n")).alias("rank"), "word").alias("entry"), F.inline(both))


def nearest_words(words: DataFrame) -> DataFrame:
    """Per word with neighbours: their number ``n_near``, and the most frequent one as
    ``near`` with its ``near_n`` (ties: the first in code-point order).

    ``words`` holds every ``word`` once, with its number of uses ``n``."""
    group = Window.partitionBy("start")
    least = lambda condition: F.min(F.when(condition, F.col("entry"))).over(group)
    shorter, cut, opens = F.col("whole"), ~F.col("whole"), F.col("first")
    scanned = _rotations(words).withColumns({
        "best": least(cut), "short": least(shorter), "longer": least(opens),
        "n_cut": F.count_if(cut).over(group), "n_longer": F.count_if(opens).over(group)})
    scanned = scanned.withColumn("second", least(cut & (F.col("entry") != F.col("best"))))
    replaced = F.when(F.col("entry") == F.col("best"), F.col("second")).otherwise(F.col("best"))
    found = scanned.select(
        "entry.word", F.when(shorter, F.col("longer")).otherwise(F.least(replaced, F.when(opens, F.col("short")))).alias("near"),
        F.when(shorter, F.col("n_longer")).otherwise(F.col("n_cut") - 1 + (opens & F.col("short").isNotNull()).cast("int")).alias("n"))
    near = found.where("n > 0").groupBy("word").agg(F.sum("n").alias("n_near"), F.min("near").alias("near"))
    return near.select("word", "n_near", F.col("near.word").alias("near"), (-F.col("near.rank")).alias("near_n"))


def _roots(forms: DataFrame, most_steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the part of
    the chains that is done."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(most_steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def group_spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of ``docs`` with the form that it is a variant of.

    A word's ``form`` is its most frequent neighbour, if that is used at least ``ratio``
    times as often; ``root`` follows the forms to the last one (the word itself if it has
    no form). Columns: ``word``, ``form``, ``root``, ``n``, ``n_near`` (neighbours),
    ``form_n``. Words shorter than ``least_length`` or used less than ``least_count`` times
    are left out, also as neighbours. An empty table gives no rows; other columns are not read.
    """
    if ratio < 2:
        raise ValueError("a form must be used at least twice as often as its variants")
    words = stored(word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    named = stored(words.join(nearest_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    most = named.agg(F.max("n")).first()[0] or 1
    # Every step along a chain multiplies the number of uses by the ratio.
    roots = _roots(named.where("form is not null"), int(math.log(most, ratio)) + 1)
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Small checks of the text operators. All texts, names and numbers are made up for the tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.decontamination import BenchmarkIndex, find_leaks, without_leaks
from paddock.llm.language_id import LanguageModel, language_column, train_languages
from paddock.llm.language_model import score_documents
from paddock.llm.license_scan import find_notices
from paddock.llm.packing import pack, pack_documents
from paddock.llm.personal_data import find_personal_data, mask_personal_data
from paddock.llm.queries import vocabulary_file
from paddock.llm.sharding import shuffle_into_shards
from paddock.llm.toxicity import letter_classes, subsequences, toxicity_column, train_toxicity
from paddock.llm.vector_search import search
from paddock.sources.store import work_root

# Extra columns whose names the operators also use inside.
SCHEMA = "doc_id long, text string, id string, row string, score string"
ODD = [(1, None, "a", "b", "c"), (2, "", None, None, None), (3, " \n\t", "a", "b", "c"), (None, "some words here", "a", "b", "c"),
       (4, "same text", "a", "b", "c"), (4, "same text", "a", "b", "c"), (5, "x" * 50_000 + " 1 " * 5_000, "a", "b", "c")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


def test_leaks_are_found_with_small_edits_and_clean_texts_left(spark, odd_docs):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    item = words(60)
    edited = item[:30] + ["new"] + item[31:]
    other = item[:15] + words(45)
    docs = [(10, " ".join(words(80) + item + words(9)).upper(), "", "", ""), (11, " ".join(words(5) + edited), "", "", ""),
            (12, " ".join(words(50) + other), "", "", ""), (13, "of a few", "", "", "")]
    docs = spark.createDataFrame(docs, SCHEMA).union(odd_docs)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "A few"), (None, "same text")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.last_word, round(r.similarity, 3)) for r in find_leaks(docs, items).collect()}
    assert found == {(10, 1): (80, 139, 1.0), (11, 1): (5, 64, round(51 / 61, 3)), (13, 4): (1, 2, 1.0), (4, None): (0, 1, 1.0)}
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(ODD) + 1 - 2  # two rows hold the item without an id
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_long_items_are_found_when_their_end_is_replaced():
    rng = random.Random(4)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(300))) for i in range(20)]
    index = BenchmarkIndex(items)
    for i, text in items:
        start = text.split()[:270]
        for end in ([f"new{k}" for k in range(30)], ["new"] * 30):
            assert [found[0] for found in index.leaks(" ".join(start + end))] == [i]


def test_packing_holds_every_token_once(spark, odd_docs):
    rng = random.Random(1)
    sizes = [rng.randint(0, 100) for _ in range(500)]
    spots, filled = pack(sizes, (32, 64, 100)), Counter()
    for size, (number, _) in zip(sizes, spots):
        filled[number] += size
    for number, capacity in set(spots):
        assert filled[number] <= capacity == next(c for c in (32, 64, 100) if c >= filled[number])
    rows = pack_documents(odd_docs, vocabulary_file("byte_bpe_50k.tiktoken"), lengths=(64, 256)).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5, None}
    pieces = sorted((r.first_token, r.n_tokens) for r in rows if r.doc_id == 5)
    assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and len(pieces) > 10


def test_texts_without_tokens_are_packed(spark):
    assert pack([0, 0]) == [(0, 512), (0, 512)] and pack([512, 0]) == [(0, 512), (1, 512)]
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "")], "doc_id long, text string").coalesce(1)
    rows = pack_documents(empty, vocabulary_file("byte_bpe_50k.tiktoken")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.capacity) for r in rows) == [(1, 0, 512), (2, 0, 512), (3, 0, 512)]


def test_shards_hold_every_row_once_in_gapless_slots(odd_docs):
    placed = shuffle_into_shards(odd_docs, shards=3, bucket_bytes=40_000).collect()
    assert Counter(tuple(r.row) for r in placed) == Counter(ODD)
    slots = Counter(r.shard for r in placed)
    assert max(slots.values()) - min(slots.values()) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, i) for s, n in slots.items() for i in range(n)}
    assert shuffle_into_shards(odd_docs.limit(0)).count() == 0


def test_texts_stay_in_place_when_shards_are_dealt(spark, odd_docs):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the texts were many
    try:
        plan = shuffle_into_shards(odd_docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line] and "BroadcastHashJoin" in plan, plan


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-2, 3, 6) / 64) for i in range(90)]
    rows = [(i, v.tolist()) for i, v in vectors] + [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0])]
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=7).collect()
    whole = {i: np.floor(64 * v).astype(int) for i, v in vectors}
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_notices_with_errors_and_exact_phrases(spark, odd_docs):
    texts = ["Free. Released under the M1T Licence", "x MIT-License mit license", "licensed under CC BY-NC 4.0", "a license to thrill"]
    docs = spark.createDataFrame([(20 + i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA).union(odd_docs)
    found = {r.doc_id: r for r in find_notices(docs).collect()}
    assert [(f.label, f.first_word, f.last_word) for f in found[20].fuzzy] == [("mit", 1, 5)] and not found[20].exact
    assert [(e.label, e.first_word) for e in found[21].exact] == [("mit", 1), ("mit", 3)]
    assert [f.label for f in found[22].fuzzy] == ["cc-by-nc"]
    assert found[23].n_words == 4 and not found[23].fuzzy and found[1].n_words == found[3].n_words == 0


def test_word_probability_sums_all_segmentations():
    model = LanguageModel(["x"], np.zeros(1), {"a": 0, "b": 1, "ab": 2}, np.array([[0.3, 0.2, 0.4, 0.1]]))
    a, b, ab, other = model.chances[0]
    expected = [a * b * a + ab * a, a * other]
    assert np.allclose(np.exp(model.word_scores(["aba", "aq"]))[:, 0], expected)


def test_languages_of_held_out_texts(spark, odd_docs, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = train_languages(docs.where("doc_id % 2 = 0"), vocabulary_file("piece_bpe_32k.model"), max_docs=400)
    tested = docs.where("doc_id % 2 = 1").select("lang", language_column(docs, model).alias("f")).collect()
    assert np.mean([r.lang == r.f.language for r in tested]) > 0.97
    odd = {r.doc_id: r.f for r in odd_docs.select("doc_id", language_column(odd_docs, model).alias("f")).collect()}
    assert {odd[i].language for i in (1, 2, 3)} == {"und"} and all(0 <= f.score <= 1 for f in odd.values())


def test_rare_languages_are_learnt_from_large_tables(spark):
    common = [(f"the house and the garden of number {i}", "en") for i in range(3000)]
    rare = [(f"talo ja puutarha numero {i}", "fi") for i in range(3)]
    docs = spark.createDataFrame(common + rare, "text string, lang string")
    model = train_languages(docs, vocabulary_file("piece_bpe_32k.model"), max_docs=100)
    assert model.languages == ["en", "fi"] and np.allclose(np.exp(model.priors), [3000 / 3003, 3 / 3003])
    assert docs.where("lang = 'fi'").select(language_column(docs, model).alias("f")).where("f.language = 'fi'").count() == 3


def test_toxic_texts_score_higher_even_with_signs_inside(spark, odd_docs, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    model = train_toxicity(docs, labels)
    assert model.probability("you idiot and moron") > model.probability("the end of the story")
    assert np.allclose(model.margins("an i.d.i.o.t"), model.margins("an i d i o t")) and model.margins("idiot")[0] > model.margins("story")[0]
    scores = odd_docs.select(toxicity_column(odd_docs, model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in scores)
    assert train_toxicity(docs, labels.limit(0)).probability("anything") == 0.5


def test_context_reveals_identifiers_of_unknown_form(spark, odd_docs):
    known = [(30 + i, f"é write my card: 411111111111111{i} now", "", "", "") for i in range(10)]
    texts = [*known, (50, "é my card: 77-88-99-AB ok", "", "", ""), (51, "seen 77-88-99-AB again", "", "", ""), (52, "no 12345678 here", "", "", ""),
             (53, "mail a@b.co and a@b.c+d@e.fg or +1 (555) 555-0000 at 1.2.3.4 not 1.2.3.400", "", "", "")]
    docs = spark.createDataFrame(texts, SCHEMA).union(odd_docs)
    found = {r.doc_id: r for r in find_personal_data(docs, least_seeds=1, confidence=0.05).collect()}
    text = texts[-1][1]
    assert [(s.kind, text[s.start : s.end]) for s in found[53].spans] == [
        ("email", "a@b.co"), ("email", "a@b.c"), ("email", "+d@e.fg"), ("phone", "+1 (555) 555-0000"), ("ip", "1.2.3.4")]
    assert [s.kind for s in found[50].more] == [s.kind for s in found[51].more] == ["identifier"] and not found[52].more
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, least_seeds=1, confidence=0.05).collect()}
    assert masked[51] == "seen [IDENTIFIER] again" and masked[1] is None
    assert re.fullmatch(r"mail \[EMAIL\] and \[EMAIL\]\[EMAIL\] or \[PHONE\] at \[IP\] not 1.2.3.400", masked[53])


def test_letters_of_other_alphabets_stay_distinct():
    for alphabet in ("абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "אבגדהוזחטיכלמנסעפצקרשת"):
        assert len(set(letter_classes(alphabet).tolist())) == len(alphabet)
    assert not set(subsequences("абвгд")[0]) & set(subsequences("ежзий")[0])


def test_contexts_are_learnt_from_mail_addresses_and_phone_numbers(spark):
    texts = [f"please mail me at user{i}@host{i}.org soon" for i in range(8)] + [f"my phone: +1 (743) 555-38{i}4 today" for i in range(8)]
    texts += ["please mail me at jane (at) host (dot) org soon", "wrote jane (at) host (dot) org, yes", "my phone: 555-3814 today", "soon today yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.more] for r in find_personal_data(docs).collect()}
    assert {i: m for i, m in more.items() if m} == {16: ["jane (at) host (dot) org"], 17: ["jane (at) host (dot) org"], 18: ["555-3814"]}
    assert {r.text for r in mask_personal_data(docs).where("doc_id >= 16").collect()} == {
        "please mail me at [IDENTIFIER] soon", "wrote [IDENTIFIER], yes", "my phone: [IDENTIFIER] today", "soon today yes"}


def test_language_model_beats_word_frequencies(spark, odd_docs, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = score_documents(docs, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    rows = score_documents(odd_docs, F.col("doc_id") == 5).collect()
    assert len(rows) == len(ODD) and all(r.score <= 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert score_documents(odd_docs.limit(0), F.lit(False)).count() == 0


def test_language_model_counts_exactly_without_a_row_per_word_pair(spark):
    rng = random.Random(5)
    texts = [" ".join(f"Word{int(rng.paretovariate(0.4)) % 50_000}" for _ in range(400)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    folder = Path(work_root(spark).removeprefix("file:")) / "paddock/llm"
    before = set(folder.glob("*"))
    rows = score_documents(docs, F.col("doc_id") % 4 == 1).collect()
    stored = sum(spark.read.parquet(str(new)).count() for new in set(folder.glob("*")) - before)
    tokens = [[*t.lower().split(), "end"] for t in texts]
    uses = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    n, v = uses.total(), len(uses)
    assert {(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {
        (i, i % 4 == 1, 401, sum(w in uses for w in t), n) for i, t in enumerate(tokens)}
    assert all(np.isclose(r.base_score, sum(np.log10((uses[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[r.doc_id])) for r in rows)
    assert stored < 5_000 < len({pair for t in tokens for pair in zip(t, t[1:])})


def test_language_model_scores_without_training_rows(spark):
    rows = score_documents(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (2, 1, 0, 0)}


def test_language_model_knows_word_order(spark):
    docs = [(i, "the grey cat sat on a warm mat") for i in range(30)] + [(100, "the grey cat sat on a warm mat"), (101, "mat a cat warm the on sat grey")]
    scores = {r.doc_id: r for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert scores[100].score > scores[101].score + 3 and np.isclose(scores[100].base_score, scores[101].base_score)
    assert scores[100].n_tokens == scores[101].n_known == 9

"""Personal data against plain Python patterns, and the share of hidden identifiers that
contexts bring back. All texts, addresses and numbers are made up for the tests."""

import random
import re

from paddock.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else None,
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a.b", "@", "x-1", ".", "..", "com", "10", "255", "256", "1.2.3.4", "+", "+1 (", ")", " ", "-", "555", "4111 1111 1111 1111", "é😀", "%", "0", "\n", "4111111111111111"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(1500)] + ["1 " * 20_000 + "+1 555 123 4567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_contexts_bring_back_hidden_identifiers(spark):
    """A third of the addresses is written in an unusual form, after the same few phrases."""
    rng = random.Random(9)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts, hidden = [], {}
    for i in range(600):
        name, phrase = f"n{rng.randrange(10**6)}", rng.choice(["write to me:", "my address is", "mail goes to"])
        hidden[i] = f"{name}(at)host{i % 7}" if i % 3 == 0 else None
        texts.append(f"{prose(30)} {phrase} {hidden[i] or name + '@host.example'} {prose(30)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.more] for r in find_personal_data(docs, confidence=0.6).collect()}
    assert sum(hidden[i] in more[i] for i in hidden if hidden[i]) / 200 >= 0.95
    assert not any(more[i] for i in hidden if not hidden[i])
    assert find_personal_data(docs.limit(0)).count() == 0

import random

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm.components import connected_components
from paddock.llm.near_duplicates import (
    fingerprint_links,
    near_duplicate_groups,
    simhash,
    without_near_duplicates,
)


def plain_simhash(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups_of(nodes, linked):
    """Smallest reachable member of each node, by flooding."""
    found = {}
    for start in sorted(nodes):
        if start not in found:
            found[start], todo = start, [start]
            while todo:
                at = todo.pop()
                for other in nodes:
                    if other not in found and linked(at, other):
                        found[other] = start
                        todo.append(other)
    return found


@settings(max_examples=60, deadline=None)
@given(st.one_of(st.none(), st.lists(st.sampled_from(["a", "B", "é", "\n", " x", "the"]), max_size=700).map(" ".join)),
       st.integers(1, 6))
def test_fingerprint_equals_a_plain_count_of_bits(text, size):
    assert simhash(text, size) == plain_simhash(text, size)


def test_links_join_exactly_the_fingerprints_within_reach(spark):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(60):
        base = rng.getrandbits(64) - (1 << 63)
        prints.add(base)
        for _ in range(rng.randrange(6)):
            for bit in rng.sample(range(63), rng.randint(1, 6)):
                base ^= 1 << bit
            prints.add(base)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for reach in (0, 3, 4):
        found = connected_components(fingerprint_links(table, reach)).collect()
        roots = {r.node: r.root for r in found}
        expected = groups_of(prints, lambda x, y: ((x ^ y) & (2**64 - 1)).bit_count() <= reach)
        by_root, by_expected = {}, {}
        for p in prints:
            by_root.setdefault(roots.get(p, p), set()).add(p)
            by_expected.setdefault(expected[p], set()).add(p)
        assert sorted(map(sorted, by_root.values())) == sorted(map(sorted, by_expected.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    name = [xxhash.xxh64_intdigest(str(i)) >> 1 for i in range(1100)]
    edges = [(name[i], name[i + 1]) for i in range(60)] + [(name[1000], name[1000 + i]) for i in range(1, 50)]
    edges += [(name[7], name[7]), (None, name[3])]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[name[i]] for i in range(61)}) == 1
    assert len({found[name[1000 + i]] for i in range(50)}) == 1
    assert len(set(found.values())) == 2


SCHEMA = "doc_id long, text string, fingerprint string, id int"


def test_odd_rows_have_a_defined_result(spark):
    words = " ".join(f"w{i}" for i in range(300))
    rows = [(5, words, "x", 1), (5, words, "x", 1), (9, words.upper(), "y", 2), (3, None, None, None), (4, "  \n", "z", 3),
            (None, "alone here", "n", 4), (None, "another lone text", "n", 5), (7, "some other words", "n", 6), (7, "entirely unlike text", "n", 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(docs).collect())
    assert found == [(-1, -1), (-1, -1), (3, 3), (4, 3), (5, 5), (5, 5), (7, 7), (7, 7), (9, 5)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == sorted(
        [(5, words), (3, ""), (-1, "alone here"), (-1, "another lone text"), (7, "some other words"), (7, "entirely unlike text")])
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert without_near_duplicates(docs.limit(0)).count() == 0

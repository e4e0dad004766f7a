"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums the bits of a text's word shingles. To find fingerprints
within a few bits of each other without comparing all pairs, each is mapped to
the bit counts of its 32 two-bit segments. The Manhattan distance of two such
vectors never exceeds the Hamming distance, so a range join on a grid over the
vectors misses no pair, and the exact distance is checked inside a grid cell.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.storage import stored

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Fingerprints compared with each other in one piece of work; a fuller grid cell
# is split into blocks of this size, and every pair of blocks is compared.
BLOCK = 2048


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text as a signed integer; 0 when it has no word.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. Shingles are ``shingle`` words joined by a space, repeats
    included; a shorter text is one shingle. A bit is set when more than half
    of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle + 1)
    last = ends[shingle - 1 :] or ends[-1:]
    for at in range(0, total, 65_280):
        hashes = [digest(joined[s : e - 1], 42) for s, e in zip(starts[at : at + 65_280], last[at : at + 65_280])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def simhash_column(text: str, shingle: int) -> Column:
    """The SimHash of a text column, as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(F.col(text))


def _bit_counts(fingerprint: Column) -> Column:
    """Bit counts of the two-bit segments, each written as 00, 01 or 11.

    In this form the Manhattan distance of two vectors is the number of
    differing bits."""
    high = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid_masks(max_bits: int) -> list[int]:
    """Masks that pick the coordinates of each grid.

    The segments are dealt into ``max_bits + 4`` groups. Vectors at a Manhattan
    distance of at most ``max_bits`` differ in at most that many groups, so they
    agree in four groups at least and share a cell of the grid over those. Four
    groups hold about 24 bits of information, so unrelated fingerprints rarely meet."""
    groups = [0] * (max_bits + 4)
    for segment in range(SEGMENTS):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    masks = [a | b | c | d for a, b, c, d in combinations(groups, 4)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other, directly
    or by steps, without a link for every pair."""
    if len(members) == 2:
        near = int(members[0] ^ members[1]) & 0xFFFFFFFFFFFFFFFF
        return [(int(members[0]), int(members[1]))] if near.bit_count() <= max_bits else []
    label, links = np.arange(len(members)), []
    for i in range(1, len(members)):
        near = np.flatnonzero(np.bitwise_count((members[:i] ^ members[i]).view(np.uint64)) <= max_bits)
        if len(near):
            roots, first = np.unique(label[near], return_index=True)
            links += [(int(members[near[j]]), int(members[i])) for j in first]
            label[: i + 1][np.isin(label[: i + 1], roots)] = i
            label[i] = i
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (long column
    ``fingerprint``) that join the same groups as all pairs within ``max_bits``."""
    if not 0 <= max_bits <= 8:
        raise ValueError(f"max_bits must be between 0 and 8, not {max_bits}")
    counts = _bit_counts(F.col("fingerprint"))
    cells = F.array(*(F.struct(F.lit(g).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("cell"))
                      for g, m in enumerate(_grid_masks(max_bits))))
    placed = fingerprints.select("fingerprint", F.inline(cells))
    blocks = placed.groupBy("grid", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n"))
    # Every fingerprint stands in all grids, which the planner's size estimate leaves out: never broadcast this.
    shared = placed.join(blocks.where("n > 1").drop("n").hint("merge"), ["grid", "cell"])
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    paired = shared.withColumn("own", own).select(
        "grid", "cell", "fingerprint", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    compared = paired.groupBy("grid", "cell", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([_spanning_links(np.asarray(m, dtype=np.int64), max_bits) for m in members])

    lists = compared.agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return lists.select(F.inline(links("members"))).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """``id``, ``text_hash``, ``fingerprint``, the group's key and its smallest id."""
    prints = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                simhash_column(text_col, shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    merged = linked.join(smallest, "root").select("fingerprint", "root", "smallest")
    # A fingerprint of a single document without links needs no lookup.
    lookup = distinct.join(merged, "fingerprint", "left").where("n > 1 or root is not null").select(
        "fingerprint", "root", F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("smallest")).alias("group_id"))
    return prints.join(lookup, "fingerprint", "left").select(
        "id", "text_hash", "fingerprint", F.coalesce("root", "fingerprint").alias("group"), F.coalesce("group_id", "id").alias("group_id"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id among documents reachable by steps of at
    most ``max_bits`` differing bits.

    A NULL or blank text has fingerprint 0 and links like any other. Repeated
    rows stay, in one component. A component without any id has a NULL
    ``component_id``. Other columns of ``docs`` are not read.
    """
    groups = _grouped(docs, id_col, text_col, shingle, max_bits)
    return groups.select(F.col("id").alias(id_col), "fingerprint", F.col("group_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of every near-duplicate group: that of the
    smallest id (rows without an id come last), and of equal ids the smallest
    text hash. Repeated rows count as copies. All columns stay.
    """
    rows = _grouped(docs, id_col, text_col, shingle, max_bits).groupBy("group", "id", "text_hash").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash", "copies")
    kept = rows.groupBy("group").agg(F.min(order).alias("kept")).select("kept.id", "kept.text_hash", "kept.copies")
    kept = stored(kept, "kept")

    def chosen(keys: DataFrame) -> DataFrame:
        whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
        same = whole["id"].eqNullSafe(keys["id"]) & (whole["text_hash"] == keys["text_hash"])
        return whole.join(keys, same, "left_semi")

    # Rows repeated exactly match their key several times; only those need another pass.
    # The keys kept grow with the documents, so they are shuffled, never broadcast.
    once = chosen(kept.where("copies = 1").hint("merge"))
    repeated = chosen(kept.where("copies > 1")).dropDuplicates(["id", "text_hash"])
    return once.union(repeated).select(*(F.col("row").getField(n).alias(n) for n in docs.columns))

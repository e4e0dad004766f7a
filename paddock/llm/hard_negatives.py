"""Hard negatives: rows of other labels that score just below an anchor's best rows.

Rows are ordered along a Hilbert curve, label by label, and cut into blocks. A block
is one row of a Parquet table, beside its zone map: the smallest and largest value of
each component. Interval arithmetic turns a zone map into bounds of an anchor's scores
in that block, and only blocks that can hold a wanted score are read for the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

BLOCK_ROWS = 4096
ZONE_MAPS_AT_ONCE = 256
WISHES_AT_ONCE = 512
KEY_BITS = 128  # of a place on the curve, at least
NO_SCORE, ANY_SCORE = -(1 << 63), (1 << 63) - 1

# A wish asks for the best rows whose score lies between two bounds: the anchor's place
# in its block, the bounds, and the rank, id and score of the positive that it is for.
BLOCK_SCHEMA = ("block long, label string, ids binary, vectors binary, low array<long>, high array<long>, "
                "anchor_ids binary, anchors binary, wishes array<array<long>>")


def integer_vector(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; NULL for a vector that is NULL or has a NULL
    or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hilbert_keys(vectors: np.ndarray, largest: int) -> list[bytes]:
    """Each row's place on a Hilbert curve through the cube from -largest to largest."""
    n, width = vectors.shape
    if not width:
        return [b""] * n
    bits = min(32, -(-KEY_BITS // width) + 1)
    cells = ((vectors + float(largest)) / (2.0 * largest + 1) * (1 << bits)).astype(np.int64).clip(0, (1 << bits) - 1)
    x = list(np.ascontiguousarray(cells.T))
    for level in range(bits - 1, 0, -1):  # turn each sub-cube so that neighbours on the curve touch
        bit, below = 1 << level, (1 << level) - 1
        for i in range(width):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(x[i] & bit, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, width):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros(n, dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    places = np.stack([(axis ^ turn) >> level & 1 for level in range(bits - 1, -1, -1) for axis in x], axis=1)
    return [row.tobytes() for row in np.packbits(places.astype(np.uint8), axis=1)]


def _scores(a: np.ndarray, b: np.ndarray, floats: bool) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``; doubles hold them exactly if ``floats``."""
    kind = np.float64 if floats else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, floats: bool) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have in each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _scores(up, low, floats) + _scores(down, high, floats), _scores(up, high, floats) + _scores(down, low, floats)


def _best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k highest scores of each row, one per step: row numbers, columns, scores. The
    first column wins a tie; NO_SCORE is left out. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        best = scores[rows, column]
        there = best > NO_SCORE
        yield rows[there], column[there], best[there]
        scores[rows, column] = NO_SCORE


def _blocks(batches: Iterator[pd.DataFrame], width: int, kind: str, positives: int, floats: bool) -> Iterator[pd.DataFrame]:
    """Cut ordered rows into blocks. An anchor's first wish is for rows of its label that
    are no worse than the best ones of its own block, which lie near it on the curve."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for _, same in batch.groupby("label", sort=False):
            for first in range(0, len(same), BLOCK_ROWS):
                rows = same.iloc[first : first + BLOCK_ROWS].sort_values("id", kind="stable")
                ids, vectors, asks = rows["id"].to_numpy(np.int64), _matrix(rows["v"], width), rows["asks"].to_numpy(bool)
                anchors, least = vectors[asks], np.full(asks.sum(), NO_SCORE)
                for at in range(0, len(anchors), WISHES_AT_ONCE):
                    part = slice(at, at + WISHES_AT_ONCE)
                    scores = _scores(anchors[part], vectors, floats)
                    scores[ids[asks][part, None] == ids] = NO_SCORE
                    if len(ids) >= positives:
                        least[part] = np.partition(scores, -positives, axis=1)[:, -positives]
                yield pd.DataFrame([{
                    "block": number, "label": rows["label"].iloc[0], "ids": ids.tobytes(), "vectors": vectors.astype(kind).tobytes(),
                    "low": vectors.min(axis=0), "high": vectors.max(axis=0), "anchor_ids": ids[asks].tobytes(),
                    "anchors": anchors.astype(kind).tobytes(), "wishes": [[i, x, ANY_SCORE, 0, 0, 0] for i, x in enumerate(least.tolist())]}])
                number += 1


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _fulfilled(blocks: DataFrame, asked: DataFrame, width: int, kind: str, floats: bool, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each wish: ``home`` and ``at`` (the anchor's block and place),
    ``anchor_id``, the wish's own values, ``found``, ``score`` and ``rank``."""
    n_blocks = blocks.count()
    pages = -(-n_blocks // ZONE_MAPS_AT_ONCE) or 1
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(F.struct("block", "label", "low", "high")).alias("zones"))
    asked = asked.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ask in batch.itertuples():
                anchors, wishes = np.frombuffer(ask.anchors, kind).reshape(-1, width), np.stack(ask.wishes)
                open_zones = [z for z in ask.zones if (z["label"] == ask.label) == same_label]
                if not open_zones:
                    continue
                least, most = score_bounds(anchors, np.stack([z["low"] for z in open_zones]), np.stack([z["high"] for z in open_zones]), floats)
                at, low, high = wishes[:, 0], wishes[:, 1], wishes[:, 2]
                for i, zone in enumerate(open_zones):
                    wanted = wishes[(most[at, i] >= low) & (least[at, i] <= high)]
                    if len(wanted):
                        yield pd.DataFrame([{"block": zone["block"], "home": ask.block, "anchor_ids": ask.anchor_ids,
                                             "anchors": ask.anchors, "wishes": wanted.astype(np.int64).tobytes()}])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for visit in batch.itertuples():
                ids, vectors = np.frombuffer(visit.ids, np.int64), np.frombuffer(visit.vectors, kind).reshape(-1, width)
                anchor_ids, anchors = np.frombuffer(visit.anchor_ids, np.int64), np.frombuffer(visit.anchors, kind).reshape(-1, width)
                wishes = np.frombuffer(visit.wishes, np.int64).reshape(-1, 6)
                for first in range(0, len(wishes), WISHES_AT_ONCE):
                    part = wishes[first : first + WISHES_AT_ONCE]
                    used, at = np.unique(part[:, 0], return_inverse=True)
                    scores = _scores(anchors[used], vectors, floats)[at]
                    fits = (scores >= part[:, 1, None]) & (scores <= part[:, 2, None]) & (anchor_ids[part[:, 0], None] != ids)
                    for row, column, score in _best(np.where(fits, scores, NO_SCORE), k):
                        wish = part[row]
                        yield pd.DataFrame({
                            "home": visit.home, "at": wish[:, 0], "anchor_id": anchor_ids[wish[:, 0]], "positive_rank": wish[:, 3],
                            "positive_id": wish[:, 4], "positive_score": wish[:, 5], "found": ids[column], "score": score})

    needed = asked.join(zones, "page").select("block", "label", "anchor_ids", "anchors", "wishes", "zones")
    visits = needed.mapInPandas(choose, "block long, home long, anchor_ids binary, anchors binary, wishes binary")
    # A partition count of its own keeps small but slow visits from being merged into one task.
    tasks = min(n_blocks or 1, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = visits.repartition(tasks, "block").join(blocks.select("block", "ids", "vectors"), "block").mapInPandas(
        read, "home long, at long, anchor_id long, positive_rank long, positive_id long, positive_score long, found long, score long")
    order = Window.partitionBy("home", "at", "positive_rank").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives of each anchor and each of its ``positives`` best rows of the same label.

    A negative has another label and a score (integer inner product with the anchor) of
    ``least_percent`` to ``most_percent`` of the positive's. The best ``negatives`` of them
    are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Ties go to the smaller id.

    Rows with a NULL id or label, or an unusable vector (see ``integer_vector``), take no
    part; shorter vectors count as filled up with zeros. Repeated rows each take part, but
    never as a positive or negative of their own id. Empty tables give no rows; other
    columns are not read. Raises ``ValueError`` where a score could exceed 64 bits.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          integer_vector(vector_col, scale).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and label is not null and v is not null")
    size = rows.agg(F.max(F.size("v")).alias("width"), F.max(F.array_max(F.transform("v", lambda x: F.abs(x)))).alias("largest")).first()
    width, largest = size["width"] or 0, size["largest"] or 0
    if width * largest * largest >= 1 << 62:
        raise ValueError(f"scores of {width} components up to {largest} do not fit in 64 bits")
    floats, kind = width * largest * largest < 1 << 53, np.min_scalar_type(-largest - 1).str

    @F.pandas_udf("binary")
    def curve(v: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(_matrix(v, width), largest), dtype=object)

    ordered = rows.withColumn("curve", curve("v")).repartitionByRange("label", "curve", "id").sortWithinPartitions("label", "curve", "id")
    blocks = stored(ordered.mapInPandas(lambda batches: _blocks(batches, width, kind, positives, floats), BLOCK_SCHEMA), "vector-blocks")
    asked = blocks.where(F.size("wishes") > 0).select("block", "label", "anchor_ids", "anchors", "wishes")
    best = stored(_fulfilled(blocks, asked, width, kind, floats, True, positives), "positives")
    # A percentage of the score without a product that could leave 64 bits.
    part = lambda percent, more: F.expr(f"{percent} * (score div 100) + ({percent} * (score % 100) + {more}) div 100")
    low, high = part(least_percent, 99), part(most_percent, 0)
    wish = F.array("at", low, high, F.col("rank").cast("long"), "found", "score")
    windows = best.where("score >= 0").groupBy(F.col("home").alias("block")).agg(F.collect_list(wish).alias("wishes"))
    hard = _fulfilled(blocks, asked.drop("wishes").join(windows, "block"), width, kind, floats, False, negatives)
    return hard.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
                       "positive_score", F.col("score").alias("negative_score"))

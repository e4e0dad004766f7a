"""Exact search for the vectors with the highest inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
ROWS_AT_ONCE = 128


def quantised(vector: str, scale: int = 64) -> Column:
    """floor(scale * x) of each component; NULL for a vector that is NULL or has a
    NULL or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, whole)


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query row: its number, and the ids and scores of the ``k`` best rows of
    the block, other than those with its own id.

    Term at a time: each component of the queries that is not zero scatters its
    products with that component of all candidates into dense score rows."""
    order = np.argsort(ids, kind="stable")
    postings, ids = np.ascontiguousarray(block[order].T), ids[order]
    for first in range(0, len(queries), ROWS_AT_ONCE):
        part = queries[first : first + ROWS_AT_ONCE]
        scores = np.zeros((len(part), len(ids)), dtype=np.int64)
        for term, posting in enumerate(postings):
            rows = np.flatnonzero(part[:, term])
            scores[rows] += part[rows, term, None] * posting
        for i, row in enumerate(scores):
            others = np.flatnonzero(ids != query_ids[first + i])
            row = row[others]
            if len(row) > k:  # all above the k-th score, then the smallest ids that have it
                least = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > least)
                chosen = np.concatenate([above, np.flatnonzero(row == least)[: k - len(above)]])
            else:
                chosen = np.arange(len(row))
            yield first + i, ids[others[chosen]], row[chosen]


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of every query row: ``query_id``,
    ``rank`` from 1, the found row's id and ``score``; ties go to the smaller id.

    Unusable vectors (see ``quantised``) and rows without an id take no part.
    Shorter vectors count as filled up with zeros. Rows with the query's own id are
    not candidates; a repeated query row is answered each time. Queries and
    candidates meet block by block, so memory does not grow with either. Raises
    ``ValueError`` where a score could exceed 64 bits.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(vector_col, scale).alias("v"), is_query.alias("asks"),
                            F.monotonically_increasing_id().alias("row")).where("id is not null and v is not null")
    counts = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking"), F.max(F.size("v")).alias("width"),
                        F.max(F.array_max(F.transform("v", lambda x: F.abs(x)))).alias("largest")).first()
    if (counts["width"] or 0) * (counts["largest"] or 0) ** 2 >= 1 << 63:
        raise ValueError(f"scores of {counts['width']} components up to {counts['largest']} do not fit in 64 bits")
    q_blocks, c_blocks, width = -(-counts["asking"] // QUERY_BLOCK) or 1, -(-counts["all"] // CANDIDATE_BLOCK) or 1, counts["width"] or 0

    def blocks(rows: DataFrame, n: int, name: str) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("row"), F.lit(n)).alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "row", "v")).alias(name))

    asked = blocks(usable.where("asks"), q_blocks, "queries")
    candidates = blocks(usable, c_blocks, "candidates").select("candidates", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_blocks - 1).cast("long"))).alias("queries_block"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, found in zip(batch["queries"], batch["candidates"]):
                q, c = _matrix([x["v"] for x in queries], width), _matrix([x["v"] for x in found], width)
                q_ids, c_ids = np.array([x["id"] for x in queries]), np.array([x["id"] for x in found])
                best = list(best_of_block(q, q_ids, c, c_ids, k))
                sizes = [len(ids) for _, ids, _ in best]
                yield pd.DataFrame({
                    "query_row": np.repeat([queries[i]["row"] for i, _, _ in best], sizes), "query_id": np.repeat(q_ids, sizes),
                    "found": np.concatenate([ids for _, ids, _ in best]), "score": np.concatenate([s for _, _, s in best])})

    partial = candidates.join(asked, "queries_block").select("queries", "candidates").mapInPandas(
        compare, "query_row long, query_id long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "found"))
    best = partial.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias(id_col), "score")

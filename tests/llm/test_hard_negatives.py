"""Hard negatives against a search of all rows. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.hard_negatives import hilbert_keys, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string, score string"
ROW = ("a", None, "c")  # extra columns whose names the operator also uses inside


def all_pairs(ids, labels, vectors):
    """The expected rows, from the scores of every anchor with every row."""
    rows, v = [], np.floor(256 * vectors.astype(float)).astype(int)
    for i in np.flatnonzero(ids % 50 == 0):
        scores = v @ v[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and ids[j] != ids[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            rows += [(ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fits[:3], 1)]
    return sorted(tuple(map(int, r)) for r in rows)


@pytest.mark.parametrize("rows, width, spread", [(400, 3, 1.0), (9000, 8, 0.1)])
def test_equals_a_search_of_all_rows(spark, rows, width, spread):
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(20, width))
    vectors = (centres[rng.integers(20, size=rows)] + spread * rng.normal(size=(rows, width))).astype(np.float32)
    vectors[5:60] = vectors[5]  # ties
    ids, labels = np.arange(rows), (rng.random(rows) ** 2 * 3).astype(int)  # over half of the rows have label 0
    data = [(int(i), v.tolist(), int(x), *ROW) for i, v, x in zip(ids, vectors, labels)]
    odd = [(rows + 50, None, 1, *ROW), (rows + 100, [1.0, None], 1, *ROW), (rows + 150, [float("nan")], 1, *ROW),
           (rows + 200, [float("inf")], 0, *ROW), (rows + 250, vectors[0].tolist(), None, *ROW), (None, vectors[0].tolist(), 1, *ROW)]
    found = mine_hard_negatives(spark.createDataFrame(data + odd, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == all_pairs(ids, labels, vectors)


def test_empty_tables_repeated_rows_and_large_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
    data = [(0, [3e6, 1.0], 1, *ROW), (0, [3e6, 1.0], 1, *ROW), (1, [3e6, 0.0], 1, *ROW), (2, [2e6], 2, *ROW), (2, [2e6], 2, *ROW), (3, [], 2, *ROW)]
    found = mine_hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") == 0)
    score = lambda a, b: 256 * 256 * a * b
    row = (0, 1, 2, score(3_000_000, 3_000_000), score(3_000_000, 2_000_000))
    assert sorted((r[0], r[1], r[3], r[4], r[5]) for r in found.collect()) == [row] * 4  # two anchor rows, two rows of id 2
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(0, [3e8], 1, *ROW)], SCHEMA), F.col("vec_id") == 0)


def test_neighbours_on_the_curve_touch_and_bounds_hold():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 2), axis=-1).reshape(-1, 2)
    path = cells[np.argsort(np.array(hilbert_keys(cells * 2 - 7, 8), dtype=object))]
    assert set(map(tuple, path)) == set(map(tuple, cells))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(-50, 50, (9, 4)), rng.integers(-50, 50, (100, 4))
    least, most = score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None], True)
    scores = anchors @ rows.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (most[:, 0] >= scores.max(axis=1)).all()

"""Mined negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm import hard_negatives


def brute(rows, is_anchor, positives=5, negatives=3):
    rows = sorted((i, label, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, label, v in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    points, found = np.stack([r[2] for r in rows]), []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scores = points @ vector
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == label and ids[i] != anchor][:positives]:
            fits = [i for i in order if labels[i] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(anchor, ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(tuple(int(x) for x in row) for row in found)


def mined(spark, rows, every):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    return sorted(tuple(r) for r in hard_negatives.mine(spark, vectors, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("slab,block,leaf", [(20_000, 5_000, 256), (150, 20, 4)])
def test_against_all_pairs(spark, monkeypatch, slab, block, leaf):
    for name, value in (("SLAB", slab), ("BLOCK", block), ("LEAF", leaf)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(6, size=600)] + rng.normal(0, 0.3, (600, 8))
    points[200:320] = points[7]  # a crowd of equal vectors
    rows = [(i, int(rng.integers(4)), p.tolist()) for i, p in enumerate(points / 3)]
    assert mined(spark, rows, 10) == brute(rows, lambda i: i % 10 == 0)


def test_boxes_out_of_reach_stay_closed():
    rng = np.random.default_rng(4)
    points = rng.integers(-100, 100, (4096, 3)).astype(float)
    tree = hard_negatives.Tree(np.arange(4096), np.zeros(4096, dtype=int), points)
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                opened.append(key)
            return super().__getitem__(key)

    tree.points = tree.points.view(Watched)
    tree.best(-1, 0, np.array([3.0, 1.0, 2.0]), True, [(-np.inf, np.inf)], 5)
    assert 1 <= len(opened) <= 4  # of 16 leaves


def test_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label", "embedding")
    rows = [tuple(r) for r in table.collect()]
    assert mined(spark, rows, 20) == brute(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.5]), (0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.7, 0.0]), (3, 2, [0.7, float("nan")]),
            (4, 2, [0.6, None]), (5, None, [0.6, 0.1]), (6, 2, None), (None, 2, [0.6, 0.1]), (7, 2, []), (8, 2, [0.7])]
    assert mined(spark, rows, 50) == [(0, 1, 1, 2, 65536, 45824), (0, 1, 2, 8, 65536, 45824)]
    assert mined(spark, [], 50) == []
    assert mined(spark, [(0, 1, [1.0])], 50) == []

"""Centroid clustering against plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from linkrank.llm.centroids import Bounds, centroid_clusters


def plain(rows, k, rounds, scale, seed):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r))
    points = np.array([[math.floor(scale * x) for x in v] for _, v in rows], np.int64)
    centroids = points[:k].copy()
    for turn in range(rounds + 1):
        squares = ((points[:, None] - centroids[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        for i in range(len(centroids)) if turn < rounds else ():
            if (nearest == i).any():
                centroids[i] = points[nearest == i].sum(0) // (nearest == i).sum()
    return sorted(
        (key, int(i), int(d), int(squares.min(1)[nearest == i].sum()), int(squares.min(1).sum()), tuple(centroids[i].tolist()))
        for (key, _), i, d in zip(rows, nearest, squares.min(1), strict=True)
    )


def found(spark, rows, **settings):
    table = spark.createDataFrame([(key, vector, 1) for key, vector in rows], "vec_id long, embedding array<float>, cluster int")
    clusters = centroid_clusters(table, length=4, **settings)
    names = "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    return sorted((*r[:5], tuple(r[5])) for r in clusters.select(*names).collect())


@pytest.mark.parametrize("k,rounds", [(5, 6), (3, 0), (1, 2)])
def test_equals_plain_clustering(spark, k, rounds):
    random = np.random.default_rng(3)
    points = random.normal(size=(300, 4)) * 0.2 + random.integers(0, 4, size=(300, 1))
    rows = [(i, v) for i, v in enumerate(points.astype(np.float32).tolist())]
    rows += [(900 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(40)]  # equal vectors tie
    assert found(spark, rows, k=k, rounds=rounds) == plain(rows, k, rounds, 64, 1)


def test_rows_that_take_no_part(spark):
    good = [(1, [0.0, 1.0, 2.0, 3.0]), (2, [3.0, 1.0, 2.0, 3.0]), (2, [3.0, 1.0, 2.0, 3.0])]
    odd = [(3, None), (4, []), (5, [1.0]), (6, [1.0, None, 0.0, 0.0]), (7, [math.nan] * 4), (8, [math.inf] * 4), (None, [1.0] * 4)]
    assert found(spark, good + odd) == plain(good, 16, 3, 64, 1)
    assert found(spark, odd) == []


def test_bounds_spare_most_distances():
    random = np.random.default_rng(5)
    points = ((np.arange(2000) % 8)[:, None] * 1000 + random.integers(0, 50, size=(2000, 6))).astype(np.int64)
    first = Bounds([points[:8].copy()])
    state = [np.full(2000, -1, np.int32), np.zeros(2000), np.full(2000, -1, np.int32), np.zeros(2000), np.full(2000, -1, np.int32)]
    first.place(points, *state)
    second = Bounds([points[:8].copy(), points[:8] + 1])
    before = state[0].copy()
    second.place(points, *state)
    assert first.measured == 2000 * 8 and second.measured == 0
    assert (state[0] == before).all()

"""Metric tree search against scoring every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.metric_tree import build, highest_products, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(data, k):
    """The highest integer products of each query, ties to the smaller id."""
    usable = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in data if v and len(v) == 8 and None not in v and np.isfinite(v).all()}
    out = []
    for q in usable:
        if q % 10 == 0:
            ranked = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("tree", [8192, 90])
def test_matches_scoring_every_row(spark, tree):
    rng = np.random.default_rng(4)
    rows = np.round(rng.normal(size=(700, 8)) * rng.choice([0.5, 1, 2], 700)[:, None], 1)
    rows[100:140] = rows[5]
    odd = [None, [], [0.0] * 8, [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8]
    data = [(i, v) for i, v in enumerate([r.astype(np.float32).tolist() for r in rows] + odd)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in [*data, data[0], (None, data[0][1])]], SCHEMA).repartition(3)
    got = highest_products(frame, F.col("vec_id") % 10 == 0, tree=tree, block=30)
    assert sorted(map(tuple, got.collect())) == plain(data, 5)


def test_query_blocks_are_not_broadcast(spark, capsys):
    """Every tree gets a copy of every block, which together outgrow the machine that starts the job."""
    rows = np.random.default_rng(5).normal(size=(600, 4)).tolist()
    found = highest_products(spark.createDataFrame([(i, v, "") for i, v in enumerate(rows)], SCHEMA), F.lit(True), tree=60, block=60)
    assert len(found.collect()) == 3000
    found.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "BroadcastHashJoin" not in plan


def test_few_rows(spark):
    assert highest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    mixed = spark.createDataFrame([(1, [1.0], ""), (2, [2.0], ""), (3, [1.0, 0.0], ""), (4, [0.0, 1.0], ""), (5, [9.0] * 3, "")], SCHEMA)
    assert {(r.query_id, r.id) for r in highest_products(mixed, F.lit(True)).collect()} == {(1, 2), (2, 1), (3, 4), (4, 3)}
    two = spark.createDataFrame([(1, [1.0, 0.5], ""), (2, [1.0, 0.0], "")], SCHEMA)
    assert sorted(map(tuple, highest_products(two, F.lit(True)).collect())) == [(1, 1, 2, 65536), (2, 1, 1, 65536)]


def test_bounds_spare_most_distances():
    """In clustered rows a search computes a small share of all distances and still finds the nearest."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 6))[rng.integers(0, 40, 5000)] * 10 + rng.normal(size=(5000, 6)) * 0.1
    tree = build(points, np.arange(5000), points.mean(0), page=64)
    for query in points[:20]:
        rows, computed = nearest(tree, query, 5, 1e9, points.mean(0))
        distance = ((points - query) ** 2).sum(1)
        assert set(np.argsort(distance)[:5]) <= set(rows.tolist())
        assert computed < 1000

"""Vector groups against a comparison of all pairs."""

import numpy as np
import pytest

from linkrank.llm import vector_copies
from linkrank.llm.vector_copies import vector_copy_groups

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def made_up_vectors(rng):
    """Random directions with near copies, equal ones, and odd rows."""
    base = rng.normal(size=(60, 16))
    rows = base[rng.integers(0, 60, 900) ** 2 % 60] + rng.normal(size=(900, 16)) * rng.choice([0, 0.1, 0.25, 0.5], 900)[:, None]
    odd = [None, [], [0.0] * 16, [1.0] * 15, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    vectors = [r.astype(np.float32).tolist() for r in rows] + odd
    return list(zip((rng.permutation(len(vectors)) * 3 - 40).tolist(), vectors, strict=True))


@pytest.mark.parametrize("block", [2048, 20])
def test_matches_comparing_all_pairs(spark, block):
    data = made_up_vectors(np.random.default_rng(2))
    got = vector_copy_groups(spark.createDataFrame([(k, v, "x") for k, v in data] + [(None, [1.0] * 16, "x")], SCHEMA).repartition(4), block=block, recall=1.0)
    got = {r.id: r for r in got.collect()}
    assert len(got) == len(data)
    ids, rows = np.array([k for k, _ in data[:900]]), np.array([v for _, v in data[:900]])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    label = ids.copy()
    for _ in range(60):
        label = np.minimum(label, np.where(linked, label[None, :], 10**9).min(1))
    links = np.array([got[k].n_links for k in ids.tolist()])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.98 * linked.sum()
    assert np.mean([got[k].component_id == c for k, c in zip(ids.tolist(), label.tolist(), strict=True)]) >= 0.99
    for key, _ in data[900:]:
        assert (got[key].n_links, got[key].component_id, got[key].kept) == (0, key, True)


def test_few_rows(spark):
    assert vector_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(5, [1.0, 0.0], ""), (3, [1.0, 0.0], "")], SCHEMA)
    assert sorted(map(tuple, vector_copy_groups(same).collect())) == [(3, 1, 3, True), (5, 1, 3, False)]


def test_scattered_pairs_are_found_beside_a_crowd(spark, monkeypatch):
    """Many small cells and pairs barely alike, while almost all links of the table belong to the crowd."""
    monkeypatch.setattr(vector_copies, "PER_CELL", 5)
    monkeypatch.setattr(vector_copies, "PROBES", 64)
    rng = np.random.default_rng(4)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    first = unit(rng.normal(size=(400, 16)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(1)[:, None] * first)
    second = 0.955 * first + (1 - 0.955**2) ** 0.5 * aside
    alone, centre = rng.normal(size=(2500, 16)), rng.normal(size=(1, 16))
    rows = np.concatenate([first, second, alone, centre + rng.normal(size=(1500, 16)) * 1e-3])
    ids = rng.permutation(len(rows)).tolist()
    got = vector_copy_groups(spark.createDataFrame([(k, r.tolist(), "") for k, r in zip(ids, rows, strict=True)], "vec_id long, embedding array<double>, n_links string"))
    links = {r.id: r.n_links for r in got.collect()}
    assert sum(links[k] > 0 for k in ids[:800]) >= 0.98 * 800


def test_vectors_are_compared_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.01]), (5, [1.0])]
    got = vector_copy_groups(spark.createDataFrame([(k, v, "") for k, v in rows], SCHEMA)).collect()
    assert {r.id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}

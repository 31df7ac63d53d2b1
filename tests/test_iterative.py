"""Fixed-point rankings and traversals against plain-Python models on small graphs."""

from collections import defaultdict

import numpy as np
import pytest
from linkrank.operators.components import connected_components
from linkrank.operators.links import parse_links
from tests.conftest import lines_frame

# Dead end (5), destination-only page (9), self link, repeated entry, a
# source on two lines, and a separate component (20 <-> 21).
GRAPH = ["1: 2 3 3", "2: 1 4", "3: 3 4 5", "4: 1 9", "4: 2", "5:", "6: 1", "20: 21", "21: 20 20"]


def _model(text):
    links = [(int(v.split(":")[0]), [int(t) for t in v.split(":")[1].split()]) for v in text]
    ids = sorted({s for s, _ in links} | {d for _, ds in links for d in ds})
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    deg = defaultdict(int)
    for s, ds in links:
        deg[s] += len(ds)
    for s, ds in links:
        for d in ds:
            w[ix[d], ix[s]] += 1.0 / deg[s]
    return links, ids, ix, w


def _got(frame, col="rank"):
    return {r["id"]: r[col] for r in frame.collect()}


@pytest.fixture(scope="module")
def links(spark):
    return parse_links(lines_frame(spark, GRAPH)).cache()


def _seeded(w, s):
    r = s.copy()
    for _ in range(3000):
        y = 0.85 * w @ r
        r = y + (1 - y.sum()) * s
    return r


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)] + [(900, 901), (901, 902), (902, 900), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    wanted = {v: start for start, end in ((100, 180), (500, 559), (900, 902)) for v in range(start, end + 1)}
    assert {r.id: r.component for r in found.collect()} == wanted
    assert connected_components(spark.createDataFrame([(7, 7)], "a bigint, b bigint")).count() == 0

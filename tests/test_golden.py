"""Small graphs with known 25-step ranks, one per ranking rule."""

import pytest

from linkrank.operators.links import parse_links
from linkrank.operators.pagerank import ideal_pagerank, taxation_pagerank
from tests.conftest import lines_frame

GOLDEN = {
    "tiny": (["1: 2 3", "2: 3", "3: 1"], [4915 / 12288, 4915 / 24576, 3277 / 8192],
             [0.387789442707, 0.214810513151, 0.397400044142]),
    "deadend": (["1: 2 3", "2: 1", "3:"], [1 / 12288, 1 / 24576, 1 / 24576],
                [0.144815021235, 0.111546384025, 0.111546384025]),
    "destonly": (["1: 2 3", "2: 1"], [1 / 8192, 1 / 16384, 1 / 16384],
                 [0.217222531852, 0.167319576037, 0.167319576037]),
    "noinlink": (["1: 2", "2: 3", "3: 2"], [None, 2 / 3, 1 / 3], [0.05, 0.489120385293, 0.460879614707]),
    "chain": (["1: 2", "2: 3", "3:"], [None, None, None], [0.05, 0.0925, 0.128625]),
    "trap": (["1: 2 3", "2: 1", "3: 3"], [1 / 12288, 1 / 24576, 8191 / 8192],
             [0.144815021235, 0.111546384025, 0.743638594741]),
    "multi": (["1: 2 2 3", "2: 1", "3: 1"], [2 / 3, 2 / 9, 1 / 9],
              [0.489120385293, 0.323919743138, 0.186959871569]),
    "dupsrc": (["1: 2", "1: 3", "2: 1", "3: 1"], [2048, 2048, 2048],
               [56.9573152407, 51.0928015479, 51.0928015479]),
}


def _ranks(frame):
    return {r.id: r.rank for r in frame.collect()}


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_graph(spark, name):
    text, ideal, taxed = GOLDEN[name]
    links = parse_links(lines_frame(spark, text))
    got_ideal = _ranks(ideal_pagerank(links))
    want_ideal = {i + 1: v for i, v in enumerate(ideal) if v is not None}
    assert set(got_ideal) == set(want_ideal)
    for k, v in want_ideal.items():
        assert got_ideal[k] == pytest.approx(v, rel=1e-10)
    got_tax = _ranks(taxation_pagerank(links))
    assert set(got_tax) == {1, 2, 3}
    for i, v in enumerate(taxed):
        assert got_tax[i + 1] == pytest.approx(v, rel=1e-9)


def test_star_keeps_destination_only_pages(spark):
    links = parse_links(lines_frame(spark, ["1: " + " ".join(str(i) for i in range(2, 14))]))
    assert _ranks(ideal_pagerank(links)) == {}
    taxed = _ranks(taxation_pagerank(links))
    assert taxed[1] == pytest.approx(0.15)
    assert all(taxed[i] == pytest.approx(0.160625) for i in range(2, 14))
    assert sum(taxed.values()) == pytest.approx(2.0775)


def test_floor_uses_one_minus_beta_in_doubles(spark):
    links = parse_links(lines_frame(spark, ["1: 2", "2: 3", "3:"]))
    assert _ranks(taxation_pagerank(links))[1] == (1.0 - 0.85) / 3


def test_empty_graph_gives_no_rows(spark):
    links = parse_links(lines_frame(spark, []))
    assert ideal_pagerank(links).count() == 0
    assert taxation_pagerank(links).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    text = ["1: 2 3", "2: 3 4", "3: 1", "4: 4 1", "5: 1 1 2"]
    base = _ranks(taxation_pagerank(parse_links(lines_frame(spark, text))))
    spread = _ranks(taxation_pagerank(parse_links(lines_frame(spark, text).repartition(5))))
    assert base.keys() == spread.keys()
    for k in base:
        assert spread[k] == pytest.approx(base[k], rel=1e-12)

"""Graph regions, random-walk ranks and the title index against plain versions."""

import random

import pytest
from linkrank.operators.regions import graph_regions
from linkrank.operators.title_index import title_index


def links_frame(spark, lines):
    return spark.createDataFrame(lines, "src bigint, dsts array<bigint>")


def plain_regions(lines):
    """Components and regions from the full reach of every page."""
    following = {}
    for src, dsts in lines:
        following.setdefault(src, set()).update(dsts)
        for dst in dsts:
            following.setdefault(dst, set())
    reach = {}
    for page in following:
        seen, waiting = {page}, [page]
        while waiting:
            new = following[waiting.pop()] - seen
            seen |= new
            waiting += new
        reach[page] = seen
    component = {page: min(other for other in reach[page] if page in reach[other]) for page in following}
    members = {}
    for page, own in component.items():
        members.setdefault(own, set()).add(page)
    core = min(members, key=lambda own: (-len(members[own]), own))
    rows = []
    for page, own in component.items():
        region = "core" if own == core else "in" if core in reach[page] else "out" if page in reach[core] else "other"
        ends = [component[dst] for other in members[own] for dst in following[other]]
        rows.append((page, own, region, bool(ends) and set(ends) == {own}))
    return sorted(rows)


def random_graph(seed, pages, links, first=0):
    rng = random.Random(seed)
    return [(first + rng.randrange(pages), [first + rng.randrange(pages) for _ in range(rng.randrange(4))]) for _ in range(links)]


TWO_RINGS = [(9, [5]), (5, [9, 9]), (7, [8]), (8, [7]), (8, []), (3, [5, 3]), (2, []), (7, [11])]


@pytest.mark.parametrize("lines", [random_graph(1, 60, 50), random_graph(2, 40, 16) + random_graph(3, 30, 60, 100), TWO_RINGS], ids=["loose", "two", "rings"])
def test_regions_equal_plain_reach(spark, lines):
    assert sorted(map(tuple, graph_regions(links_frame(spark, lines)).collect())) == plain_regions(lines)


def test_regions_of_graphs_without_circles(spark):
    assert graph_regions(links_frame(spark, [])).collect() == []
    rows = sorted(map(tuple, graph_regions(links_frame(spark, [(1, [2]), (2, [3, 3]), (4, [])])).collect()))
    assert rows == [(1, 1, "core", False), (2, 2, "out", False), (3, 3, "out", False), (4, 4, "other", False)]


def test_index_lists_every_page_of_a_word_in_order(spark):
    """A word in every title fills several partitions, and its positions still run without gaps."""
    titles = [(i, f"The_Page {i % 7}", 1.0 / (1 + i * 37 % 500)) for i in range(900)]
    odd = [(1000, "ÉCOLE", 0.5), (1001, "  école__the-École", 0.5), (1002, " _ ", 0.9), (1003, "x2 x2", 0.1)]
    frame = spark.createDataFrame(titles + odd, "id bigint, title string, rank double").repartition(5)
    rows = [tuple(r) for r in title_index(frame).collect()]
    the = [(i, rank) for i, _, rank in titles] + [(1001, 0.5)]
    the = sorted(the, key=lambda r: (-r[1], r[0]))
    assert sorted(r for r in rows if r[0] == "the") == [("the", n + 1, i, rank) for n, (i, rank) in enumerate(the)]
    assert {r for r in rows if r[0] == "école"} == {("école", 1, 1000, 0.5), ("école", 2, 1001, 0.5)}
    assert {r[0] for r in rows} == {"the", "page", "école", "x2", *map(str, range(7))}

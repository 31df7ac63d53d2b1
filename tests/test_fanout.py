"""A source whose links are dealt over many chunks passes on the same ranks."""

import re

import pytest
from pyspark.sql import functions as F

from linkrank.operators import pagerank as PR
from linkrank.operators.fanout import split_edges
from linkrank.operators.links import parse_links
from linkrank.session import shuffled_into
from tests.conftest import lines_frame


def test_dominant_source_in_tiny_chunks(spark):
    text = ["1: " + " ".join(str(i) for i in range(2, 40)) + " 2 2", "2: 1 3", "3:", "1: 5 1"]
    links = parse_links(lines_frame(spark, text))
    lines = [(int(s), [int(d) for d in ds.split()]) for s, ds in (v.split(":") for v in text)]
    ranks = {s: sum(t == s for t, _ in lines) / 4 for s, _ in lines}
    for _ in range(3):
        got = {v: 0.0 for v in [s for s, _ in lines] + [d for _, ds in lines for d in ds]}
        for s, ds in lines:
            for d in ds:
                got[d] += ranks[s] / len(ds)
        ranks = {v: 0.85 * c + (1.0 - 0.85) / 4 for v, c in got.items()}
    graph = PR.prepare_graph(links, chunk_edges=3)
    assert {r.src: r.chunks for r in graph.edges.busy.collect()} == {1: 14}
    assert graph.edges.edges.select("chunk").distinct().count() > 5
    assert {r.id: r["rank"] for r in PR.run_ranks(graph, "taxation", 3).collect()} == pytest.approx(ranks)
    graph.release()


def test_joins_leave_the_edges_where_they_are(spark, capsys):
    """The edges' side of the join, printed first, has no exchange above the cached rows."""
    edges = split_edges(spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "src bigint, dst bigint"), partitions=3)
    values = spark.createDataFrame([(1, 0.5)], "id bigint, rank double")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = edges.with_values(values)
        joined.explain()
        assert sorted(r.dst for r in joined.collect()) == [2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    above = capsys.readouterr().out.split("InMemoryTableScan")[0]
    assert "SortMergeJoin" in above and "Exchange" not in above
    edges.release()


def test_steps_move_only_what_pages_receive(spark, capsys):
    """Two steps in a row shuffle twice: values that were grouped by page already lie where its edges are."""
    edges = split_edges(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 1)], "src bigint, dst bigint"), partitions=3)
    step = lambda values: edges.with_values(values).groupBy(F.col("dst").alias("id")).agg(F.sum("rank").alias("rank"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with shuffled_into(spark, edges.partitions):
            first = step(spark.createDataFrame([(1, 0.5), (2, 0.25)], "id bigint, rank double")).persist()
            first.count()
            after = step(step(first))
            after.explain()
            assert {r.id: r["rank"] for r in after.collect()} == {2: 0.75, 3: 0.75, 1: 0.5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "chunk" not in plan and len(re.findall(r"(?<!ReusedExchange )Exchange hashpartitioning\(dst", plan.split("InMemoryRelation")[0])) <= 2
    first.unpersist()
    edges.release()


def test_ranks_of_every_step_and_of_the_last_agree(spark):
    """Pages left out before the last step have their ranks after it, also those of several lines or none linking to them."""
    links = parse_links(lines_frame(spark, ["1: 2 3", "1: 2", "2: 3 4", "3: 1", "5: 1 5", "6: 2", "7:", "8: 7"]))
    graph = PR.prepare_graph(links)
    for variant in ("ideal", "taxation"):
        for steps in (1, 2, 3):
            some = {r.id: r["rank"] for r in PR.run_ranks(graph, variant, steps).collect()}
            assert some == pytest.approx({r.id: r["rank"] for r in PR.run_ranks(graph, variant, steps, whole=True).collect()})
            assert variant == "ideal" or some.keys() == set(range(1, 9))
    graph.release()

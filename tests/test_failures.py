"""Bad lines, changed inputs and empty tables."""

import os

import pytest

from linkrank.plans import graph, jobs, ranking
from tests.conftest import lines_frame, write_table_set

QUERIES = [
    ranking.load_link_lines,
    ranking.link_edges,
    graph.in_degree,
    graph.self_links,
    graph.repeated_edges,
    graph.reciprocal_links,
    graph.top_inlinked_pages,
]


@pytest.mark.parametrize("bad", ["abc:", "", "5: 6 x"])
def test_a_bad_line_fails_every_query(spark, tmp_path, bad):
    folder = write_table_set(spark, str(tmp_path), ["1: 2", bad, "2: 1 1 2"], ["One", "Two"])
    for query in QUERIES:
        with pytest.raises(Exception, match="unparsable link line"):
            query(spark, folder).collect()
    with pytest.raises(Exception, match="unparsable link line"):
        ranking.load_link_lines(spark, folder).count()


def test_changed_inputs_do_not_leave_a_stale_result(spark, tmp_path):
    first = write_table_set(spark, str(tmp_path / "a"), ["1: 2", "2: 1"], ["One", "Two"])
    second = write_table_set(spark, str(tmp_path / "b"), ["1: 2", "2: 2"], ["One", "Two"])
    out = str(tmp_path / "out")
    rows = jobs.rank_job_restart(spark, first, out_dir=out, iterations=2).collect()
    assert jobs.rank_job_restart(spark, first, out_dir=out, iterations=2).collect() == rows
    with pytest.raises(FileExistsError):
        jobs.rank_job_restart(spark, second, out_dir=out, iterations=2)


def test_rank_table_of_an_empty_graph_is_empty(spark, tmp_path):
    os.makedirs(tmp_path / "t")
    lines_frame(spark, ["x"]).limit(0).write.parquet(str(tmp_path / "t/link_lines.parquet"))
    lines_frame(spark, ["One"]).write.parquet(str(tmp_path / "t/title_lines.parquet"))
    assert jobs.write_rank_table(spark, str(tmp_path / "t")).count() == 0

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from linkrank.operators.links import line_problems, link_edges, parse_links
from tests.conftest import lines_frame

GOOD = [
    ("1: 2 3", 1, [2, 3]),
    ("2:3\t4  5", 2, [3, 4, 5]),
    ("\t11\t: 2", 11, [2]),
    ("4:", 4, []),
    ("4", 4, []),
    ("4:   ", 4, []),
    ("7: 1 1 7", 7, [1, 1, 7]),
    ("8: 1: 2", 8, [1]),
    ("9::2", 9, []),
    ("+10: -1 007", 10, [-1, 7]),
    ("12: 5\r", 12, [5]),
    ("13: 0000000000000000000014  15 ", 13, [14, 15]),
]

BAD = ["", ":", "a: 1", "1 2 3", "1: 2,3", "1: 2.0", "1: 9223372036854775808", "   ", "1: 2\u2028"]


def test_parse_cases(spark):
    rows = parse_links(lines_frame(spark, [g[0] for g in GOOD])).orderBy("line").collect()
    assert [(r.src, list(r.dsts)) for r in rows] == [(g[1], g[2]) for g in GOOD]


@pytest.mark.parametrize("value", BAD)
def test_bad_line_fails_the_job(spark, value):
    frame = parse_links(lines_frame(spark, ["1: 2", value]))
    with pytest.raises((PySparkException, CapturedException, Exception)):
        frame.agg({"src": "count"}).collect()


def test_line_check_lists_reasons_without_failing(spark):
    frame = lines_frame(spark, ["1: 2", "", "a: 1", "1: 2,3", "9223372036854775808:", "5:"])
    got = {r.line: r.reason for r in line_problems(frame).collect()}
    assert got == {2: "blank", 3: "source", 4: "destination", 5: "source"}


def test_edges_keep_line_degree_and_slots(spark):
    frame = parse_links(lines_frame(spark, ["1: 2 2 1", "1: 3", "2:"]))
    got = sorted((r.line, r.slot, r.src, r.dst, r.out_degree) for r in link_edges(frame).collect())
    assert got == [(1, 1, 1, 2, 3), (1, 2, 1, 2, 3), (1, 3, 1, 1, 3), (2, 1, 1, 3, 1)]

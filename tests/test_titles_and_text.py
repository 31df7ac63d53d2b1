import os
import tempfile

from linkrank.functions.formatting import java_double_text
from linkrank.operators.titles import number_titles
from linkrank.sources.text import read_text_lines
from tests.conftest import lines_frame


def test_titles_follow_file_then_line_order(spark):
    a = lines_frame(spark, ["﻿B", "", "A"], "titles/t1.txt")
    b = lines_frame(spark, ["A", "  C "], "titles/t0.txt")
    got = sorted((r.id, r.title) for r in number_titles(a.unionByName(b)).collect())
    assert got == [(1, "A"), (2, "  C "), (3, "B"), (4, ""), (5, "A")]


def test_text_lines_are_numbered_across_files_and_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("\n".join(str(i) for i in range(1, 3001)) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("\n".join(str(i) for i in range(3001, 20001)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_text_lines(spark, folder)
        titles = number_titles(lines)
        bad = titles.where("cast(title as bigint) != id").count()
        assert titles.count() == 20000 and bad == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_text_reader_handles_crlf_and_cr(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "t.txt"), "wb") as f:
        f.write(b"one\r\ntwo\rthree\nfour")
    got = sorted((r.line, r.value) for r in read_text_lines(spark, folder).collect())
    assert [v for _, v in got] == ["one", "two", "three", "four"]


def test_double_text_matches_java_layout():
    assert java_double_text(0.001) == "0.001"
    assert java_double_text(1 / 8192) == "1.220703125E-4"
    assert java_double_text(2048.0) == "2048.0"
    assert java_double_text(1e7) == "1.0E7"
    assert java_double_text(0.1 + 0.2) == "0.30000000000000004"

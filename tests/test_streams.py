"""Stream jobs over made-up files that arrive bit by bit, over restarts and on empty tables."""

import datetime
import os

import pytest
from linkrank.plans import streams
from linkrank.streaming import tables
from tests.conftest import write_table_set

RECORDS = "rec_id bigint, src_id bigint, dst_id bigint, pos int, seen_at timestamp, loaded_at timestamp"
CHANGES = "change_id bigint, src_id bigint, op string, dsts array<bigint>, changed_at timestamp, loaded_at timestamp"


def at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour)


def deliver(spark, folder, name, rows, schema):
    """One more file of a table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def seen(rec, src, dst, pos, when):
    return rec, src, dst, pos, when, when


FIRST = [seen(1, 7, 3, 1, at(1, 5)), seen(2, 7, 4, 2, at(1, 5)), seen(3, 8, 3, 1, at(1, 6))]
LATER = [seen(1, 7, 3, 1, at(1, 5)), seen(4, 9, None, 1, at(1, 5)), seen(5, 7, 9, 1, at(1, 4)), seen(6, 7, 8, 2, at(2))]


def test_record_jobs_over_restarts(spark, tmp_path):
    """The second delivery holds a copy, an older observation and a newer one."""
    base, clean, current, hourly = (str(tmp_path / name) for name in ("in", "clean", "current", "hourly"))
    for rows in (FIRST, LATER):
        deliver(spark, base, "link_records", rows, RECORDS)
        records = streams.crawl_stream_dedup(spark, base, clean)
        links = streams.stream_current_links(spark, base, current)
        hours = streams.hourly_link_counts_stream(spark, base, hourly)
    assert sorted(map(tuple, records.collect())) == sorted({*FIRST, *LATER})
    assert {(r.src_id, r.pos): (r.rec_id, r.dst_id) for r in links.collect()} == {(7, 1): (1, 3), (7, 2): (6, 8), (8, 1): (3, 3), (9, 1): (4, None)}
    assert {(r.hour_start, r.records, r.pages) for r in hours.collect()} == {(at(1, 4), 1, 1), (at(1, 5), 3, 2), (at(1, 6), 1, 1), (at(2), 1, 1)}
    degrees = streams.stream_in_degree(spark, base, current).collect()
    assert {(r.id, r.in_pages, r.in_links) for r in degrees} == {(3, 2, 2), (8, 1, 1)}


def put(change, src, dsts, when):
    return change, src, "put", dsts, when, when


LINKS = ["1: 2 3", "2: 3 1", "3: 1", "4: 1 1 5", "1: 4", "6:"]
BATCHES = [
    [put(1, 3, [2, 2, 6], at(1)), put(2, 8, [1, 9], at(1))],
    [put(2, 8, [1, 9], at(1)), (4, 4, "drop", None, at(3), at(3)), put(3, 4, [8], at(2))],  # a copy, and a change older than another
    [put(5, 8, None, at(3)), put(6, 6, [6], at(3)), put(7, 5, [1], at(3)), (9, 5, "drop", None, at(3), at(3))],
    [put(8, 4, [9], at(2))],
]


@pytest.mark.parametrize("most", [8, 1])
def test_link_lists_are_updated_and_folded(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(tables, "MOST_CHANGES", most)
    base, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_table_set(spark, base, LINKS, ["a"])
    for rows in BATCHES:
        deliver(spark, base, "link_changes", rows, CHANGES)
        got = streams.link_changes_stream_merge(spark, base, state)
    found = sorted((r.src, r.dsts) for r in got.collect())
    assert found == [(1, [2, 3]), (1, [4]), (2, [3, 1]), (3, [2, 2, 6]), (6, [6]), (8, [])]


def test_empty_tables(spark, tmp_path):
    base = str(tmp_path / "in")
    write_table_set(spark, base, ["1: 2"], ["a"])
    deliver(spark, base, "link_records", [], RECORDS)
    deliver(spark, base, "link_changes", [], CHANGES)
    for job in (streams.crawl_stream_dedup, streams.stream_current_links, streams.stream_in_degree, streams.hourly_link_counts_stream):
        assert job(spark, base).collect() == []
    assert [tuple(r) for r in streams.link_changes_stream_merge(spark, base).collect()] == [(1, [2])]
    assert {r.id: r["rank"] for r in streams.stream_rank_refresh(spark, base).collect()} == pytest.approx({1: 0.15, 2: 0.2775})

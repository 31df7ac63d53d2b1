"""Crawler visits and unfetched pages over made-up files that arrive bit by bit, against plain models."""

import datetime
import random

from linkrank.plans import streams
from tests.test_streams import RECORDS, deliver

FETCHES = "fetch_id bigint, page_id bigint, fetched_at timestamp, loaded_at timestamp"
START, HOUR = datetime.datetime(2024, 1, 1), datetime.timedelta(hours=1)


def made_up_records(rng, count=400):
    """Records by their time of arrival, some late, some too late, some delivered twice."""
    records = []
    for rec in range(count):
        seen = START + rng.randrange(30 * 24) * HOUR + rng.choice([0, 0, 1]) * datetime.timedelta(seconds=1)
        delay = rng.choice([0, 0, 1, 30, 7 * 24, 7 * 24 + 1]) * HOUR
        records.append((rec, rng.randrange(5), rng.choice([None, *range(9)]), rng.randrange(4), seen, seen + delay))
    return sorted(records + rng.sample(records, count // 5), key=lambda r: r[5])


def plain_visits(records):
    visits = []
    in_time = {r for r in records if r[5] - r[4] <= 7 * 24 * HOUR}
    for r in sorted(in_time, key=lambda r: (r[1], r[4])):
        if visits and visits[-1][-1][1] == r[1] and r[4] - visits[-1][-1][4] < 6 * HOUR:
            visits[-1].append(r)
        else:
            visits.append([r])
    return sorted((v[0][1], v[0][4], v[-1][4], len(v), len({r[3] for r in v})) for v in visits)


def test_visits_do_not_depend_on_batches(spark, tmp_path):
    records = made_up_records(random.Random(5))
    for name, cuts in (("one", [0, 480]), ("many", [0, 90, 91, 300, 480])):
        base, state = str(tmp_path / name), str(tmp_path / f"{name}-state")
        for begin, end in zip(cuts, cuts[1:]):
            deliver(spark, base, "link_records", records[begin:end], RECORDS)
            found = streams.crawl_visits(spark, base, state)
        assert sorted(map(tuple, found.collect())) == plain_visits(records)
    version = streams.visits.Versions(spark, f"{state}/table").newest()
    kept = spark.read.parquet(*version["open"]).count()
    assert 0 < kept < 200  # records of ended visits are forgotten


def test_unfetched_pages_over_restarts(spark, tmp_path):
    rng = random.Random(6)
    records = made_up_records(rng, 60)
    fetches = [(i, page, START, START) for i, page in enumerate([1, 4, 4, 77, 6])]
    base, state = str(tmp_path / "in"), str(tmp_path / "state")
    for part in range(3):
        deliver(spark, base, "link_records", records[part::3], RECORDS)
        deliver(spark, base, "page_fetches", fetches[part::3], FETCHES)
        found = streams.unfetched_pages(spark, base, state)
    wanted = {}
    for _, src, dst, _, seen, _ in records:
        if dst is not None and dst not in {1, 4, 6}:
            first, linkers = wanted.get(dst, (seen, set()))
            wanted[dst] = min(first, seen), linkers | {src}
    assert {r.id: (r.first_seen, r.linkers) for r in found.collect()} == {page: (first, len(linkers)) for page, (first, linkers) in wanted.items()}


def test_empty_streams(spark, tmp_path):
    base = str(tmp_path / "in")
    deliver(spark, base, "link_records", [], RECORDS)
    deliver(spark, base, "page_fetches", [], FETCHES)
    assert streams.crawl_visits(spark, base).collect() == streams.unfetched_pages(spark, base).collect() == []

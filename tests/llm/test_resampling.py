"""Importance resampling against a plain version over made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from linkrank.llm import resampling
from linkrank.llm.resampling import nth_smallest, resample, word_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEA = "waves carry the old boat past the harbour wall and out to sea again "
HILL = "sheep graze on the green hill while clouds drift over the quiet valley "


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def plain(docs, target, percent, least, buckets, seed):
    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(x % buckets for x in features(text)[1])
    for text in target:
        wanted.update(x % buckets for x in features(text)[1])
    s, t = sum(own.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        if key is None:
            continue
        n, runs = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[x % buckets] + 1) * (s + buckets) / ((own[x % buckets] + 1) * (t + buckets)))) for x in runs)
        even = (int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([key, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(even))), None])
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[5] = place
    return sorted(map(tuple, rows), key=str)


@pytest.fixture
def docs():
    rows = [(i, (SEA if i % 3 else HILL) * (i % 7) + f"Page{i} ÄÖ-x2") for i in range(120)]
    return rows + [(500, None), (501, ""), (502, "  \n\t"), (503, SEA * 40), (503, SEA * 40), (None, SEA)]


@pytest.mark.parametrize("sliced", [False, True])
def test_equals_the_plain_version(spark, monkeypatch, docs, sliced):
    if sliced:
        monkeypatch.setattr(resampling, "SLICE", 16)
    rows = spark.createDataFrame([(k, t, 9) for k, t in docs], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(SEA * 3,), (None,), ("Harbour",)], "text string")
    found = resample(rows, target, percent=30, least_words=10, buckets=97, seed=7).select("id", "n_words", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, [SEA * 3, None, "Harbour"], 30, 10, 97, 7)


def test_runs_do_not_depend_on_the_slices(monkeypatch):
    whole = [x for _, runs in word_runs(SEA.encode() * 3) for x in runs.tolist()]
    monkeypatch.setattr(resampling, "SLICE", 5)
    parts = [x for _, runs in word_runs(SEA.encode() * 3) for x in runs.tolist()]
    assert Counter(parts) == Counter(whole)


def test_draws_texts_like_the_target(spark):
    rows = [(i, (SEA if i % 4 == 0 else HILL) * 5) for i in range(400)]
    target = spark.createDataFrame([(SEA * 50,)], "text string")
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=10).where("rank is not null")
    assert {r.id % 4 for r in drawn.collect()} == {0}


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, SEA * 2)], "doc_id long, text string")
    assert resample(none, none).collect() == []
    assert resample(one, none).select("id", "rank").collect() == [(1, None)]


@pytest.mark.parametrize("values", [range(1000), [5] * 600 + [7] * 400, [3] * 500 + list(range(4, 400)), [x**3 % 101 for x in range(900)]])
def test_cut_found_in_narrowing_brackets(spark, values):
    rows = spark.createDataFrame([(x,) for x in values], "value long")
    for n in (1, len(values) // 3, 600, len(values)):
        assert nth_smallest(rows, n, margin=0.0001, most=8) == sorted(values)[n - 1]

"""Passage removal against a plain model that compares every window."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.llm.passages import cut_repeated_passages


def plain(docs, window):
    """Per row: words, removed words, digest of the kept words."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (key, _), w in zip(docs, words, strict=True):
        for i in range(len(w) - window + 1):
            if key is not None:
                at = tuple(w[i : i + window])
                first[at] = min(key, first.get(at, key))
    out = []
    for (key, _), w in zip(docs, words, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if key is not None and first[tuple(w[i : i + window])] < key:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((key, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_docs(seed):
    """Random texts that share passages of several lengths, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab é x ox fox über 東京 Fox".split(" ")) + str(rng.randrange(60))
    shared = [[word() for _ in range(n)] for n in (15, 19, 20, 21, 45, 200)]
    docs = []
    for i in range(120):
        parts = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            parts += rng.choice(shared) + [word() for _ in range(rng.randrange(8))]
        docs.append((i * 3 % 127, "".join(w + rng.choice([" ", "\n", " \t ", "\r\n"]) for w in parts)))
    same = " ".join(word() for _ in range(40))
    odd = [None, "", "   \n", "one", same, same, "so " * 300, "so " * 200, " ".join(word() for _ in range(30000))]
    return docs + [(1000 + i, t) for i, t in enumerate(odd)] + [(1004, same), (None, same), (None, None)]


@pytest.mark.parametrize("most_cells", [1 << 30, 1 << 15])
def test_matches_the_plain_model(spark, most_cells):
    docs = made_up_docs(1)
    rows = spark.createDataFrame([(k, t, 7) for k, t in docs], "doc_id long, text string, n_words int").repartition(5)
    out = cut_repeated_passages(rows, window=20, most_cells=most_cells)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed"]
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    got = out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256)).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, 20)


def test_texts_without_repeats_stay_as_they_are(spark):
    docs = [(1, "  a  b\n"), (2, ""), (3, None)]
    out = cut_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == docs


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest

from linkrank.llm.near_copies import near_copy_groups


def plain(docs, words, percent):
    sets = []
    for _, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        last = max(len(found) - words + 1, 1 if found else 0)
        sets.append({tuple(found[i : i + words]) for i in range(last)})
    label = [key for key, _ in docs]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((key, len(s), own, key == own) for (key, _), s, own in zip(docs, sets, label, strict=True))


def made_up_docs():
    """Random texts with chains of edited copies, and odd rows."""
    rng = random.Random(3)
    docs = []
    for base in range(14):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 30, 90, 200]))]
        for _ in range(rng.randrange(1, 16)):
            docs.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(["New", "word", f"n{base}"])
    odd = [None, "", " \n ", "one", "ONE", "one two", "One  two", "one two three", "long " * 5000, "É a b c", "é a b c"]
    keys = rng.sample(range(1000), len(docs) + len(odd))
    docs = list(zip(keys, docs + odd, strict=True))
    return docs + [docs[0], docs[-1]]


@pytest.mark.parametrize("block_shingles,block_docs", [(1 << 16, 1 << 10), (150, 1 << 10), (1 << 16, 3)])
def test_matches_comparing_all_pairs(spark, block_shingles, block_docs):
    docs = made_up_docs()
    rows = spark.createDataFrame([(k, t, "x") for k, t in [*docs, (None, "one")]], "doc_id long, text string, n string").repartition(3)
    got = near_copy_groups(rows, words=3, percent=85, block_shingles=block_shingles, block_docs=block_docs)
    assert sorted(map(tuple, got.collect())) == plain(docs, 3, 85)


def test_many_short_texts_with_a_common_beginning(spark):
    """Made-up thanks that fall into one cluster of candidates, some of them written twice."""
    texts = [f"thank you all so very much for the lovely present dear name{i % 2900}" for i in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_copy_groups(rows, words=3, percent=85, block_docs=500).collect()
    assert {r.id: r.component_id for r in got} == {i: i % 2900 for i in range(3000)}


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

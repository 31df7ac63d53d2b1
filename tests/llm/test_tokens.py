"""Cached encoding, packing and the token store against the tokenizers library itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm import packing, token_store, tokens

ODD = ["", None, " ", " a  b\n\n c \U00003000x\U00003000y\x85 \x1c z  ", "I'll  don't\t's 'S <|endoftext|> x<|endoftext|>", "\xa0 \u2009 a\u3000 b\x85 c \u202f\n d", "Ünï ΑΣ ς e\U00000301 \U00000301a 日本 語 \U0001f600\U0000200dx 123 4.5", "\0 a"]


def made_up_texts(n=150):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["the", "An", "ü", "ing", ",", "7", "'s"]) for _ in range(rng.randrange(1, 4)))
    return ODD + ["".join(word() + rng.choice([" ", " ", "\n", "  "]) for _ in range(int(rng.paretovariate(0.6) * 5) % 2500)) for _ in range(n)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts, end):
    encode = Tokenizer.from_file(path(name))
    return [encode.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_library(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 5000)
    monkeypatch.setattr(tokens, "BLOCK", 3000)
    texts = made_up_texts()
    encode = tokens.Encoder(open(path(name), encoding="utf-8").read())
    found = []
    for i in range(0, len(texts), 70):
        for _, ids, bounds in encode.encode(pa.array(texts[i : i + 70], pa.string()), 3):
            found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == library_ids(name, texts, 3)


def test_pieces_fill_sequences_without_gaps(spark):
    texts = made_up_texts()
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no id")]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path("word_bpe_49k.json"), capacity=256).collect()
    ids = library_ids("word_bpe_49k.json", [t for _, t in rows], 0)
    wanted = [(key, n // 256, n, len(x[n : n + 256]), crc(x[n : n + 256])) for (key, _), x in zip(rows, ids, strict=True) for n in range(0, len(x), 256)]
    assert sorted((tuple(r[:5]) for r in got), key=str) == sorted(wanted, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(map(len, ids)) / 256 + 1


@pytest.mark.parametrize("seed", range(4))
def test_layout_uses_every_length_exactly(seed):
    rng = np.random.default_rng(seed)
    histogram = np.zeros(2049, np.int64)
    np.add.at(histogram, np.minimum(rng.lognormal(6, 1, [3, 500, 20000, 100000][seed]).astype(int) + 1, 2048), 1)
    used = np.zeros(2049, np.int64)
    layout = packing.fit(histogram)
    for pattern, repeats in layout:
        assert sum(pattern) <= 2048
        np.add.at(used, list(pattern), repeats)
    assert (used == histogram).all()
    least = (histogram * np.arange(2049)).sum() / 2048
    assert sum(n for _, n in layout) <= 1.002 * least + 2


def test_store_returns_every_document(spark, tmp_path):
    texts = made_up_texts()
    rows = [(i * 37 % 1009 - 50, t) for i, t in enumerate(texts)] + [(-50, ""), (None, "no id")]
    folder = str(tmp_path / "store")
    token_store.write_token_store(spark.createDataFrame(rows, "doc_id long, text string"), folder, path("byte_bpe_50k.json"), shard_tokens=3000)
    keyed = sorted(rows[:-1], key=lambda r: r[0])
    wanted, start = [], 0
    for (key, _), ids in zip(keyed, library_ids("byte_bpe_50k.json", [t for _, t in keyed], 2), strict=True):
        wanted.append((key, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_token_store(spark, folder).collect())) == sorted(wanted)


def test_store_finds_documents_by_key(spark, tmp_path):
    """Shards are small, and the documents of one repeated id fill several."""
    texts = made_up_texts(60)
    rows = [(i * 37 % 1009 - 50, t) for i, t in enumerate(texts)] + [(2000, "the same " * 300)] * 5 + [(2001, "last")]
    folder = str(tmp_path / "store")
    token_store.write_token_store(spark.createDataFrame(rows, "doc_id long, text string"), folder, path("byte_bpe_50k.json"), shard_tokens=500)
    wanted = dict(zip([k for k, _ in rows], library_ids("byte_bpe_50k.json", [t for _, t in rows], 2), strict=True))
    absent = [-(2**62), -51, 1500, 2002, 2**62]
    keys = spark.createDataFrame([(k,) for k in [*wanted, *absent, 2000, None]], "doc_id long")
    got = token_store.look_up(spark, folder, keys).collect()
    assert len(got) == len(wanted) + len(absent)
    assert {r.id: r.ids for r in got} == wanted | dict.fromkeys(absent)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, path("word_bpe_49k.json")).count() == 0
    token_store.write_token_store(none, str(tmp_path / "store"), path("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, str(tmp_path / "store")).count() == 0


def test_key_index_finds_its_keys_only():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5, 4000):
        keys = np.unique(rng.integers(-(2**62), 2**62, n))
        index = token_store.KeyIndex.from_bytes(token_store.KeyIndex.build(keys, np.arange(len(keys))).to_bytes())
        assert (index.find(keys) == np.arange(len(keys))).all()
        assert (index.find(rng.integers(-(2**62), 2**62, 1000)) == -1).all()

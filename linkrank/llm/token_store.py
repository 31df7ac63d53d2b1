"""Token ids of documents in binary shards with constant-time access by key.

The store is a folder of Parquet files in which a row is a shard: a run of
documents in ascending id order whose raw ids stand end to end in one binary
value.  Shards are numbered in that order.  Parquet serves as the envelope because Spark's committer then makes
the write safe against lost and repeated tasks on any file system.  Columns:

* ``keys``: the documents' ids, ascending, as 64-bit integers
* ``ends``: where each document ends in the payload, in tokens, as 64-bit integers
* ``index``: a minimal perfect hash of the keys (see ``KeyIndex``)
* ``payload``: the token ids, ``width`` bytes each; all numbers are little-endian
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tokens import encoder, sent
from linkrank.llm.words import mixed

#: A shard is closed once it holds this many tokens.
SHARD_TOKENS = 1 << 20
#: Mean number of keys that share a displacement.
BUCKET = 4
#: About how many keys are looked up in a shard at a time.
ASKED = 1 << 16
SHARD = "number long, first_id long, n_docs long, n_tokens long, width int, keys binary, ends binary, index binary, payload binary"


class KeyIndex:
    """Minimal perfect hash from distinct keys to 0..n-1, with a fingerprint and a row for each.

    Keys fall into buckets; each bucket stores a displacement under which its
    keys hit free slots, or for a single key the slot itself.  A lookup reads
    one displacement and one slot; the fingerprint there tells foreign keys,
    all but one in four billion.
    """

    def __init__(self, displacements: np.ndarray, prints: np.ndarray, rows: np.ndarray):
        self.displacements, self.prints, self.rows = displacements, prints, rows

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        n, buckets = len(keys), len(keys) // BUCKET + 1
        hashes = mixed(keys.view(np.uint64) + np.uint64(1))
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=buckets)
        begins = np.cumsum(sizes) - sizes
        displacements, free, slots = np.zeros(buckets, np.int64), np.ones(n, bool), np.zeros(n, np.int64)
        tries = np.arange(1, 65, dtype=np.int64)
        for b in np.argsort(-sizes, kind="stable").tolist():
            own = order[begins[b] : begins[b] + sizes[b]]
            if len(own) < 2:
                break
            first = 0
            while True:
                at = cls._slot(hashes[own][None, :], (tries + first)[:, None], n)
                ordered = np.sort(at, axis=1)
                fits = np.flatnonzero(free[at].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1))
                if len(fits):
                    break
                first += len(tries)
            displacements[b] = first + tries[fits[0]]
            slots[own] = at[fits[0]]
            free[at[fits[0]]] = False
        single = np.flatnonzero(sizes == 1)
        own, rest = order[begins[single]], np.flatnonzero(free)
        slots[own] = rest
        displacements[single] = -rest - 1
        prints, placed = np.zeros(n, np.uint32), np.zeros(n, np.int64)
        prints[slots], placed[slots] = (hashes >> np.uint64(32)).astype(np.uint32), rows
        return cls(displacements, prints, placed)

    @staticmethod
    def _slot(hashes: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
        return (mixed(hashes + displacement.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' rows, or -1 for keys that are not stored."""
        if not len(self.rows):
            return np.full(len(keys), -1)
        hashes = mixed(np.asarray(keys, np.int64).view(np.uint64) + np.uint64(1))
        moved = self.displacements[(hashes % np.uint64(len(self.displacements))).astype(np.int64)]
        slot = np.where(moved < 0, -moved - 1, self._slot(hashes, moved, len(self.rows)))
        return np.where(self.prints[slot] == (hashes >> np.uint64(32)).astype(np.uint32), self.rows[slot], -1)

    def to_bytes(self) -> bytes:
        head = np.array([len(self.displacements), len(self.rows)], np.int64)
        return b"".join(x.tobytes() for x in (head, self.displacements, self.rows, self.prints))

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        buckets, n = np.frombuffer(data, np.int64, 2)
        return cls(
            np.frombuffer(data, np.int64, buckets, 16),
            np.frombuffer(data, np.uint32, n, 16 + 8 * (buckets + n)),
            np.frombuffer(data, np.int64, n, 16 + 8 * buckets),
        )


class Shard:
    """One row of the store, opened for reading."""

    def __init__(self, width: int, keys: bytes, ends: bytes, index: bytes, payload: bytes):
        self.keys = np.frombuffer(keys, np.int64)
        self.ends = np.append(0, np.frombuffer(ends, np.int64))
        self.index = KeyIndex.from_bytes(index)
        self.ids = np.frombuffer(payload, f"<u{width}")

    def row(self, row: int) -> np.ndarray:
        return self.ids[self.ends[row] : self.ends[row + 1]]

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document ``key``, or None if the shard lacks it."""
        row = int(self.index.find(np.array([key]))[0])
        return None if row < 0 or self.keys[row] != key else self.row(row)


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end: int = 2, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS
) -> None:
    """Tokenize every whole text, append ``end`` and write the shards to the new folder ``path``.

    A null text is empty.  Rows without an id have no key and are left out.
    Repeated ids are all stored; access by key gives the first.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(_shards(sent(docs.sparkSession, tokenizer), end, shard_tokens), SHARD).write.parquet(path)


def _shards(tokenizer, end: int, shard_tokens: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        keys, sizes, payload, held = [], [], [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, ids, bounds in encode.encode(batch.column("text"), end):
                keys.append(batch.column("id").to_numpy()[first : first + len(bounds) - 1])
                sizes.append(np.diff(bounds))
                payload.append(ids.astype(f"<u{width}").tobytes())
                held += len(ids)
                if held >= shard_tokens:
                    yield _shard(number, keys, sizes, payload, width)
                    number += 1
                    keys, sizes, payload, held = [], [], [], 0
        encode.forget()
        if keys:
            yield _shard(number, keys, sizes, payload, width)

    return build


def _shard(number: int, keys: list, sizes: list, payload: list, width: int) -> pa.RecordBatch:
    key, ends = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
    distinct, rows = np.unique(key, return_index=True)
    values = [number, int(key[0]), len(key), int(ends[-1]), width, key.tobytes(), ends.astype(np.int64).tobytes()]
    values += [KeyIndex.build(distinct, rows).to_bytes(), b"".join(payload)]
    kinds = [*[pa.int64()] * 4, pa.int32(), *[pa.binary()] * 4]
    names = [column.split()[0] for column in SHARD.split(", ")]
    return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every stored document, looked up by key in the files.

    ``start`` counts the ids of all documents before it.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    earlier = F.sum("n_tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("number", F.coalesce(earlier, F.lit(0)).alias("base"))  # two numbers a shard
    found = shards.select("number", "width", "keys", "ends", "index", "payload").mapInArrow(
        _documents, "number long, id long, start long, n_tokens long, ids_crc32 long"
    )
    return found.join(bases, "number").select("id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            number, *parts = (column[at].as_py() for column in batch.columns)
            shard = Shard(*parts)
            again = np.append(False, shard.keys[1:] == shard.keys[:-1])
            rows = np.where(again, np.arange(len(shard.keys)), shard.index.find(shard.keys))
            sums = [zlib.crc32(shard.row(row).astype("<u4")) for row in rows.tolist()]
            starts, ends = shard.ends[rows], shard.ends[rows + 1]
            yield pa.record_batch(
                {
                    "number": np.full(len(rows), number),
                    "id": shard.keys,
                    "start": starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def look_up(spark: SparkSession, path: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id, ids`` for each distinct key: its document's token ids, or null if the store lacks it.

    Only shards whose range of ids a key falls into are searched, each through
    its index.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    wanted = keys.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    begins = shards.select("number", "first_id").orderBy("number").toPandas()  # two numbers a shard
    shared = spark.sparkContext.broadcast((begins["number"].to_numpy(np.int64), begins["first_id"].to_numpy(np.int64)))
    places = wanted.mapInArrow(_places(shared), "number long, id long")
    blocks = places.groupBy("number").agg(F.ceil(F.count("*") / ASKED).alias("blocks"))
    asked = places.join(blocks, "number").groupBy("number", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(F.collect_list("id").alias("asked"))
    rows = asked.join(shards, "number").select("number", "asked", "width", "keys", "ends", "index", "payload")
    found = rows.mapInArrow(_answers, "number long, id long, ids array<int>")
    return wanted.join(found.groupBy("id").agg(F.min_by("ids", "number").alias("ids")), "id", "left")


def _places(shared):
    """The shards that may hold a key first: the last that begins below it, and the first that begins with it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, first = shared.value
        for batch in batches:
            ids = batch.column("id").to_numpy()
            at = np.searchsorted(first, ids)
            below, equal = at > 0, at < np.searchsorted(first, ids, "right")
            yield pa.record_batch({"number": numbers[np.append(at[below] - 1, at[equal])], "id": np.append(ids[below], ids[equal])})

    return place


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            number, asked, *parts = (column[at].as_py() for column in batch.columns)
            shard = Shard(*parts)
            found = [(key, ids) for key in asked if (ids := shard.get(key)) is not None]
            bounds = np.cumsum([0, *(len(ids) for _, ids in found)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *(ids.astype(np.int32) for _, ids in found)])
            yield pa.record_batch(
                {
                    "number": np.full(len(found), number, np.int64),
                    "id": np.array([key for key, _ in found], np.int64),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)),
                }
            )

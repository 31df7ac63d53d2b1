"""Groups of nearly equal documents, by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is everything reachable over links.

Banding usually takes fresh minhashes for every table.  Here two small
collections of ``half`` hash groups are computed, and every pair of one group
from each keys a table: ``half**2`` tables from ``2 * half`` groups, about the
square root of the minhashes.  Documents that share a key are candidates, and
only full shingle sets decide.

Work stays near linear where copies pile up.  Equal sets are one class from
the start; a key links its documents to one of them, not to each other; and
the clusters that this gives are compared in blocks of bounded size, which
return a few edges each instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.blocks import common_counts, forest
from linkrank.llm.words import WORD_BASE, mixed, span_hashes, word_blocks
from linkrank.operators.components import connected_components
from linkrank.session import stored

#: Hash groups in each of the two collections, and minhashes in a group.
HALF, GROUP = 9, 3
#: Shingles and documents in a block of compared documents; a larger set is a block of its own.
BLOCK_SHINGLES, BLOCK_DOCS = 1 << 16, 1 << 10


def near_copy_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    half: int = HALF,
    block_shingles: int = BLOCK_SHINGLES,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for each row with an id.

    Texts are compared with A-Z as a-z, by their distinct runs of ``words``
    words.  A shorter text is one shingle, its whole word sequence.  A null,
    empty or blank text has none and is linked with nothing.  Links need
    ``100 * common >= percent * united``.  ``component_id`` is the smallest id
    of the group and ``kept`` marks that row.  Rows with a null id are left
    out; repeated rows each get a row of the same values, and an id with several
    texts is linked by each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = stored(texts.mapInArrow(_signatures(words, half), _SIGNED), "signatures")
    classes = stored(
        signed.where("n > 0")
        .groupBy("set1", "set2", "n")
        .agg(F.min("id").alias("head"), F.first("left").alias("left"), F.first("right").alias("right")),
        "classes",
    )
    clusters = connected_components(_shared_keys(classes), "head", "lead")
    links = _links(texts, classes, clusters, words, percent, block_shingles, block_docs)
    groups = connected_components(links, "a", "b")
    placed = classes.join(groups.withColumnRenamed("id", "head"), "head", "left").select(
        "set1", "set2", "n", F.coalesce("component", "head").alias("component")
    )
    return (
        signed.where("n > 0")
        .select("set1", "set2", "n", "id")
        .join(placed, ["set1", "set2", "n"])
        .select("id", "n", "component")
        .unionByName(signed.where("n = 0").select("id", "n", F.col("id").alias("component")))
        .select(
            "id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
        )
    )


_SIGNED = "id long, n long, set1 long, set2 long, left array<long>, right array<long>"


def shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, the sizes of the distinct shingle sets, and their values end to end."""
    for block in word_blocks(texts, fold_case=True):
        counts = np.bincount(block.row, minlength=block.texts)
        begins = np.cumsum(counts) - counts
        runs = block.runs(words)
        short = np.flatnonzero((counts > 0) & (counts < words))
        starts = np.append(runs, begins[short])
        lengths = np.append(np.full(len(runs), words), counts[short])
        row = np.append(block.row[runs], short)
        values = mixed(span_hashes(block.hashes, starts, starts + lengths, WORD_BASE) + lengths.astype(np.uint64))
        order = np.lexsort((values, row))
        row, values = row[order], values[order]
        new = np.append(True, (row[1:] != row[:-1]) | (values[1:] != values[:-1])) if len(row) else np.zeros(0, bool)
        yield block.first, np.bincount(row[new], minlength=block.texts), values[new]


def _signatures(words: int, half: int):
    factors = mixed(np.arange(1, 2 * half * GROUP + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, values in shingles(batch.column("text"), words):
                some = np.flatnonzero(sizes)
                begins = (np.cumsum(sizes) - sizes)[some]
                sums, keys = np.zeros((2, len(sizes)), np.uint64), np.zeros((len(sizes), 2 * half), np.uint64)
                if len(some):
                    sums[0, some] = np.add.reduceat(values, begins)
                    sums[1, some] = np.add.reduceat(mixed(values), begins)
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(values * factor, begins)
                        keys[some, i // GROUP] = mixed(keys[some, i // GROUP] + least)
                halves = [
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, len(sizes) * half + 1, half, dtype=np.int32)),
                        pa.array(np.ascontiguousarray(part).reshape(-1).view(np.int64)),
                    )
                    for part in (keys[:, :half], keys[:, half:])
                ]
                yield pa.record_batch(
                    [batch.column("id").slice(first, len(sizes)), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), *halves],
                    names=["id", "n", "set1", "set2", "left", "right"],
                )

    return sign


def _shared_keys(classes: DataFrame) -> DataFrame:
    """Each document with the first one that shares a table's key with it."""
    keys = F.flatten(
        F.transform("left", lambda x, i: F.transform(F.col("right"), lambda y, j: F.xxhash64(i, j, x, y)))
    )
    keyed = classes.select("head", F.explode(keys).alias("key"))
    leads = keyed.groupBy("key").agg(F.min("head").alias("lead"), F.max("head").alias("last")).where("lead < last")
    return keyed.join(leads.drop("last"), "key").where("head > lead").select("head", "lead").distinct()


def _links(texts: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int, block_shingles: int, block_docs: int) -> DataFrame:
    """Edges that connect what true links connect within each cluster.

    A cluster above the block size is cut by set size into bands, such that
    linked sets lie in the same or neighbouring bands, and bands into blocks
    by a hash of the id.  Every two blocks that can hold a link meet.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(float(np.log(100 / percent) + 1e-9))).cast("long")
    members = stored(
        clusters.select(F.col("id").alias("head"), F.col("component").alias("cluster")).join(
            classes.select("head", "n", band.alias("band")), "head"
        ),
        "members",
    )
    blocks = lambda shingles, docs: F.greatest(F.ceil(shingles / block_shingles), F.ceil(docs / block_docs))
    sizes = members.groupBy("cluster", "band").agg(F.sum("n").alias("total"), F.count("*").alias("docs"))
    whole = sizes.groupBy("cluster").agg((blocks(F.sum("total"), F.sum("docs")) == 1).alias("small"))
    parts = blocks(F.col("total"), F.col("docs"))
    bands = sizes.join(whole, "cluster").select("cluster", "band", "small", parts.alias("parts"))
    above = bands.select("cluster", (F.col("band") - 1).alias("band"), F.col("parts").alias("above"))
    below = bands.select("cluster", (F.col("band") + 1).alias("band"), F.col("parts").alias("below"))
    plan = bands.join(above, ["cluster", "band"], "left").join(below, ["cluster", "band"], "left")
    own = F.pmod(F.xxhash64("head"), F.col("parts"))
    meets = F.expr(
        """case when small then array(named_struct('low', 0L, 'i', 0L, 'j', -1L)) else concat(
            transform(sequence(0L, parts - 1), x -> named_struct('low', band, 'i', least(own, x), 'j', greatest(own, x))),
            if(above is null, array(), transform(sequence(0L, above - 1), x -> named_struct('low', band, 'i', own, 'j', -2 - x))),
            if(below is null, array(), transform(sequence(0L, below - 1), x -> named_struct('low', band - 1, 'i', x, 'j', -2 - own)))
        ) end"""
    )
    placed = members.join(plan, ["cluster", "band"]).withColumn("own", own).select("head", "cluster", meets.alias("meets"))
    # A repeated row meets itself, which links nothing new.
    sets = texts.join(stored(placed.withColumnRenamed("head", "id"), "placed"), "id").mapInArrow(_sets(words), "id long, cluster long, meets array<struct<low: long, i: long, j: long>>, shingles binary")
    met = sets.select("id", "cluster", F.explode("meets").alias("meet"), "shingles").select("id", "cluster", "meet.*", "shingles")
    return met.groupBy("cluster", "low", "i", "j").applyInArrow(_compare(percent), "a long, b long")


def _sets(words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, values in shingles(batch.column("text"), words):
                offsets = np.append(0, np.cumsum(sizes) * 8).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])
                rest = [batch.column(c).slice(first, len(sizes)) for c in ("id", "cluster", "meets")]
                yield pa.record_batch([*rest, packed], names=["id", "cluster", "meets", "shingles"])

    return build


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        packed = table.column("shingles").to_pylist()
        sizes = np.array([len(x) // 8 for x in packed])
        common = common_counts(np.frombuffer(b"".join(packed), np.uint64), sizes)
        alike = np.zeros(common.shape, bool)
        for row, size in enumerate(sizes):
            alike[row] = (100 + percent) * common[row].astype(np.int64) >= percent * (size + sizes)
        first = forest(alike)
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return compare

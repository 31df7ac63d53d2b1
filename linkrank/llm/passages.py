"""Removal of word passages that an earlier document already holds.

Every run of ``window`` consecutive words that also occurs in a document with
a smaller id is cut out.  Most windows occur once, so a count-min sketch
first tells which can be repeated at all; only those are grouped exactly.

Each window is counted under its anchor, the smallest hash among the short
word groups inside it.  Equal windows have equal anchors, so an anchor's
count is never below its window's, and neighbouring windows mostly share one,
which keeps the sketch at a twentieth of the windows.  Partitions count their
own cells, Spark adds them up, and only one bit a cell (counted at least
twice) goes back to the tasks.  A crowded sketch lets more windows through to
the exact grouping and loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import WORD_BASE, Block, mixed, span_hashes, word_blocks
from linkrank.session import stored

#: Words in the groups that anchor a window.
GROUP = 12
#: Rows of the sketch; a window counts as repeated when its cell is in every row.
DEPTH = 2
#: Most cells in a row of the sketch: the bits sent to each task stay under 256 MB.
MOST_CELLS = 1 << 30
_SECOND_BASE = 0xA0761D6478BD642F


def cut_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", most_cells: int = MOST_CELLS
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    Words are ``[^\\x20\\x09-\\x0D]+``, compared unchanged.  A word goes when a
    window that covers it also starts in a document with a smaller id; windows
    are judged on the input, not on what is left.  The space before a cut
    stays.  Texts below ``window`` words, empty and null texts are returned as
    they are (null has no words).  Rows with a null id are neither cut nor
    compared with.  Repeated rows are all cut alike and never against each
    other.  Input columns named ``n_words`` or ``n_removed`` are replaced.
    """
    if window < GROUP:
        raise ValueError(f"window must be at least {GROUP} words")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(F.col(text_col)).alias("version"),
    )
    copies = _whole_copies(docs, id_col, text_col)
    bits, width = _repeated_cells(docs.select(F.col(text_col).alias("text")).where("text is not null"), window, most_cells)
    own = rows.join(copies, ["id", "version"], "left_anti").select("id", "version", F.col("row")[text_col].alias("text"))
    windows = own.where("id is not null and text is not null").mapInArrow(
        _candidates(window, bits, width), "h1 long, h2 long, id long, version long, start int"
    )
    firsts = (
        windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    )
    found = (
        windows.join(firsts, ["h1", "h2"])
        .where("id > first")
        .groupBy("id", "version")
        .agg(F.collect_list("start").alias("starts"))
    )
    marked = rows.join(found, ["id", "version"], "left").join(copies.withColumn("copy", F.lit(True)), ["id", "version"], "left")
    joined = marked.select("row", _cutter(window)(F.col("row")[text_col], "starts", F.coalesce("copy", F.lit(False))).alias("cut"))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return joined.select(
        *[(F.when(F.col("row")[c].isNotNull(), F.col("cut.text")) if c == text_col else F.col("row")[c]).alias(c) for c in kept],
        F.col("cut.n_words").alias("n_words"),
        F.col("cut.n_removed").alias("n_removed"),
    )


def _whole_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, version`` of rows whose whole text a smaller id has too.

    All their windows are repeated and none is a first one, so they need not
    be looked at again.
    """
    digests = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("version"), F.xxhash64(F.lit(1), F.col(text_col)).alias("check")
    )
    digests = stored(digests, "digests")
    heads = digests.groupBy("version", "check").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last").drop("last")
    return stored(digests.join(heads, ["version", "check"]).where("id > head").select("id", "version").distinct(), "copies")


def anchors(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the block's windows, and each window's anchor."""
    runs = block.runs(window)
    if not len(runs):
        return runs, np.zeros(0, np.uint64)
    heads = np.arange(len(block.row) - GROUP + 1)
    least = mixed(span_hashes(block.hashes, heads, heads + GROUP, WORD_BASE))
    span, have = window - GROUP + 1, 1
    while have < span:  # least over ever wider stretches; the last step overlaps
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return runs, least[runs]


def cells(values: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mixed(values + np.uint64((row + 1) * _SECOND_BASE % 2**64)) & np.uint64(width - 1)).astype(np.int64)


def _repeated_cells(texts: DataFrame, window: int, most_cells: int):
    """The merged sketch: a broadcast bit array for each row, and its width."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = 1 << 15
    while width < min(size // 16, most_cells):
        width *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                runs, values = anchors(block, window)
                pairs = np.unique(np.stack([block.row[runs].astype(np.uint64), values]), axis=1)[1] if len(runs) else values
                for row in range(DEPTH):
                    found, times = np.unique(cells(pairs, row, width) + row * width, return_counts=True)
                    yield pa.record_batch({"cell": found, "times": times})

    merged = (
        texts.mapInArrow(count, "cell long, times long")
        .groupBy("cell")
        .agg(F.sum("times").alias("times"))
        .where("times > 1")
        .groupBy(F.bitmap_bucket_number(F.col("cell") + 1).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("cell") + 1)).alias("bits"))
    )
    bits = np.zeros(DEPTH * width // 8, np.uint8)
    for bucket, part in merged.toLocalIterator():
        bits[4096 * (bucket - 1) : 4096 * bucket] = np.frombuffer(bytes(part), np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits), width


def _candidates(window: int, bits, width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
            for block in word_blocks(batch.column("text")):
                runs, values = anchors(block, window)
                repeated = np.ones(len(runs), bool)
                for row in range(DEPTH):
                    cell = cells(values, row, width) + row * width
                    repeated &= (bits.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
                runs = runs[repeated]
                rows = block.row[runs]
                hashes = [span_hashes(block.hashes, runs, runs + window, base) for base in (WORD_BASE, _SECOND_BASE)]
                yield pa.record_batch(
                    {
                        "h1": mixed(hashes[0]).view(np.int64),
                        "h2": mixed(hashes[1]).view(np.int64),
                        "id": ids[block.first + rows],
                        "version": versions[block.first + rows],
                        "start": (runs - np.searchsorted(block.row, rows)).astype(np.int32),
                    }
                )

    return find


def _cutter(window: int):
    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        parts, words, removed = [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        lengths = np.diff(starts.offsets.to_numpy())
        copied = copies.to_numpy(zero_copy_only=False)
        owner, flat = np.repeat(np.arange(len(texts)), lengths), starts.flatten().to_numpy()
        for block in word_blocks(texts):
            here = slice(*np.searchsorted(owner, [block.first, block.first + block.texts]))
            at = np.searchsorted(block.row, owner[here] - block.first) + flat[here]
            change = np.zeros(len(block.row) + window + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            rows = slice(block.first, block.first + block.texts)
            words[rows] = np.bincount(block.row, minlength=block.texts)
            gone = (np.cumsum(change)[: len(block.row)] > 0) | (copied[rows] & (words[rows] >= window))[block.row]
            removed[rows] = np.bincount(block.row[gone], minlength=block.texts)
            # A cut word takes the space after it along, up to the next word or the end of its text.
            until = np.minimum(np.append(block.starts[1:], len(block.data)), block.offsets[block.row + 1])
            edges = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(edges, block.starts[gone], 1)
            np.add.at(edges, until[gone], -1)
            keep = np.cumsum(edges[:-1]) == 0
            offsets = np.append(0, np.cumsum(keep))[block.offsets].astype(np.int32)
            parts.append(
                pa.Array.from_buffers(
                    pa.string(), block.texts, [None, pa.py_buffer(offsets), pa.py_buffer(block.data[keep].tobytes())]
                )
            )
        text = pa.concat_arrays(parts) if parts else pa.array([], pa.string())
        return pa.StructArray.from_arrays([text, pa.array(words), pa.array(removed)], ["text", "n_words", "n_removed"])

    return cut

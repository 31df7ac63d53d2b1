"""SentencePiece ids of texts through a relational lattice, and texts from ids.

The model file's pieces are a table.  Words are exploded into all substrings
up to the longest piece, an equi-join with the table leaves the lattice's
edges, and a fold over each word's edges, best score first, picks the path:
an edge is taken when it joins two neighbouring pieces of the path so far.
That is the segmentation of a byte-pair model, which the path of the highest
total score is not.

The corpus's frequent words go through the lattice in Spark, once each, and
their paths are sent to all tasks.  There are at most ``1 / SHARE`` of them
by definition.  The tasks fold the lattices of the others as they meet them,
and those of words above ``LONG`` characters, such as whole texts in languages
without spaces: a fold in SQL copies its state at each edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkrank.llm.tokens import BLOCK, LETTER, PartEncoder
from linkrank.llm.words import byte_blocks
from linkrank.session import stored

#: The part of all words that a word must make up to count as frequent.
SHARE = 1e-6
LONG = 64
SPACE = "\u2581"
#: No piece holds a line feed, or a space after another character, so texts can be cut there.


@dataclass
class Pieces:
    """A model's pieces: id and cost by string, ids of single bytes, and the bytes that each id stands for.

    ``begun`` leads from a piece's first character to the next: the cost of what
    has been read, infinity if that is no piece, and where to go on, if anywhere.
    ``apart`` are the punctuation marks that follow a letter in no piece.
    """

    ids: dict[str, int]
    costs: dict[str, float]
    single: list[int]
    spelled: list[bytes]
    longest: int
    begun: dict[str, tuple]
    apart: np.ndarray

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("pieces that reach over a space or line feed are not supported")
        single = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        spelled = [b""] * len(every)
        for byte, i in enumerate(single):
            spelled[i] = bytes([byte])
        for piece, i in ids.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        costs = {piece: -model.get_score(i) for piece, i in ids.items()}
        joined = {mark for piece in ids for letter, mark in zip(piece, piece[1:], strict=False) if letter.isascii() and letter.isalpha()}
        apart = np.isin(np.arange(256), [ord(mark) for mark in ",.;:!?" if mark not in joined])
        return cls(ids, costs, single, spelled, max(map(len, ids), default=1), _begun(costs), apart)

    def path(self, word: str) -> list[int]:
        """Where the pieces of a word begin and end: the lattice and its fold for one word."""
        edges, size = [], len(word)
        for start in range(size - 1):
            ahead = self.begun
            for end in range(start, size):
                step = ahead.get(word[end])
                if step is None:
                    break
                cost, ahead = step
                if cost < inf and end > start:
                    edges.append((cost, end + 1, -start))
                if ahead is None:
                    break
        edges.sort()
        following = list(range(1, size + 1)) + [0]
        for _, end, start in edges:
            middle = following[-start]
            if 0 < middle < size and following[middle] == end:
                following[-start], following[middle] = end, 0
        cuts = [0]
        while cuts[-1] < size:
            cuts.append(following[cuts[-1]])
        return cuts

    def along(self, word: str, cuts: list[int]) -> list[int]:
        """Ids on a path; a character without a piece becomes its bytes."""
        found = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            piece = self.ids.get(word[start:end])
            found += [piece] if piece is not None else [self.single[b] for b in word[start:end].encode()]
        return found


def _begun(costs: dict[str, float]) -> dict[str, tuple]:
    tree: dict = {}
    for piece, cost in costs.items():
        level = tree
        for character in piece[:-1]:
            entry = level.setdefault(character, [inf, {}])
            level = entry[1]
        level.setdefault(piece[-1], [inf, {}])[0] = cost
    waiting = [tree]
    while waiting:
        level = waiting.pop()
        for character, (cost, below) in level.items():
            level[character] = (cost, below or None)
            if below:
                waiting.append(below)
    return tree


def word_counts(docs: DataFrame, pieces: Broadcast[Pieces], text_col: str = "text") -> DataFrame:
    """``word, count`` for every distinct word, counted by block of texts before Spark adds the blocks up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PieceEncoder(pieces.value, {})
        for batch in batches:
            for _, data, offsets in byte_blocks(cutter.prepared(batch.column(0)), BLOCK):
                _, words = cutter.parts(data, offsets)
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.record_batch({"word": words.dictionary.cast(pa.large_string()).cast(pa.string()), "count": pa.array(counts, pa.int64())})

    counted = docs.where(F.col(text_col) != "").select(text_col).mapInArrow(count, "word string, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def frequent_paths(docs: DataFrame, pieces: Broadcast[Pieces], text_col: str = "text", share: float = SHARE) -> DataFrame:
    """``word, cuts`` for the words that make up at least ``share`` of all, their lattices joined and folded in Spark."""
    counts = stored(word_counts(docs, pieces, text_col).where(F.length("word").between(1, LONG)), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") >= max(share * total, 1)).select("word")
    return lattice_paths(frequent, _table(docs.sparkSession, pieces.value), pieces.value.longest)


def lattice_paths(words: DataFrame, table: DataFrame, longest: int) -> DataFrame:
    """``word, cuts``: for each distinct word where its pieces begin and end."""
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    ends = F.explode(F.sequence(F.col("start") + 1, F.least(size, F.col("start") + longest))).alias("end")
    spans = starts.select("word", "start", ends).select(
        "word", "start", "end", F.translate(F.expr("substring(word, start + 1, end - start)"), " ", SPACE).alias("piece")
    )
    # Single characters stay so that every word keeps a row; they join nothing.
    edges = spans.join(F.broadcast(table), "piece", "left").where("cost is not null or end = start + 1")
    in_order = F.array_sort(F.collect_list(F.struct(F.coalesce("cost", F.lit(0.0)).alias("cost"), "end", (-F.col("start")).alias("start"))))
    fold = """aggregate(edges, sequence(0, length(word)), (cuts, edge) -> if(
        array_position(cuts, -edge.start) > 0 and array_position(cuts, edge.end) = array_position(cuts, -edge.start) + 2,
        filter(cuts, cut -> cut <= -edge.start or cut >= edge.end), cuts))"""
    return edges.groupBy("word").agg(in_order.alias("edges")).select("word", F.expr(fold).alias("cuts"))


def _table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    return spark.createDataFrame(list(pieces.costs.items()), "piece string, cost double")


class PieceEncoder(PartEncoder):
    def __init__(self, pieces: Pieces, paths: dict[str, list[int]]):
        super().__init__()
        self.pieces, self.paths = pieces, paths

    def prepared(self, texts: pa.Array) -> pa.Array:
        plain = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        return pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(" ", plain, ""))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where matches of ``WORD`` begin, and punctuation marks that no piece joins to a letter before them."""
        space, line = data == 32, data == 10
        found = space | line
        found[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1] | (self.pieces.apart[data[1:]] & LETTER[data[:-1]])
        return found

    def ids_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for part in parts:
            cuts, word = self.paths.get(part), part.replace(" ", SPACE)
            found.append(self.pieces.along(word, self.pieces.path(word) if cuts is None else cuts))
        sizes = np.array([len(ids) for ids in found])
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes


def encode(docs: DataFrame, model: str, text_col: str = "text", share: float = SHARE) -> DataFrame:
    """``docs`` with the column ``ids``, equal to what the model's own library gives for each whole text.

    A null text has null ids, an empty one none.  An input column ``ids`` is
    replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model))
    paths = {word: list(cuts) for word, cuts in frequent_paths(docs, pieces, text_col, share).toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast(paths)
    made: list[PieceEncoder] = []

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceEncoder(pieces.value, shared.value))
        parts = []
        for _, found, bounds in made[0].encode(texts):
            parts.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.astype(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn("ids", F.when(F.col(text_col).isNotNull(), ids(text_col)))


def decode(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with ``text_col`` spelled out from ids; null ids give null.

    Control ids and ids that the model lacks are silent, and bytes that are
    not UTF-8 become U+FFFD.
    """
    shared = rows.sparkSession.sparkContext.broadcast(Pieces.load(model).spelled)
    made: list[pa.Array] = []

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        if not made:
            made.append(pa.array([*shared.value, b""], pa.large_binary()))
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        firsts = np.append(np.flatnonzero(np.diff(ends // BLOCK, prepend=-1)), len(ids))
        return pa.chunked_array([_spelled(ids[a:b], made[0]) for a, b in zip(firsts, firsts[1:], strict=False)], pa.string()).combine_chunks()

    return rows.withColumn(text_col, text(ids_col))


def _spelled(ids: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The text of each list of ids; the last of ``spelled`` stands for ids that are silent."""
    silent = len(spelled) - 1
    flat = pc.fill_null(ids.flatten(), silent).to_numpy()
    parts = spelled.take(pa.array(np.where((flat >= 0) & (flat < silent), flat, silent)))
    bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[bounds + parts.offset]
    data = np.frombuffer(parts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    begun = np.flatnonzero(np.diff(offsets))
    spaces = begun[data[offsets[begun]] == 32]  # texts that begin with the space put before them
    data = np.delete(data, offsets[spaces])
    offsets = offsets - np.append(0, np.cumsum(np.bincount(spaces, minlength=len(ids))))
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        texts = whole.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # some bytes are not UTF-8
        texts = pa.array([text.decode(errors="replace") for text in whole.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, None)

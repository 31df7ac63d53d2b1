"""Packing of tokenized documents into sequences of fixed capacity.

Only lengths decide how documents fit together, and there are at most
``capacity`` of them.  Spark counts the lengths; the counts, never the
documents, are laid out as patterns of a few lengths that nearly fill a
sequence, each with a number of repeats.  Non-negative least squares fits the
repeats to the counts, rounding down keeps them possible, and best fit places
what is left.  Each document then finds its own place from its length and its
number among documents of that length, so nothing is sorted or gathered.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tokens import encoder, sent
from linkrank.session import stored

#: Partner lengths tried for each length, and rounds of the fit.
PARTNERS, ROUNDS = 10, 200

Layout = list[tuple[tuple[int, ...], int]]


def pack(
    docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset`` for each piece of each row.

    A row's ids are those of its text without special tokens, then ``end``; a
    null text is empty.  Documents above ``capacity`` are cut into pieces of
    that length, the last one as long as what remains; others stay whole.
    ``start`` counts the row's ids before the piece, ``offset`` the
    sequence's.  Repeated rows and rows without an id are packed like others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(sent(docs.sparkSession, tokenizer), end, capacity), _PIECE), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        histogram[length] = n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("earlier"))
    place = _placer(docs.sparkSession.sparkContext.broadcast(_slots(fit(histogram))))
    return (
        pieces.join(firsts, ["length", "part"])
        .withColumn("place", place("length", F.col("earlier") + F.col("turn")))
        .select("id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )


_PIECE = "id long, piece int, start long, length long, ids_crc32 long, part int, turn long"


def _pieces(tokenizer, end: int, capacity: int):
    """Cuts rows into pieces and numbers those of equal length within the partition."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            keys = batch.column("id").to_pylist()
            for row, ids, bounds in encode.encode(batch.column("text"), end):
                rows = []
                for key, first, last in zip(keys[row:], bounds[:-1].tolist(), bounds[1:].tolist()):
                    for piece, start in enumerate(range(first, last, capacity)):
                        length = min(capacity, last - start)
                        rows.append((key, piece, start - first, length, zlib.crc32(ids[start : start + length]), part, seen[length]))
                        seen[length] += 1
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], schema=_ARROW)
        encode.forget()

    return cut


_ARROW = pa.schema(
    [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("turn", pa.int64())]
)


def fit(histogram: np.ndarray) -> Layout:
    """Patterns of lengths and their repeats that use up ``histogram`` (counts by length) in few sequences."""
    capacity, left = len(histogram) - 1, histogram.copy()
    patterns = _patterns(histogram)
    layout: Layout = []
    for pattern, repeats in sorted(zip(patterns, _repeats(patterns, histogram), strict=True), key=lambda x: -sum(x[0])):
        need = Counter(pattern)
        repeats = min(int(repeats), *(int(left[x]) // n for x, n in need.items()))
        if repeats:
            layout.append((pattern, repeats))
            for x, n in need.items():
                left[x] -= n * repeats
    return layout + _best_fit(left, capacity)


def _patterns(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Sets of up to four lengths that occur: some chosen to share a sequence, the last the longest that still fits."""
    capacity, lengths = len(histogram) - 1, np.flatnonzero(histogram)
    if not len(lengths):
        return []
    spread = np.cumsum(histogram[lengths]) / histogram.sum()
    partners = np.unique(lengths[np.searchsorted(spread, (np.arange(PARTNERS) + 0.5) / PARTNERS)])
    found = set()
    for a in lengths.tolist():
        for begun in [(a,), *((a, b) for b in partners.tolist()), *((a, b, b) for b in partners.tolist())]:
            room = capacity - sum(begun)
            if room < 0:
                continue
            last = int(np.searchsorted(lengths, room, "right")) - 1
            pattern = (*begun, int(lengths[last])) if last >= 0 else begun
            if sum(pattern) >= 0.99 * capacity:
                found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(found)


def _repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares of the lengths used against ``histogram``, by multiplicative updates."""
    if not patterns:
        return np.zeros(0)
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate([np.array(p) for p in patterns])
    times = np.full(len(patterns), histogram.sum() / len(patterns) / 3)
    wanted = np.bincount(column, histogram[length].astype(float), len(patterns))
    for _ in range(ROUNDS):
        used = np.bincount(length, times[column], len(histogram))
        times *= wanted / np.maximum(np.bincount(column, used[length], len(patterns)), 1e-12)
    return times


def _best_fit(left: np.ndarray, capacity: int) -> Layout:
    """Longest first, each into the fullest sequence with room; equal sequences move together."""
    rooms: list[int] = [capacity]
    open_: dict[int, Counter] = {capacity: Counter({(): int(left.sum())})}
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = rooms[bisect_left(rooms, length)]
            pattern, count = next(iter(open_[room].items()))
            moved = min(n, count)
            n -= moved
            _add(open_, rooms, room, pattern, -moved)
            _add(open_, rooms, room - length, (*pattern, length), moved)
    return [(p, count) for kinds in open_.values() for p, count in kinds.items() if p]


def _add(open_: dict[int, Counter], rooms: list[int], room: int, pattern: tuple[int, ...], count: int) -> None:
    if room not in open_:
        open_[room] = Counter()
        insort(rooms, room)
    open_[room][pattern] += count
    if not open_[room][pattern]:
        del open_[room][pattern]
    if not open_[room]:
        del open_[room]
        rooms.remove(room)


def _slots(layout: Layout) -> dict[str, np.ndarray]:
    """Runs of places by length: a run's first number, its first sequence and its offset there."""
    rows, base = [], 0
    taken: Counter = Counter()
    for pattern, repeats in layout:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], base, offset))
            taken[length] += repeats
            offset += length
        base += repeats
    rows.sort()
    return dict(zip(("length", "number", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T.copy(), strict=True))


def _placer(slots):
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        runs, length, number = slots.value, lengths.to_numpy(), numbers.to_numpy()
        at = np.zeros(len(length), np.int64)
        for one in np.unique(length):
            own = length == one
            first, last = np.searchsorted(runs["length"], [one, one + 1])
            at[own] = first + np.searchsorted(runs["number"][first:last], number[own], "right") - 1
        sequence = runs["sequence"][at] + number - runs["number"][at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(runs["offset"][at])], ["sequence_id", "offset"])

    return place

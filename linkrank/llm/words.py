"""Words of whole texts as numpy arrays, hashed many texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  These are single bytes in UTF-8 that occur
in no longer character, so texts are cut as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values in which each bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Polynomial hashes, modulo 2^64, of ``values[start:end]`` for each span, from one running sum."""
    ups, downs = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * ups[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * downs[starts]


def _powers_of(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2^64, kept for the next block."""
    if base not in _powers or len(_powers[base][0]) < length:
        size = max(length, BLOCK_BYTES + 1)
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            both.append(np.multiply.accumulate(row))
        if size > 4 * BLOCK_BYTES:
            return both[0], both[1]
        _powers[base] = (both[0], both[1])
    return _powers[base]


@dataclass
class Block:
    """Some consecutive texts: their bytes, and for each word its text's row, its span and its hash."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def runs(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words of one text."""
        last = len(self.row) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.row[:last] == self.row[length - 1 :])


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of blocks of whole texts of about ``size`` bytes; a null is an empty text."""
    array = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(array):
        return
    offsets = np.frombuffer(array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset)
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(array):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_blocks(texts: pa.Array, fold_case: bool = False) -> Iterator[Block]:
    """The texts' words; ``fold_case`` hashes A-Z as a-z."""
    for first, data, offsets in byte_blocks(texts):
        inside = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:] = ~inside[:-1]
        after[:-1] = ~inside[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        values = data.astype(np.uint64)
        if fold_case:
            values += np.uint64(32) * ((data >= 65) & (data <= 90))
        hashes = mixed(span_hashes(values + np.uint64(1), starts, ends) + (ends - starts).astype(np.uint64))
        row = np.searchsorted(offsets, starts, "right") - 1
        yield Block(first, data, offsets, row, starts, ends, hashes)


#: For ``bytes.translate``: A-Z as a-z, and a space for any other ASCII character that is no letter or digit.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

"""Token ids of whole texts by a tokenizer file, encoding each distinct word once.

Byte-level and word BPE tokenizers split a text before white space and between
a letter and a punctuation mark, so no token spans from a character other than
white space into white space, or from a letter into a mark.  A text can thus be
cut there and the parts encoded alone.  Parts come again and again:
a block of texts is cut as bytes, its distinct parts are told apart by Arrow,
and only those that a worker does not remember go to the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linkrank.llm.words import SPACE, byte_blocks

#: Bytes of text that are encoded at a time; a longer text is a block of its own.
BLOCK = 1 << 20
#: About how much memory a worker spends on known parts before it starts afresh, and what one takes besides its text.
MEMO_BYTES, PART_BYTES = 1 << 25, 180
#: White space outside ASCII, by its last bytes in UTF-8.
WIDE_SPACE = [int.from_bytes(c.encode(), "big") for c in "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))]
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
MARK = np.isin(np.arange(256), list(b",.;:!?"))
#: Parts that are encoded as one text.
JOINED = 512

_encoders: dict[str, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """This process's encoder for a tokenizer file's text, with what it remembers."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = Encoder(tokenizer)
    return _encoders[tokenizer]


def sent(spark: SparkSession, path: str) -> Broadcast[str]:
    """The tokenizer file's text for the tasks, whose machines need not have the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class PartEncoder:
    """Encodes texts from the ids of their parts.

    ``cuts`` marks the bytes at which parts begin, and ``ids_of`` gives the ids
    of new parts end to end and how many each has.
    """

    def __init__(self) -> None:
        self.forget()

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def cuts(self, data: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def ids_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def forget(self) -> None:
        """Give back what known parts take, as a worker lives on after its task."""
        self.codes: dict[bytes, int] = {b"": 0}  # no part is empty; 0 ends a text
        self.pool, self.bounds = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)
        self.bounds[1] = 1
        self.held = 0

    def parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Where the parts of a block of texts begin, and the parts themselves."""
        begins = np.append(self.cuts(data), False)
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins[:-1])
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        return starts, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()

    def encode(self, texts: pa.Array, end: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of whole texts: the first one's row, all ids end to end, and the texts' bounds in them.

        Each text's ids are followed by ``end`` if given.  A null is an empty text.
        """
        for first, data, offsets in byte_blocks(self.prepared(texts), BLOCK):
            if self.held > MEMO_BYTES:
                self.forget()
            starts, parts = self.parts(data, offsets)
            code = self._codes(parts.dictionary.to_pylist())[parts.indices.to_numpy()]
            stops = np.searchsorted(starts, offsets[1:])
            code = np.insert(code, stops, 0)
            self.pool[0] = end or 0
            sizes = self.bounds[code + 1] - self.bounds[code]
            if end is None:
                sizes[code == 0] = 0
            ends = np.cumsum(sizes)
            places = np.repeat(self.bounds[code] - (ends - sizes), sizes) + np.arange(ends[-1])
            yield first, self.pool[places], np.append(0, ends[stops + np.arange(len(stops))])

    def _codes(self, parts: list[bytes]) -> np.ndarray:
        """Numbers of distinct parts, by which ``bounds`` tells their ids' place in ``pool``."""
        codes, known = self.codes, len(self.codes)
        new = [part for part in parts if part not in codes]
        if new:
            codes.update(zip(new, range(known, known + len(new)), strict=True))
            ids, sizes = self.ids_of([part.decode() for part in new])
            last = int(self.bounds[known])
            self.pool = _grown(self.pool, last + len(ids))
            self.pool[last : last + len(ids)] = ids
            self.bounds = _grown(self.bounds, len(codes) + 1)
            self.bounds[known + 1 : len(codes) + 1] = last + np.cumsum(sizes)
            self.held += sum(map(len, new)) + 4 * len(ids) + PART_BYTES * len(new)
        return np.fromiter(map(codes.__getitem__, parts), np.int64, len(parts))


class Encoder(PartEncoder):
    """For a tokenizer of the tokenizers library, given as its file's text."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = self.tokenizer.get_added_tokens_decoder()
        if any(token.lstrip or token.rstrip or set(token.content) & set(" ,.;:!?") for token in added.values()):
            raise ValueError("added tokens that take in white space or punctuation marks are not supported")
        self.added = [token.content for token in added.values()]
        #: A token that the tokenizer finds before anything else, so what lies around it is encoded alone.
        self.between = next(((i, t.content) for i, t in added.items() if t.special and not (t.normalized or t.single_word)), None)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        space = SPACE[data]
        found = space.copy()
        found[1:] &= ~space[:-1]
        wide = np.flatnonzero(found[2:] & (data[1:-1] >= 128)) + 2
        last = data[wide - 1] + (data[wide - 2].astype(np.int64) << 8)
        last[last >> 8 < 0xC0] += data[np.maximum(wide - 3, 0)][last >> 8 < 0xC0].astype(np.int64) << 16
        found[wide[np.isin(last, WIDE_SPACE)]] = False
        found[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
        return found

    def ids_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(parts), JOINED):
            some = parts[at : at + JOINED]
            joined = self.between[1].join(some) if self.between else ""
            if self.between and sum(map(joined.count, self.added)) == len(some) - 1:
                found = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
                between = found == self.between[0]
                sizes.append(np.diff(np.flatnonzero(between), prepend=-1, append=len(found)) - 1)
                ids.append(found[~between])
            else:
                alone = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                sizes.append(np.array([len(x) for x in alone]))
                ids += alone
        return np.concatenate(ids), np.concatenate(sizes)


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.append(array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype))

"""Link lists dealt into blocks of pages, along which ranks are passed again and again.

A block holds its pages' link lists.  At each step it adds up what its pages
pass on to each page they link to, and sends every other block the sums for
that block's pages.  Which pages those are never changes, so both sides note
their order once, and a step moves bare numbers: 8 bytes for each block and page
that it links to, and no link, no id.

A page with a large part of all links is a member of every block.  Each block
then holds some of its links and is sent the sums for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries of link lists in a block.
BLOCK_ENTRIES = 24_000_000
#: Entries that are passed along at once within a block.
PIECE_ENTRIES = 4_000_000
PARTS = "block int, part string, number int, data binary"
KINDS = {"pages": "i8", "away": "i4", "own": "i4", "at": "i4", "bounds": "i8", "line": "i4", "length": "i4", "weight": "f8", "entry": "i4", "sums": "f8", "before": "f8", "totals": "f8", "base": "f8"}
PRIME = 1_000_003


def block_count(spark: SparkSession, entries: int) -> int:
    """As few blocks as keep every core busy, in whole rounds of tasks; each more of them sends more sums."""
    cores = max(1, spark.sparkContext.defaultParallelism)
    return cores * max(1, -(-entries // (BLOCK_ENTRIES * cores)))


def _rows(rows: list[tuple[int, str, int, np.ndarray]]) -> pa.Table:
    block, part, number, data = zip(*rows) if rows else ((), (), (), ())
    return pa.table({
        "block": pa.array(block, pa.int32()), "part": pa.array(part, pa.string()), "number": pa.array(number, pa.int32()),
        "data": pa.array([np.ascontiguousarray(x, KINDS.get(p, "i8")).tobytes() for p, x in zip(part, data)], pa.binary()),
    })


def _parts(table: pa.Table) -> dict[str, dict[int, np.ndarray]]:
    """The arrays by part and number, in the order of their numbers."""
    found: dict[str, dict[int, np.ndarray]] = {}
    rows = zip(table["part"].to_pylist(), table["number"].to_pylist(), (x.as_buffer() for chunk in table["data"].chunks for x in chunk))
    for part, number, data in sorted(rows, key=lambda row: row[:2]):
        found.setdefault(part, {})[number] = np.frombuffer(data, KINDS.get(part, "i8")) if data.size else np.empty(0, KINDS.get(part, "i8"))
    return found


def _cut(blocks: int, busy: list[int]) -> Callable[..., pa.Table]:
    """What a block keeps of its link lists, and the ids of the pages it has sums for, by block."""

    def cut(key: tuple, lines: pa.Table) -> pa.Table:
        block, lists = key[0].as_py(), lines["dsts"].combine_chunks()
        sources, line = np.unique(lines["src"].to_numpy(), return_inverse=True)
        length, weight = pc.list_value_length(lists).to_numpy(zero_copy_only=False), lines["w"].to_numpy()
        entry, ids = pd.factorize(lists.flatten().to_numpy())
        home = np.where(np.isin(ids, busy), blocks, ids % PRIME % blocks)
        order = np.lexsort((ids, home))
        place = np.empty(len(ids), "i4")
        place[order] = np.arange(len(ids), dtype="i4")
        entry, ids, bounds = place[entry], ids[order], np.searchsorted(home[order], np.arange(blocks + 2))
        rows = [(block, "bounds", 0, bounds), (block, "ids", -1, sources)]
        shared = sources[np.isin(sources, busy)]  # their own block reports them, though it may hold none of their links
        rows += [(to, "ids", -2 - block, shared[shared % PRIME % blocks == to]) for to in range(blocks) if len(shared)]
        rows += [(to, "ids", block, np.concatenate([ids[bounds[to]:bounds[to + 1]], ids[bounds[blocks]:]])) for to in range(blocks)]
        ends = np.concatenate([[0], np.cumsum(length, dtype="i8")])
        first, number = 0, 0
        while first < len(line):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_ENTRIES, "right")) - 1)
            rows += [(block, name, number, x[first:last]) for name, x in (("line", line), ("length", length), ("weight", weight))]
            rows.append((block, "entry", number, entry[ends[first]:ends[last]]))
            first, number = last, number + 1
        return _rows(rows)

    return cut


def _members(blocks: int) -> Callable[..., pa.Table]:
    """A block's pages in order, and where among them the pages lie that each block sends sums for."""

    def members(key: tuple, table: pa.Table) -> pa.Table:
        block, ids = key[0].as_py(), _parts(table)["ids"]
        pages = np.unique(np.concatenate(list(ids.values())))
        rows = [(block, "pages", 0, pages), (block, "away", 0, np.flatnonzero(pages % PRIME % blocks != block))]
        return _rows(rows + [(block, "own" if number < 0 else "at", max(number, 0), np.searchsorted(pages, x)) for number, x in ids.items() if number > -2])

    return members


@dataclass
class RankBlocks:
    blocks: int
    busy: list[int]  # pages that are members of every block
    parts: DataFrame  # what each block holds

    def release(self) -> None:
        self.parts.unpersist()

    def dealt(self, values: DataFrame) -> DataFrame:
        """Rows with an ``id``, each in the blocks that the page is a member of."""
        own = F.array(_home(F.col("id"), self.blocks))
        if self.busy:
            own = F.when(F.col("id").isin(self.busy), F.sequence(F.lit(0), F.lit(self.blocks - 1))).otherwise(own)
        return values.select(F.explode(own).alias("block"), "*").repartitionById(self.blocks, F.col("block"))

    def first_sums(self, values: DataFrame) -> DataFrame:
        """What the pages of ``values`` pass on: a column of values for each ranking, 0 for pages without a row."""
        names = [name for name in values.columns if name != "id"]

        def send(key: tuple, own: pa.Table, given: pa.Table) -> pa.Table:
            parts = _parts(own)
            return _rows(_sent(key[0].as_py(), parts, _looked_up(parts, given, names))) if parts else _rows([])

        return self._with(self.dealt(values), send, PARTS)

    def next_sums(self, sums: DataFrame, step: Step, note: str = "") -> DataFrame:
        """What pages pass on of the values that ``step`` makes of the sums they were sent.

        ``note`` keeps something for the end: ``before``, these values, or
        ``totals``, the number of pages that have one and their sum.
        """

        def send(key: tuple, own: pa.Table, got: pa.Table) -> pa.Table:
            block, parts, sent = key[0].as_py(), _parts(own), _parts(got)
            values = step(parts, sent)
            rows = _sent(block, parts, values)
            if note == "before":
                rows.append((block, "before", 0, values))
            elif note == "totals":
                rows.append((block, "totals", 0, _totals(parts, sent, values)))
            return _rows(rows)

        return self._with(sums.repartitionById(self.blocks, F.col("block")), send, PARTS)

    def values(self, sums: DataFrame, step: Step, names: list[str], before: bool = False) -> DataFrame:
        """``id`` and the values that ``step`` makes of the sums, with ``before`` also those noted, as ``old_...``."""

        def end(key: tuple, own: pa.Table, got: pa.Table) -> pa.Table:
            parts, sent = _parts(own), _parts(got)
            here = np.ones(len(parts["pages"][0]), bool)
            here[parts["away"][0]] = False
            columns = {"id": parts["pages"][0][here]} | {name: x[here] for name, x in zip(names, step(parts, sent))}
            if before:
                columns |= {f"old_{name}": x[here] for name, x in zip(names, sent["before"][0].reshape(len(names), -1))}
            return pa.table(columns)

        columns = [*names, *(f"old_{name}" for name in names if before)]
        return self._with(sums.repartitionById(self.blocks, F.col("block")), end, ", ".join(["id bigint", *(f"{name} double" for name in columns)]))

    def totals(self, sums: DataFrame, step: Step) -> DataFrame:
        """``step, pages, total``: the totals noted at each step, and those of the values made of the sums."""

        def end(key: tuple, own: pa.Table, got: pa.Table) -> pa.Table:
            parts, sent = _parts(own), _parts(got)
            noted = _totals(parts, sent, step(parts, sent)).reshape(-1, 2)
            return pa.table({"step": np.arange(1, len(noted) + 1, dtype="i4"), "pages": noted[:, 0].astype("i8"), "total": noted[:, 1]})

        found = self._with(sums.repartitionById(self.blocks, F.col("block")), end, "step int, pages bigint, total double")
        return found.groupBy("step").agg(F.sum("pages").alias("pages"), F.sum("total").alias("total"))

    def _with(self, rows: DataFrame, work: Callable[..., pa.Table], schema: str) -> DataFrame:
        return self.parts.groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(work, schema)


#: Makes new values, a row for each ranking, of a block's parts and the sums it was sent.
Step = Callable[[dict, dict], np.ndarray]


def damped(beta: float, floor: float = 0.0, rankings: int = 1) -> Step:
    """``beta`` times what a page was sent, and the page's ``base``, or ``floor`` if the blocks have none."""

    def step(parts: dict, sent: dict) -> np.ndarray:
        values = np.zeros((rankings, len(parts["pages"][0])))
        for number, sums in sent.get("sums", {}).items():
            values[:, parts["at"][number]] += sums.reshape(rankings, -1)
        return beta * values + (parts["base"][0].reshape(rankings, -1) if "base" in parts else floor)

    return step


def _home(page: F.Column, blocks: int) -> F.Column:
    return F.pmod(F.pmod(page, F.lit(PRIME)), F.lit(blocks)).cast("int")


def _looked_up(parts: dict, given: pa.Table, names: list[str]) -> np.ndarray:
    pages, ids = parts["pages"][0], given["id"].to_numpy()
    values, at = np.zeros((len(names), len(pages))), np.searchsorted(pages, ids)
    known = pages[np.minimum(at, len(pages) - 1)] == ids
    for row, name in zip(values, names):
        row[at[known]] = given[name].to_numpy()[known]
    return values


def _sent(block: int, parts: dict, values: np.ndarray) -> list[tuple[int, str, int, np.ndarray]]:
    """The sums of what the block's pages pass on, for every block."""
    if "bounds" not in parts:
        return []
    bounds, own = parts["bounds"][0], values[:, parts["own"][0]]
    sums = np.zeros((len(values), bounds[-1]))
    for number, line in parts["line"].items():
        length, weight, entry = (parts[name][number] for name in ("length", "weight", "entry"))
        for total, ranks in zip(sums, own):
            total += np.bincount(entry, np.repeat(ranks[line] * weight, length), len(total))
    shared = sums[:, bounds[-2]:]
    parcels = (np.hstack([sums[:, start:end], shared]) for start, end in zip(bounds[:-2], bounds[1:-1]))
    return [(to, "sums", block, parcel) for to, parcel in enumerate(parcels) if parcel.size]


def _totals(parts: dict, sent: dict, values: np.ndarray) -> np.ndarray:
    held = np.delete(values[0], parts["away"][0])
    return np.concatenate([sent.get("totals", {0: np.empty(0)})[0], [np.count_nonzero(held), held.sum()]])


def rank_blocks(lines: DataFrame, entries: int, busy_entries: int, base: DataFrame | None = None) -> RankBlocks:
    """Blocks of the link lists ``src, dsts, w``; a page passes ``w`` of its value along each entry of a list.

    ``lines`` is read twice.  Pages with more than ``busy_entries`` entries, or
    a thousandth of all if that is more, are members of every block.  ``base``
    has what a page gets at each step anyway, in a column for each ranking.
    """
    blocks = block_count(lines.sparkSession, entries)
    most = max(busy_entries, entries // 1000)
    sizes = lines.groupBy("src").agg(F.sum(F.size("dsts")).alias("n"))
    busy = sorted(row.src for row in sizes.where(F.col("n") > most).select("src").collect())  # under a thousand, unless asked for
    lines = lines.select("src", "dsts", "w", _home(F.col("src"), blocks).alias("block"))
    if busy:
        starts = F.sequence(F.lit(1), F.greatest(F.size("dsts"), F.lit(1)), F.lit(most))
        cut = lines.where(F.col("src").isin(busy)).select("src", "dsts", "w", F.explode(starts).alias("start"))
        cut = cut.select("src", F.slice("dsts", F.col("start"), F.lit(most)).alias("dsts"), "w", _home(F.xxhash64("dsts", "start"), blocks).alias("block"))
        lines = lines.where(~F.col("src").isin(busy)).unionByName(cut)
    dealt = lines.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "src")
    cut = dealt.groupBy("block").applyInArrow(_cut(blocks, busy), PARTS).persist(StorageLevel.MEMORY_AND_DISK)
    members = cut.where("part = 'ids'").repartitionById(blocks, F.col("block")).groupBy("block").applyInArrow(_members(blocks), PARTS)
    found = RankBlocks(blocks, busy, _kept(cut.where("part <> 'ids'").unionByName(members), blocks))
    cut.unpersist()
    if base is None:
        return found
    names = [name for name in base.columns if name != "id"]

    def placed(key: tuple, own: pa.Table, given: pa.Table) -> pa.Table:
        parts = _parts(own)
        return _rows([(key[0].as_py(), "base", 0, _looked_up(parts, given, names))] if parts else [])

    whole = RankBlocks(blocks, busy, _kept(found.parts.unionByName(found._with(found.dealt(base), placed, PARTS)), blocks))
    found.release()
    return whole


def _kept(parts: DataFrame, blocks: int) -> DataFrame:
    """Cached where the sums for each block are sent to, so that no step moves them."""
    parts = parts.repartitionById(blocks, F.col("block")).sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
    parts.count()
    return parts

"""How deep in a densely interlinked group each page sits.

Pages are dealt into blocks that hold their lists of neighbours.  At each step a
block tells every other one the values of its pages with neighbours there.
Being neighbours is mutual, so both know which pages these are and their order,
and only bare values move.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import graph_pages
from linkrank.operators.rank_blocks import PRIME
from linkrank.operators.traversal import distinct_pairs
from linkrank.session import ensure_checkpoint_dir, shuffled_into, stored

#: Neighbours listed in a block.
BLOCK_NEIGHBOURS = 8_000_000
STEPS_PER_TEST = 5
PARTS = {"pages": "i8", "length": "i8", "near": "i4", "told": "i4", "bounds": "i8"}
#: Values for a block by the block that sends them, -1 for those of its own pages, with how many of these fell.
SENT = "block int, sender int, fell long, data binary"


def link_cores(links: DataFrame, block_neighbours: int = BLOCK_NEIGHBOURS) -> DataFrame:
    """``id, core``: the largest k such that the page lies in a set whose pages each have k neighbours in it.

    Two different pages are neighbours if either links to the other.  Starting
    from its number of neighbours, a page's value becomes the largest k for
    which k neighbours have at least k, until nothing changes.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = stored(links.select("src", "dsts"), "lines")
    pairs = distinct_pairs(links)
    both = stored(pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "neighbours")
    cores = max(1, spark.sparkContext.defaultParallelism)
    blocks = cores * max(1, -(-both.count() // (block_neighbours * cores)))
    home = F.pmod(F.pmod("src", F.lit(PRIME)), F.lit(blocks)).cast("int")
    with shuffled_into(spark, blocks):
        dealt = both.select(home.alias("block"), "src", "dst").repartitionById(blocks, F.col("block"))
        parts = dealt.groupBy("block").applyInArrow(_listed(blocks), "block int, " + ", ".join(f"{name} binary" for name in PARTS))
        parts = parts.repartitionById(blocks, F.col("block")).persist(StorageLevel.MEMORY_AND_DISK)
        step = lambda sent, work, schema=SENT: parts.groupBy("block").cogroup(sent.repartitionById(blocks, F.col("block")).groupBy("block")).applyInArrow(work, schema)
        sent = parts.groupBy("block").applyInArrow(lambda own: _told(_opened(own), _opened(own)["length"], 1), SENT)
        while sent.agg(F.sum("fell")).first()[0]:  # no value ever rises
            for _ in range(STEPS_PER_TEST):
                sent = step(sent, _lowered)
            sent = stored(sent, "values")
        found = stored(step(sent.where("sender = -1"), _values, "id long, core int"), "cores")
        parts.unpersist()
    return graph_pages(links).join(found, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def _listed(blocks: int) -> Callable[..., pa.Table]:
    """A block's pages, their neighbours by place among all it has, sorted by block and id, and which pages it tells each block of."""

    def listed(key: tuple, pairs: pa.Table) -> pa.Table:
        pages, row, length = np.unique(pairs["src"].to_numpy(), return_inverse=True, return_counts=True)
        ids, near = np.unique(pairs["dst"].to_numpy(), return_inverse=True)
        home = ids % PRIME % blocks
        place = np.empty(len(ids), "i4")
        place[np.argsort(home, kind="stable")] = np.arange(len(ids), dtype="i4")
        told = np.unique(home[near] * len(pages) + row)
        bounds = np.searchsorted(told, np.arange(blocks + 1) * len(pages))
        found = pages, length, place[near][np.argsort(row, kind="stable")], told % len(pages), bounds
        data = {name: pa.array([x.astype(kind).tobytes()], pa.binary()) for (name, kind), x in zip(PARTS.items(), found)}
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), **data})

    return listed


def _opened(own: pa.Table) -> dict[str, np.ndarray]:
    return {"block": own["block"][0].as_py()} | {name: np.frombuffer(own[name][0].as_buffer(), kind) for name, kind in PARTS.items()}


def _told(parts: dict, values: np.ndarray, fell: int) -> pa.Table:
    """The pages' values for the block itself and for each block that has neighbours of them."""
    values, bounds = values.astype("i4"), parts["bounds"]
    rows = [(parts["block"], -1, fell, values.tobytes())]
    rows += [(to, parts["block"], 0, values[parts["told"][a:b]].tobytes()) for to, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    block, sender, fell, data = zip(*rows)
    return pa.table({"block": pa.array(block, pa.int32()), "sender": pa.array(sender, pa.int32()), "fell": pa.array(fell, pa.int64()), "data": pa.array(data, pa.binary())})


def _lowered(own: pa.Table, sent: pa.Table) -> pa.Table:
    """One step: each value falls to the largest k for which k neighbours have at least k."""
    parts = _opened(own)
    values, *others = (np.frombuffer(data, "i4") for _, data in sorted(zip(sent["sender"].to_pylist(), sent["data"].to_pylist())))
    length, near = parts["length"], np.concatenate(others)[parts["near"]]
    starts = np.cumsum(length) - length
    low = np.flatnonzero(np.add.reduceat(near >= np.repeat(values, length), starts, dtype="i8") < values)
    if len(low):
        values, size = values.copy(), length[low]
        first = np.cumsum(size) - size
        turn = np.arange(size.sum()) - np.repeat(first, size)
        around = near[np.repeat(starts[low], size) + turn]
        around = around[np.lexsort((-around, np.repeat(np.arange(len(low)), size)))]
        values[low] = np.maximum.reduceat(np.minimum(around, turn + 1), first)
    return _told(parts, values, len(low))


def _values(own: pa.Table, sent: pa.Table) -> pa.Table:
    return pa.table({"id": _opened(own)["pages"], "core": np.frombuffer(sent["data"][0].as_buffer(), "i4")})

"""Groups of nearly equal vectors, found through an inverted multi-index.

Each half of a unit vector has a codebook of its own, and the pairs of
codewords form a grid of cells.  A vector is stored in its nearest cell and
compared with those in the cells nearest to it, visited in order of distance.
How many are needed for the target recall is measured first, on a sample of
vectors that is compared with every row and grows while few of it have links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.blocks import forest
from linkrank.llm.vectors import comparable, lengths, matrix
from linkrank.operators.components import connected_components
from linkrank.session import stored

#: Vectors for each cell on average, and most codewords in a half's codebook.
PER_CELL, MOST_WORDS = 200, 1024
#: Vectors for the codebooks (for each codeword), chosen by a hash of the id.
FIT = 64
#: Vectors for measuring recall: at first, and at most while fewer than ``LINKED`` of them have links.
PROBES, MOST_PROBES, LINKED = 512, 8192, 200
#: Vectors of either kind that are compared at a time.
BLOCK = 2048


@dataclass
class MultiIndex:
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, units: np.ndarray, words: int) -> MultiIndex:
        half = units.shape[1] // 2
        return cls(_codebook(units[:, :half], words), _codebook(units[:, half:], words))

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _squares(units[:, :half], self.left), _squares(units[:, half:], self.right)

    def cells(self, units: np.ndarray) -> np.ndarray:
        near = [d.argmin(1) for d in self.distances(units)]
        return near[0] * len(self.right) + near[1]

    def nearest_cells(self, units: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        Codewords are sorted on each half.  The cell of ranks (a, b) follows
        all those of lower ranks, so only ``(a + 1) * (b + 1) <= count`` can
        be among the first.
        """
        ways = [(np.argsort(d, axis=1, kind="stable"), np.sort(d, axis=1)) for d in self.distances(units)]
        a, b = np.indices((len(self.left), len(self.right))).reshape(2, -1)
        able = (a + 1) * (b + 1) <= count
        a, b = a[able], b[able]
        order = np.argsort(ways[0][1][:, a] + ways[1][1][:, b], axis=1, kind="stable")[:, :count]
        return np.take_along_axis(ways[0][0], a[order], 1) * len(self.right) + np.take_along_axis(ways[1][0], b[order], 1)

    def ranks(self, unit: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells a vector has to visit to reach each of the given ones."""
        left, right = (d[0] for d in self.distances(unit[None]))
        far = left[cells // len(right)] + right[cells % len(right)]
        return np.searchsorted(np.sort(right), far[:, None] - left + 1e-12, "right").sum(1)


def _squares(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ words.T + (words**2).sum(1)


def _codebook(rows: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """K-means from evenly picked rows; a codeword without rows stays where it is."""
    book = rows[np.linspace(0, len(rows) - 1, min(words, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = _squares(rows, book).argmin(1)
        counts = np.bincount(near, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, near, rows)
        book[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return book


def vector_copy_groups(
    vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """``id, n_links, component_id, kept`` for each row with an id.

    Vectors are linked when their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable and ``kept`` marks that row.
    Every link reported is true; about ``recall`` of all are found.  Null and
    zero vectors and those with null or non-finite components are linked with
    nothing, and vectors of different lengths are not linked.  Equal vectors are one
    throughout, so copies cost nothing.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = comparable(vectors, id_col, vector_col).withColumn("length", length).where("length > 0")
    key = [F.xxhash64("vector").alias("key1"), F.xxhash64(F.lit(1), "vector").alias("key2")]
    rows = stored(usable.select("id", "vector", *key), "vectors")
    classes = stored(rows.groupBy("key1", "key2").agg(F.min("id").alias("head"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "classes")
    alike = [classes.where(F.size("vector") == size) for size in lengths(classes)]
    found = [_links(some, n, cosine, recall, block) for some in alike if (n := some.count()) > 1]
    links = reduce(DataFrame.unionByName, found) if found else None
    placed = classes.select("key1", "key2", "head", "copies")
    if links is not None:
        counts = links.groupBy(F.col("id").alias("head")).agg(F.sum("n").alias("others"))
        groups = connected_components(links, "id", "joined").withColumnRenamed("id", "head")
        placed = placed.join(counts, "head", "left").join(groups, "head", "left")
    else:
        placed = placed.withColumns({"others": F.lit(0), "component": F.col("head")})
    found = rows.select("id", "key1", "key2").join(placed, ["key1", "key2"]).select(
        "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("component_id")
    )
    ids = vectors.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    alone = ids.join(found, "id", "left_anti").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id"))


def _links(classes: DataFrame, n: int, cosine: float, recall: float, block: int) -> DataFrame:
    """``id, n, joined``: rows linked in some comparison, and an edge into their group there."""
    words = int(min(max(2, round((n / PER_CELL) ** 0.5)), MOST_WORDS))
    sample = classes.orderBy(F.xxhash64("head"), "head").limit(max(FIT * words, MOST_PROBES)).select("vector").toPandas()
    units = _units(np.stack(sample["vector"]))
    index = MultiIndex.fit(units[: max(FIT * words, PROBES)], words)
    visits = _visits(classes, n, index, units[:MOST_PROBES], cosine, recall)
    shared = classes.sparkSession.sparkContext.broadcast(index)
    cells = stored(classes.select("head", "copies", "vector").mapInArrow(_visited(shared, visits), _VISIT), "visits")
    sizes = cells.groupBy("cell").agg(*(F.ceil(F.count_if(F.col("home") == home) / block).alias(name) for home, name in ((True, "homes"), (False, "guests"))))
    # Large cells are cut: every block of residents meets every block of visitors.
    own = F.pmod(F.xxhash64("head"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests")))
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("guests")).otherwise(F.col("homes")) - 1))
    met = (
        cells.join(sizes.where("homes > 0 and guests > 0"), "cell")
        .select("cell", "head", "home", own.alias("own"), others.alias("other"))
        .select("cell", "head", "home", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("i"), F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("j"))
        .join(classes.select("head", "copies", "vector"), "head")
    )
    return stored(met.groupBy("cell", "i", "j").applyInArrow(_compare(cosine), "id long, n long, joined long"), "links")


_VISIT = "head long, cell long, home boolean"


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _visits(classes: DataFrame, n: int, index: MultiIndex, probes: np.ndarray, cosine: float, recall: float) -> int:
    """Cells to visit so that ``recall`` of the probes' true links is found.

    It holds for all links together and for the mean of the probes, so that a
    large group of near copies does not speak for the small ones.  If few
    probes have links and other rows may have more, it also holds for made-up
    neighbours that are only just alike.
    """
    done, linked, needed = 0, 0, [4]
    ranks, times, shares = [], [], []
    while done < len(probes) and linked < LINKED:
        part = probes[done : max(PROBES, 4 * done)]
        shared = classes.sparkSession.sparkContext.broadcast((index, part))
        counted = classes.select("vector").mapInArrow(_linked_cells(shared, cosine), "probe long, cell long, times long")
        for probe, own in counted.groupBy("probe", "cell").agg(F.sum("times").alias("times")).toPandas().groupby("probe"):
            ranks.append(index.ranks(part[probe], own["cell"].to_numpy()))
            times.append(own["times"].to_numpy())
            shares.append(times[-1] / times[-1].sum())
            linked += 1
        done += len(part)
    if linked:
        needed += [_reached(np.concatenate(ranks), np.concatenate(weights), recall) for weights in (times, shares)]
    if linked < LINKED and done < n:
        made = _neighbours(probes, cosine)
        ranks = [index.ranks(probe, cell) for probe, cell in zip(probes, index.cells(made)[:, None], strict=True)]
        needed.append(_reached(np.concatenate(ranks), np.ones(len(made)), recall))
    return int(min(len(index.left) * len(index.right), max(needed)))


def _linked_cells(shared, cosine: float):
    """In which cells the links of each probe lie, and how many in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, probes = shared.value
        most = len(index.left) * len(index.right)
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                units = _units(matrix(whole.column("vector").slice(at, BLOCK)))
                cells = index.cells(units)
                for first in range(0, len(probes), BLOCK):
                    near = probes[first : first + BLOCK] @ units.T
                    probe, row = np.nonzero((near >= cosine) & (near < 1 - 1e-12))
                    found, times = np.unique((probe + first) * most + cells[row], return_counts=True)
                    yield pa.record_batch({"probe": found // most, "cell": found % most, "times": times})

    return count


def _reached(ranks: np.ndarray, weights: np.ndarray, recall: float) -> int:
    """The least rank up to which ``recall`` of the weights lie."""
    order = np.argsort(ranks, kind="stable")
    share = weights[order].cumsum() / weights.sum()
    return int(ranks[order][min(np.searchsorted(share, recall), len(order) - 1)])


def _neighbours(units: np.ndarray, cosine: float) -> np.ndarray:
    """A vector at the given cosine from each, in the direction of the next."""
    aside = np.roll(units, -1, axis=0)
    aside = aside - (aside * units).sum(1)[:, None] * units
    length = np.sqrt((aside**2).sum(1))[:, None]
    return cosine * units + (1 - cosine**2) ** 0.5 * aside / np.maximum(length, 1e-12)


def _visited(index, visits: int):
    """A row for the cell a vector lives in and one for each cell it visits."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                units, ids = _units(matrix(batch.column("vector"))), batch.column("head").to_numpy()
                near = index.value.nearest_cells(units, visits)
                yield pa.record_batch(
                    {
                        "head": np.append(ids, np.repeat(ids, near.shape[1])),
                        "cell": np.append(index.value.cells(units), near.reshape(-1)),
                        "home": np.repeat([True, False], [len(ids), near.size]),
                    }
                )

    return visit


def _compare(cosine: float):
    """Links between visitors and residents with greater ids, so that a pair counts once for both."""

    def compare(table: pa.Table) -> pa.Table:
        home = table.column("home").to_numpy()
        ids, copies, rows = table.column("head").to_numpy(), table.column("copies").to_numpy(), matrix(table.column("vector"))
        lengths = np.sqrt((rows**2).sum(1))
        near = (rows[~home] @ rows[home].T) / (lengths[~home][:, None] * lengths[home])
        linked = (near >= cosine) & (ids[~home][:, None] < ids[home])
        some, place = np.unique(np.append(ids[~home][linked.any(1)], ids[home][linked.any(0)]), return_inverse=True)
        if not len(some):
            return pa.table({"id": some, "n": some, "joined": some})
        guest, host = place[: linked.any(1).sum()], place[linked.any(1).sum() :]
        pairs = linked[linked.any(1)][:, linked.any(0)]
        both = np.zeros((len(some), len(some)), bool)
        both[np.ix_(guest, host)] = pairs
        count = np.zeros(len(some), np.int64)
        count[guest] += pairs @ copies[home][linked.any(0)]
        count[host] += copies[~home][linked.any(1)] @ pairs
        return pa.table({"id": some, "n": count, "joined": some[forest(both | both.T)]})

    return compare

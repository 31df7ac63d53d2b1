"""K-means over integer vectors that skips distances which bounds make needless.

A row remembers its distance to its centroid, the least distance to any other,
and the rounds in which each was computed.  All earlier centroids are kept.
So a remembered distance is loosened by how far a centroid has moved in total
since that round, which is less than its moves added up when they bend or turn
back.  Where the loosened bounds cannot tell the nearest centroid, the row is
measured anew against all of them, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.vectors import finite, matrix
from linkrank.session import stored

#: Kept off the bounds for rounding; equal distances are always measured.
SLACK = 1e-9
ROWS = 1 << 14
_STATE = "id long, vector array<int>, cluster int, near double, near_round int, other double, other_round int, distance long"


def centroid_clusters(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    length: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id, vector, cluster, distance, cluster_inertia, inertia, centroid, centroid_sha256`` for each row that takes part.

    Rows with an id and ``length`` finite components take part, each component
    as ``floor(scale * x)``.  The first centroids are the ``k`` rows with the
    least digests of seed and id, or all rows if fewer.  Each round assigns
    every row to the nearest centroid, ties to the smaller number, and then
    moves each centroid to the mean of its rows, rounded down; one without
    rows stays.  ``distance`` is squared, to the last centroids, and inertia
    its sum.  Repeated rows count each.  A component of 2**28 or more after
    scaling fails, as its squares would not fit a 64-bit distance.
    """
    spark = vectors.sparkSession
    raw = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = raw.where("id is not null").where((F.size("vector") == length) & F.forall("vector", finite))
    scaled = kept.select("id", F.transform("vector", lambda x: _bounded(F.floor(scale * x))).alias("vector"))
    unplaced = "-1 cluster, 0d near, -1 near_round, 0d other, -1 other_round, 0L distance".split(", ")
    rows = stored(scaled.selectExpr("id", "vector", *unplaced), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest, "id", "vector").limit(k).select("vector").collect()
    history = [np.array([row.vector for row in first], np.int64).reshape(-1, length)]
    for _ in range(rounds if first else 0):
        rows = stored(rows.mapInArrow(_assign(spark.sparkContext.broadcast(history)), _STATE), "assigned")
        history.append(_means(rows, history[-1]))
    rows = stored(rows.mapInArrow(_assign(spark.sparkContext.broadcast(history), measure=True), _STATE), "assigned")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0] or 0
    digests = [(i, row, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(history[-1].tolist())]
    centroids = spark.createDataFrame(digests, "cluster int, centroid array<long>, centroid_sha256 string").join(inertia, "cluster")
    return rows.select("id", "vector", "cluster", "distance").join(centroids, "cluster").withColumn("inertia", F.lit(total).cast("long"))


def _bounded(x):
    return F.when(F.abs(x) < 1 << 28, x.cast("int")).otherwise(F.raise_error(F.lit("vector component too large to cluster")).cast("int"))


def _assign(history, measure: bool = False):
    """Places rows by the newest centroids; ``measure`` also gives every row its squared distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history.value)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                vectors = matrix(batch.column("vector")).astype(np.int64)
                state = [batch.column(i).to_numpy(zero_copy_only=False).copy() for i in range(2, 7)]
                bounds.place(vectors, *state)
                distance = bounds.to_own(vectors, state[0]) if measure else np.zeros(len(batch), np.int64)
                yield pa.record_batch([*batch.columns[:2], *map(pa.array, state), pa.array(distance)], names=batch.schema.names)

    return assign


class Bounds:
    """The newest of a history of centroids, and how far each has moved since any round."""

    def __init__(self, history: list[np.ndarray]):
        self.now, self.round = history[-1], len(history) - 1
        self.moved = np.stack([np.sqrt(((self.now - then) ** 2).sum(1)) for then in history], axis=1)
        # For each centroid and round, the farthest move of any other one.
        self.others = np.zeros_like(self.moved)
        for i in range(len(self.now)):
            rest = np.delete(self.moved, i, axis=0)
            self.others[i] = rest.max(0) if len(rest) else 0
        self.measured = 0

    def place(self, vectors: np.ndarray, cluster: np.ndarray, near: np.ndarray, near_round: np.ndarray, other: np.ndarray, other_round: np.ndarray) -> None:
        """Brings the rows' clusters and remembered distances up to date, in place."""
        unsure = np.flatnonzero(cluster >= 0)
        if len(unsure):
            lower = (other - self.others[cluster, other_round]) * (1 - SLACK) - SLACK
            unsure = unsure[(near + self.moved[cluster, near_round])[unsure] >= lower[unsure]]
            near[unsure], near_round[unsure] = np.sqrt(self.to_own(vectors[unsure], cluster[unsure])), self.round
            unsure = unsure[near[unsure] >= lower[unsure]]
        rescan = np.append(np.flatnonzero(cluster < 0), unsure)
        if not len(rescan):
            return
        squares = np.stack([((vectors[rescan] - centroid) ** 2).sum(1) for centroid in self.now], axis=1)
        self.measured += squares.size
        best = squares.argmin(1)  # the first of equals
        cluster[rescan], near[rescan] = best, np.sqrt(squares.min(1))
        squares[np.arange(len(best)), best] = np.iinfo(np.int64).max
        other[rescan] = np.sqrt(squares.min(1))
        near_round[rescan] = other_round[rescan] = self.round

    def to_own(self, vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        self.measured += len(vectors)
        return ((vectors - self.now[cluster]) ** 2).sum(1)


def _means(rows: DataFrame, before: np.ndarray) -> np.ndarray:
    """Each centroid's mean of its rows, rounded down; sums are added up within tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(before.shape, np.int64), np.zeros(len(before), np.int64)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                vectors, cluster = matrix(batch.column("vector")), batch.column("cluster").to_numpy()
                for i in np.unique(cluster):
                    sums[i] += vectors[cluster == i].sum(0, dtype=np.int64)
                    counts[i] += (cluster == i).sum()
        some = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": some, "n": counts[some], "sums": pa.array(sums[some].tolist(), pa.list_(pa.int64()))})

    parts = rows.select("vector", "cluster").mapInArrow(add, "cluster long, n long, sums array<long>")
    sums = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
    means = before.copy()
    for row in sums.agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect():  # one row a centroid's component
        means[row.cluster, row["at"]] = row.total // row.n
    return means

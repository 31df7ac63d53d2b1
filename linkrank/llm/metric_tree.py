"""Exact search for the highest inner products with metric trees.

Inner products are not a metric, but one more component that lifts every row
to the same length turns the highest product into the smallest Euclidean
distance.  Rows are dealt into trees of bounded size.  A tree's nodes are
pages: each entry has a routing point, a covering radius and its distance to
the point above it.  The search opens the most promising page first, and the
stored distances and the triangle inequality rule entries out before their
own distance is computed.  Blocks of queries meet every tree, and each tree
gives its best few.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.vectors import comparable, lengths, matrix
from linkrank.session import stored

#: Rows of a tree, entries of a page, and queries of a block.
TREE, PAGE, BLOCK = 8192, 256, 512
#: Rows that every query is compared with first, to know what the others must beat.
FIRST = 1024


@dataclass
class Page:
    """Entries of a node.  ``below`` has their pages; a leaf has none, and radii of 0."""

    points: np.ndarray
    rows: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray
    below: list[Page]


def build(points: np.ndarray, rows: np.ndarray, parent: np.ndarray, page: int = PAGE) -> Page:
    """A tree over ``points[rows]``, loaded from the top: rows go to the nearest of some routing points."""
    own = points[rows]
    if len(rows) > page:
        routes = own[np.linspace(0, len(own) - 1, min(page, -(-2 * len(rows) // page))).astype(int)]
        near = np.argmin((routes**2).sum(1) - 2 * own @ routes.T, axis=1)
        groups = [np.flatnonzero(near == i) for i in np.unique(near)]
        if len(groups) > 1:
            routes = routes[np.unique(near)]
            radii = np.array([_distances(own[g], r).max() for g, r in zip(groups, routes, strict=True)])
            below = [build(points, rows[g], r, page) for g, r in zip(groups, routes, strict=True)]
            return Page(routes, np.zeros(0, int), radii, _distances(routes, parent), below)
    return Page(own, rows, np.zeros(len(rows)), _distances(own, parent), [])


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - point) ** 2).sum(1), 0))


def nearest(tree: Page, query: np.ndarray, k: int, within: float, root: np.ndarray) -> tuple[np.ndarray, int]:
    """Rows that can be among the ``k`` nearest and within a distance, and how many distances were computed.

    Rows as far as the k-th are all returned, for the caller to settle ties.
    """
    best: list[float] = []
    found: list[tuple[np.ndarray, np.ndarray]] = []
    above = float(_distances(root[None], query)[0])
    slack = 1e-9 * (1 + above)  # rounding must not rule out a tie
    waiting = [(0.0, 0, tree, above)]
    computed = turn = 0
    while waiting:
        bound, _, page, above = heapq.heappop(waiting)
        if bound > within + slack:
            break
        near = np.flatnonzero(np.abs(above - page.to_parent) - page.radii <= within + slack)
        computed += len(near)
        distance = _distances(page.points[near], query)
        keep = distance - page.radii[near] <= within + slack
        near, distance = near[keep], distance[keep]
        if page.below:
            for i, d in zip(near.tolist(), distance.tolist(), strict=True):
                turn += 1
                heapq.heappush(waiting, (max(d - page.radii[i], 0.0), turn, page.below[i], d))
        elif len(near):
            found.append((distance, page.rows[near]))
            best = sorted([*best, *np.sort(distance)[:k].tolist()])[:k]
            if len(best) == k:
                within = min(within, best[-1])
    if not found:
        return np.zeros(0, int), computed
    distance, rows = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows[distance <= within + slack], computed


def highest_products(
    vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", tree: int = TREE, block: int = BLOCK
) -> DataFrame:
    """``query_id, rank, id, score``: for each query row the ``k`` other rows of highest inner product.

    Components become ``floor(scale * x)`` and scores are whole numbers.
    ``queries`` is a condition on ``vectors``.  Ties go to the smaller id; with
    fewer than ``k`` other rows all are returned.  Null vectors, those with
    null or non-finite components take no part, and others are compared with
    those of their own length.  A repeated query row is one query; rows with the query's id are
    never its results, and an id is a result once.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")
    rows = stored(comparable(vectors, id_col, vector_col).select("id", whole).distinct(), "vectors")
    asked = comparable(vectors.where(queries), id_col, vector_col).select("id", whole).distinct()
    found = [_of_one_length(*(x.where(F.size("vector") == length) for x in (rows, asked)), k, tree, block) for length in lengths(rows)]
    best = reduce(DataFrame.unionByName, found) if found else rows.select(F.col("id").alias("query_id"), "id", F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _of_one_length(rows: DataFrame, asked: DataFrame, k: int, tree: int, block: int) -> DataFrame:
    """``query_id, id, score``: each tree's best rows for each query."""
    # Of equal vectors only the first k + 1 ids can be results.
    turn = F.row_number().over(Window.partitionBy("key1", "key2").orderBy("id"))
    keyed = rows.select("id", "vector", F.xxhash64("vector").alias("key1"), F.xxhash64(F.lit(1), "vector").alias("key2"))
    kept = stored(keyed.withColumn("turn", turn).where(F.col("turn") <= k + 1).select("id", "vector"), "candidates")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = kept.agg(F.count("*"), F.max(squares)).first()
    trees, blocks = -(-count // tree), -(-asked.count() // block)
    first = kept.orderBy(F.xxhash64("id"), "id").limit(FIRST).toPandas()
    shared = rows.sparkSession.sparkContext.broadcast((first["id"].to_numpy(), np.stack(first["vector"])))
    planted = (
        kept.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees))).groupBy("tree").applyInArrow(_plant(longest), "tree long, nodes binary")
    )
    dealt = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
        .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree"), "asked")
    )
    # A broadcast would hold every block once for each tree, which no estimate of its size foresees.
    return dealt.join(planted.hint("merge"), "tree").select("asked.id", "asked.vector", "nodes").mapInArrow(_search(shared, k, longest), "query_id long, id long, score long")


def _plant(longest: float):
    def plant(table: pa.Table) -> pa.Table:
        rows = matrix(table.column("vector"))
        lifted = np.column_stack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(1), 0))])
        root = lifted.mean(0)
        nodes = pickle.dumps((table.column("id").to_numpy(), lifted, root, build(lifted, np.arange(len(lifted)), root)))
        return pa.table({"tree": table.column("tree")[:1], "nodes": pa.array([nodes], pa.binary())})

    return plant


def _search(shared, k: int, longest: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids, first = shared.value
        for batch in batches:
            for at in range(len(batch)):
                keys, queries = batch.column(0)[at].values.to_numpy(), matrix(batch.column(1)[at].values)
                ids, points, root, tree = pickle.loads(batch.column(2)[at].as_py())
                scores = np.where(keys[:, None] == first_ids, -np.inf, queries @ first.T)
                floor = np.sort(scores, axis=1)[:, -k] if len(first_ids) >= k else np.full(len(keys), -np.inf)
                out = []
                for key, query, least in zip(keys.tolist(), queries, floor.tolist(), strict=True):
                    within = np.sqrt(max(query @ query + longest - 2 * least, 0)) if np.isfinite(least) else np.inf
                    within = min(within, 2 * np.sqrt(longest + query @ query) + 1)
                    # One more, as the query's own row may be among them.
                    rows, _ = nearest(tree, np.append(query, 0), k + 1, within, root)
                    rows = rows[ids[rows] != key]
                    score = points[rows, :-1] @ query
                    best = np.lexsort((ids[rows], -score))[:k]
                    out.append((np.full(len(best), key), ids[rows][best], score[best].astype(np.int64)))
                yield pa.record_batch(dict(zip(("query_id", "id", "score"), (np.concatenate(x) for x in zip(*out, strict=True)), strict=True)))

    return search

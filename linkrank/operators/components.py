"""Connected components of an undirected graph given as edge rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every id of an edge between two different ids.

    ``component`` is the smallest id reachable.  Each pass sends every id to
    the first of itself and its neighbours in an order shuffled anew, and
    carries the edges over to those ids.  That keeps what is connected
    connected and leaves a fraction of the ids, so the passes needed grow
    with the logarithm of the graph's size, not with its width.
    """
    left, right = F.col(a), F.col(b)
    rest = stored(
        edges.where(left != right).select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct(),
        "edges",
    )
    moves = []
    while not rest.isEmpty():
        order = _shuffled(len(moves))
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("first"))
        move = stored(first.select(F.col("a").alias("id"), F.least("first", order("a"))["id"].alias("to")), "moves")
        moves.append(move)
        rest = stored(
            rest.join(move.select(F.col("id").alias("a"), F.col("to").alias("a_to")), "a")
            .join(move.select(F.col("id").alias("b"), F.col("to").alias("b_to")), "b")
            .where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            "edges",
        )
    if not moves:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = moves[0]
    for move in moves[1:]:
        labels = labels.join(move.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left").select(
            "id", F.coalesce("next", "to").alias("to")
        )
    labels = stored(labels, "labels")
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(smallest, "to").select("id", "component")


def _shuffled(turn: int):
    """An order of ids that differs from turn to turn."""

    def key(name: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("order"), F.col(name).alias("id"))

    return key

"""PageRank estimated by crowds of random walkers.

The same number of walkers starts on every page.  At each step a walker stops
with probability ``1 - beta`` or at a dead end, and otherwise follows a random
link.  The share of all visits that a page gets is its rank, with the mass of
dead ends spread evenly over all pages.

Walkers on one page are alike, so only their numbers are moved: each link takes
its expected share of them, rounded up or down at random such that it is right
on average.  That scatters less than walkers choosing one by one, and the work
of a step is bounded by the links, however many walkers there are.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.converged import graph_page_ids, merged_edges
from linkrank.operators.fanout import ranking_partitions, split_edges
from linkrank.operators.pagerank import BETA
from linkrank.session import ensure_checkpoint_dir, shuffled_into, stored


def walked_pagerank(links: DataFrame, error: float = 0.1, beta: float = BETA, seed: int = 1) -> DataFrame:
    """``id, rank`` for every page that is a source or destination; ranks sum to 1.

    Pages with at least ten times the mean rank are within ``error`` relative,
    all others within ten times ``error`` of the mean, five standard deviations
    of the walks allowed for.  Walks are followed until they hold less than a
    tenth of ``error`` of all visits still to come.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = stored(links.select("src", "dsts"), "lines")
    weighted = stored(merged_edges(links), "edges")
    edges = split_edges(weighted, partitions=ranking_partitions(links.sparkSession, weighted.count()))
    # A page of ten times the mean rank is visited 10 / (1 - beta) times a walk, and a visit in
    # excess is followed by at most 1 / (1 - beta**2) times its variance further on.
    walks = ceil(25 * (1 - beta) / (1 - beta**2) / 10 / error**2) * 2
    crowd = graph_page_ids(links).select("id", F.lit(float(walks)).alias("here"), F.lit(0.0).alias("visits"))
    steps = ceil(log(error / 10) / log(beta))
    with shuffled_into(links.sparkSession, edges.partitions):
        for step in range(1, steps + 1):
            even = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), "src", "dst"), F.lit(1 << 30)) / float(1 << 30)
            moved = edges.with_values(crowd.where("here > 0").select("id", "here")).select(
                F.col("dst").alias("id"), F.floor(beta * F.col("here") * F.col("w") + even).cast("double").alias("here"), F.lit(0.0).alias("visits")
            )
            stayed = crowd.select("id", F.lit(0.0).alias("here"), (F.col("visits") + F.col("here")).alias("visits"))
            crowd = moved.where("here > 0").unionByName(stayed).groupBy("id").agg(F.sum("here").alias("here"), F.sum("visits").alias("visits"))
            crowd = stored(crowd, "crowd")  # the next step reads it twice
    edges.release()
    total = crowd.agg(F.sum(F.col("visits") + F.col("here"))).first()[0]
    return crowd.select("id", ((F.col("visits") + F.col("here")) / F.lit(total)).alias("rank"))

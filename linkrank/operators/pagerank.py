"""The two 25-step PageRank variants over parsed link lines.

With ``N`` the number of link lines, every line's source starts at ``1/N``.
One synchronous step sends ``rank(u) / entries(line)`` along every entry of
every line of ``u`` and sums what each page receives:

* ideal:    ``rank'(v) = c(v)``, only for pages that received something;
* taxation: ``rank'(v) = beta * c(v) + (1.0 - beta) / N`` for every page that
  is a source of some line or received something.

Nothing is renormalised: dead ends leak, repeated entries and self links
count, and a source written on ``m`` lines starts with ``m/N`` (its ``m``
start rows each pass their rank along each of its lines).

The link lines are evaluated once and stored, and dealt into blocks (see
``rank_blocks``).  All steps run as one job that moves nothing but the sums of
what each block's pages pass on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from linkrank.operators.fanout import CHUNK_EDGES, SplitEdges, split_edges
from linkrank.operators.rank_blocks import RankBlocks, Step, damped, rank_blocks
from linkrank.session import ensure_checkpoint_dir, shuffled_into, stored

BETA = 0.85
ITERATIONS = 25
RANK_SCHEMA = StructType([StructField("id", LongType()), StructField("rank", DoubleType())])


@dataclass
class LinkGraph:
    """Stored inputs of the rank steps."""

    n: int
    entries: int
    lines: DataFrame  # src, dsts
    chunk_edges: int
    blocks: RankBlocks

    @cached_property
    def edges(self) -> SplitEdges:
        """``src, dst, out_degree``: one row per entry of each line, to look at single links."""
        entries = self.lines.select("src", F.size("dsts").cast("int").alias("out_degree"), F.explode("dsts").alias("dst"))
        return split_edges(entries, self.chunk_edges)

    def release(self) -> None:
        self.blocks.release()
        if "edges" in self.__dict__:
            self.edges.release()


def prepare_graph(links: DataFrame, chunk_edges: int = CHUNK_EDGES) -> LinkGraph:
    """Evaluate the lines once (which validates each), and deal them into blocks."""
    ensure_checkpoint_dir(links.sparkSession)
    lines = stored(links.select("src", "dsts"), "lines")
    totals = lines.agg(
        F.count("src").alias("n"), F.coalesce(F.sum(F.size("dsts")), F.lit(0)).alias("e")
    ).first()
    weighted = lines.withColumn("w", F.lit(1.0) / F.greatest(F.size("dsts"), F.lit(1)))
    blocks = rank_blocks(weighted, int(totals["e"]), chunk_edges)
    return LinkGraph(int(totals["n"]), int(totals["e"]), lines, chunk_edges, blocks)


def initial_ranks(graph: LinkGraph) -> DataFrame:
    """One row per distinct source: its number of lines times 1/N."""
    start = 1.0 / max(graph.n, 1)
    return graph.lines.groupBy(F.col("src").alias("id")).agg((F.count(F.lit(1)) * F.lit(start)).alias("rank"))


def _step(graph: LinkGraph, variant: str, beta: float) -> Step:
    if variant not in ("ideal", "taxation"):
        raise ValueError(f"unknown variant {variant!r}")
    return damped(1.0) if variant == "ideal" else damped(beta, (1.0 - beta) / max(graph.n, 1))


def run_ranks(
    graph: LinkGraph,
    variant: str,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    start: DataFrame | None = None,
    first_step: int = 1,
    keep: Callable[..., DataFrame] | None = None,
    whole: bool = False,
) -> DataFrame:
    """Ranks after ``iterations`` synchronous steps of ``variant``.

    ``start``/``first_step`` resume from saved ranks; ``keep(step, ranks,
    last)`` stores the ranks of each step and returns them for the next one.
    With ``whole`` every step's ranks are stored although no ``keep`` is given.
    """
    step, blocks = _step(graph, variant, beta), graph.blocks
    ranks = initial_ranks(graph) if start is None else start
    if graph.n == 0 or first_step > iterations:
        return ranks
    if keep is None and whole:
        keep = lambda number, ranks, last=False: stored(ranks, "ranks")
    # Pages without a rank have 0 within the blocks.
    held = lambda sums: blocks.values(sums, step, ["rank"]).where("rank > 0")
    with shuffled_into(graph.lines.sparkSession, blocks.blocks):
        if keep is not None:
            for number in range(first_step, iterations + 1):
                ranks = keep(number, held(blocks.first_sums(ranks)), last=number == iterations)
            return ranks
        sums = blocks.first_sums(ranks)
        for _ in range(first_step, iterations):
            sums = blocks.next_sums(sums, step)
        return stored(held(sums), "ranks")


def rank_mass(graph: LinkGraph, variant: str, iterations: int = ITERATIONS, beta: float = BETA) -> DataFrame:
    """``step, pages, total``: how many pages hold rank after each step, and how much."""
    step = _step(graph, variant, beta)
    with shuffled_into(graph.lines.sparkSession, graph.blocks.blocks):
        sums = graph.blocks.first_sums(initial_ranks(graph))
        for _ in range(1, iterations):
            sums = graph.blocks.next_sums(sums, step, note="totals")
        return stored(graph.blocks.totals(sums, step), "mass")


def pagerank(
    links: DataFrame,
    variant: str,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    graph: LinkGraph | None = None,
) -> DataFrame:
    """Ranks ``(id, rank)`` of one variant; the result is stored."""
    own = graph is None
    graph = graph or prepare_graph(links)
    try:
        return run_ranks(graph, variant, iterations, beta)
    finally:
        if own:
            graph.release()


def ideal_pagerank(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    return pagerank(links, "ideal", iterations)


def taxation_pagerank(links: DataFrame, iterations: int = ITERATIONS, beta: float = BETA) -> DataFrame:
    return pagerank(links, "taxation", iterations, beta)

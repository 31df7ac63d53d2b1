"""Edges dealt so that no source's links pile up in one task.

Edges are partitioned by source, once.  Values grouped by page into as many
partitions meet them there, and a step moves neither.  If some sources have
very many edges, these are cut into chunks by their number and partitioned by
source and chunk.  Each step then sends a source's value to every chunk of it,
one small row per chunk, and the join still moves no edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import shuffled_into

CHUNK_EDGES = 100_000
#: Edges that one task of a ranking step passes rank along.
TASK_EDGES = 4_000_000


def pinned(frame: DataFrame) -> DataFrame:
    """Checkpoint reliably (parsing is not redone after a lost executor) and cache.

    The checkpoint also turns the frame into a leaf of later plans, so each
    step's plan stays small.
    """
    cached = frame.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    saved = saved.persist(StorageLevel.MEMORY_AND_DISK)
    saved.count()
    return saved


def marked_onward(edges: DataFrame) -> DataFrame:
    """``edges`` with ``onward``: whether the destination has links itself, along which it passes on what it gets."""
    sources = edges.select(F.col("src").alias("dst"), F.lit(True).alias("onward")).distinct()
    return edges.join(sources, "dst", "left").withColumn("onward", F.col("onward").isNotNull())


def ranking_partitions(spark: SparkSession, edges: int) -> int:
    """As few partitions for so many edges as keep every core busy and tasks small.

    Each partition sends a row per page it links to, so more of them move more rows.
    """
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(spark.sparkContext.defaultParallelism, -(-edges // TASK_EDGES)))


@dataclass
class SplitEdges:
    edges: DataFrame  # the given columns, partitioned by src; with busy sources also chunk, by src and chunk
    busy: DataFrame  # src, chunks: the sources with more than one chunk
    partitions: int

    def with_values(self, values: DataFrame) -> DataFrame:
        """Every edge whose source is an ``id`` of ``values``, with the other columns of that row."""
        sent = values.withColumnRenamed("id", "src")
        if "chunk" not in self.edges.columns:
            return self.edges.join(sent, "src")
        sent = (
            sent.join(self.busy, "src", "left")
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
            .drop("chunks")
        )
        return self.edges.join(sent, ["src", "chunk"])

    def release(self) -> None:
        self.edges.unpersist()
        self.busy.unpersist()


def split_edges(
    edges: DataFrame, chunk_edges: int = CHUNK_EDGES, partitions: int | None = None, marked: bool = False
) -> SplitEdges:
    """``edges`` (``src, dst`` and more) in chunks of about ``chunk_edges``; reads them twice.

    ``marked`` adds ``onward``, as ``marked_onward`` does, and ``linked``:
    whether any edge leads to the source.

    The chunks are cached and not checkpointed: a checkpoint forgets how they
    are partitioned, and each join would then move every edge again.
    """
    spark = edges.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = pinned(
        edges.groupBy("src")
        .agg(F.ceil(F.count(F.lit(1)) / chunk_edges).cast("int").alias("chunks"))
        .where("chunks > 1")
    )
    dealt, by = marked_onward(edges) if marked else edges, ["src"]
    if not busy.isEmpty():
        chunk = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("chunks")), F.lit(0)).cast("int")
        dealt, by = dealt.join(busy, "src", "left").withColumn("chunk", chunk).drop("chunks"), ["src", "chunk"]
    dealt = dealt.repartition(p, *by)
    with shuffled_into(spark, p):
        if marked:
            linked = edges.select(F.col("dst").alias("src"), F.lit(True).alias("linked")).distinct()
            dealt = dealt.join(linked, "src", "left").withColumn("linked", F.col("linked").isNotNull())
            dealt = dealt.repartition(p, *by) if len(by) > 1 else dealt
        dealt = dealt.sortWithinPartitions(*by).persist(StorageLevel.MEMORY_AND_DISK)
        dealt.count()
    return SplitEdges(dealt, busy, p)

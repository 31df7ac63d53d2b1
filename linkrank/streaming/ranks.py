"""Taxed ranks kept fresh while link changes stream in.

With the floor of every page set to 1, ranks do not depend on the number of
lines; they are scaled when read.  A batch of changes then leaves the stored
ranks right but for a residual on the pages that changed lists link to, or did.
The residual is pushed along the links, a share ``beta`` of it at each step,
until what is left on each page is a negligible part of its rank.  What is left
is stored too, so that errors don't add up over batches.

The link lists and the ranks of a batch are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.converged import graph_page_ids, iterate, merged_edges, merged_lists
from linkrank.operators.fanout import split_edges
from linkrank.operators.pagerank import BETA
from linkrank.session import stored
from linkrank.streaming.jobs import LINK_LIST, change_rows, line_rows, lines_of, link_lists_table, run_until_idle

RANKS = "id bigint, rank double, residual double"
#: What may be left of a residual, as a part of the page's rank.
NEGLIGIBLE = 5e-8
STEPS_PER_JOB = 6


def store_first_ranks(links: DataFrame, table_dir: str, beta: float = BETA) -> None:
    """Store the parsed link lines and their ranks, unless the table has a version already."""
    table = link_lists_table(links.sparkSession, table_dir)
    if table.versions.newest() is not None:
        return
    base = table.versions.write(line_rows(links), "base")
    lines = lines_of(links.sparkSession.read.schema(LINK_LIST).parquet(base))
    pages = graph_page_ids(lines).withColumn("s", F.lit(1.0))
    ranks = iterate(merged_lists(lines), pages, beta, NEGLIGIBLE).withColumn("residual", F.lit(0.0))
    table.versions.publish({"base": [base], "changes": [], "ranks": table.versions.write(ranks, "ranks"), "lines": lines.count()})


def rank_refresh_stream(changes: DataFrame, table_dir: str, progress_dir: str, beta: float = BETA) -> None:
    """Apply each batch of link changes to the stored link lists, and correct the stored ranks by what it changes."""
    run_until_idle(
        changes.writeStream.option("checkpointLocation", progress_dir).foreachBatch(lambda batch, _: refresh(batch, table_dir, beta))
    )


def refresh(changes: DataFrame, table_dir: str, beta: float) -> None:
    spark = changes.sparkSession
    table = link_lists_table(spark, table_dir)
    version = table.versions.newest()
    before = stored(table.fold(table.rows(version)), "lists")
    new = table.with_rows(version, table.fold(change_rows(changes)))
    after = stored(table.fold(table.rows(new)), "lists")
    ids = lambda rows: rows.select("src", F.col("m.change_id").alias("change")).where("change is not null")
    changed = stored(ids(after).exceptAll(ids(before)).select("src").distinct(), "changed")
    if changed.isEmpty():
        table.versions.publish(new)
        return
    ranks = spark.read.schema(RANKS).parquet(version["ranks"])
    lines = lines_of(after)
    edges = stored(merged_edges(lines), "edges")
    old = merged_edges(lines_of(before).join(changed, "src", "left_semi")).withColumn("w", -F.col("w"))
    moved = edges.join(changed, "src", "left_semi").unionByName(old)
    pages = stored(graph_page_ids(lines), "pages")
    known = pages.join(ranks, "id", "left")
    start = (
        moved.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
        .select(F.col("dst").alias("id"), (beta * F.col("rank") * F.col("w")).alias("residual"))
        .unionByName(known.where("rank is null").select("id", F.lit(1.0).alias("residual")))
        .unionByName(ranks.where(F.abs("residual") > NEGLIGIBLE * F.col("rank")).select("id", "residual"))
    )
    kept = known.select("id", F.coalesce("rank", F.lit(0.0)).alias("rank"), _left(F.col("residual"), F.col("rank")).alias("residual"))
    pushed = _push(edges, pages, start, ranks, beta)
    sums = kept.unionByName(pushed).groupBy("id").agg(F.sum("rank").alias("rank"), F.sum("residual").alias("residual"))
    fresh = sums.join(pages, "id", "left_semi")  # pages that left the graph go
    table.versions.publish(new | {"ranks": table.versions.write(fresh, "ranks"), "lines": lines.count()})


def _left(residual, rank):
    """The stored residual, but for what is pushed on now."""
    return F.when(F.abs(residual) <= NEGLIGIBLE * rank, residual).otherwise(0.0)


def _push(edges: DataFrame, pages: DataFrame, start: DataFrame, ranks: DataFrame, beta: float) -> DataFrame:
    """``id, rank, residual``: what the residuals in ``start`` add to each page's rank, and what is left of them.

    Every page has a link to itself without a weight, along which it keeps
    what it has got, so that a step reads the rows before it once.
    """
    own = pages.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("w"))
    split = split_edges(edges.unionByName(own))
    known = ranks.select("id", F.col("rank").alias("size"))
    rows = start.groupBy("id").agg(F.sum("residual").alias("residual")).withColumn("rank", F.lit(0.0))
    large = F.abs("residual") > NEGLIGIBLE * F.greatest("size", F.lit(1.0))
    stays = F.col("w").isNull()
    while True:
        rows = stored(rows.join(known, "id", "left").fillna(1.0, ["size"]), "residuals")
        if rows.where(large).isEmpty():
            break
        for _ in range(STEPS_PER_JOB):
            sent = split.with_values(rows)
            rows = (
                sent.where(stays | large)
                .select(
                    F.col("dst").alias("id"),
                    F.when(stays, F.col("rank") + F.when(large, F.col("residual")).otherwise(0.0)).otherwise(0.0).alias("rank"),
                    F.when(stays, F.when(large, 0.0).otherwise(F.col("residual"))).otherwise(beta * F.col("residual") * F.col("w")).alias("residual"),
                    F.when(stays, F.col("size")).otherwise(0.0).alias("size"),
                )
                .groupBy("id")
                .agg(F.sum("rank").alias("rank"), F.sum("residual").alias("residual"), F.max("size").alias("size"))
            )
        rows = rows.drop("size")
    split.release()
    return rows.select("id", "rank", "residual")


def read_fresh_ranks(spark: SparkSession, table_dir: str, beta: float = BETA) -> DataFrame:
    """``id, rank`` as of the newest version, for every page of its link lines."""
    version = link_lists_table(spark, table_dir).versions.newest()
    floor = (1.0 - beta) / max(version["lines"], 1)
    return spark.read.schema(RANKS).parquet(version["ranks"]).select("id", (F.col("rank") * F.lit(floor)).alias("rank"))

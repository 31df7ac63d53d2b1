"""Where redirecting pages lead, and what follows for links to them.

Chains are followed by doubling: each pass joins every unfinished page with
the page it has reached so far, so a chain of ``n`` redirects takes about
``log2(n)`` passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import stored

REDIRECTS = (301, 302, 303, 307, 308)
GONE = (404, 410)


def page_states(fetches: DataFrame) -> DataFrame:
    """``page_id, status, redirect_id`` of each page's latest answered fetch, ties to the larger fetch_id."""
    latest = F.max(F.struct("fetched_at", "fetch_id", "status", "redirect_id")).alias("last")
    answered = fetches.where("page_id is not null and status is not null")
    return answered.groupBy("page_id").agg(latest).select("page_id", "last.status", "last.redirect_id")


def redirect_ends(states: DataFrame) -> DataFrame:
    """``page_id, outcome, final_id, hops`` of every redirecting page.

    The outcome is ``page``, ``outside`` (a redirect without a known page) or
    ``loop``; only ``page`` has a final page and a number of hops.
    """
    moved = states.where(F.col("status").isin(*REDIRECTS)).select("page_id", F.col("redirect_id").alias("at"))
    again = moved.select(F.col("page_id").alias("at"), F.lit(True).alias("open"))
    reached = stored(
        moved.join(again, "at", "left").select(
            "page_id", "at", F.lit(1).cast("bigint").alias("hops"), F.coalesce("open", F.lit(False)).alias("open")
        ),
        "redirects",
    )
    before, unfinished = None, reached.where("open").count()
    # A pass ends at least one of the pages that have an end; if it ends none, the rest are in loops.
    while unfinished and unfinished != before:
        onward = reached.select(
            F.col("page_id").alias("at"), F.col("at").alias("next"), F.col("hops").alias("more"), F.col("open").alias("still")
        )
        further = reached.where("open").join(onward, "at").select(
            "page_id", F.col("next").alias("at"), (F.col("hops") + F.col("more")).alias("hops"), F.col("still").alias("open")
        )
        reached = stored(reached.where("not open").unionByName(further), "redirects")
        before, unfinished = unfinished, reached.where("open").count()
    outcome = F.when(F.col("open"), "loop").when(F.col("at").isNull(), "outside").otherwise("page")
    ended = F.col("outcome") == "page"
    return reached.withColumn("outcome", outcome).select(
        "page_id", "outcome", F.when(ended, F.col("at")).alias("final_id"), F.when(ended, F.col("hops").cast("int")).alias("hops")
    )


def broken_links(links: DataFrame, states: DataFrame) -> DataFrame:
    """Links whose target is gone or redirects for ever: ``src_id, pos, dst_id, final_id, reason``."""
    states = stored(states, "states")
    ends = redirect_ends(states).select(F.col("page_id").alias("dst_id"), "outcome", F.col("final_id").alias("end"))
    gone = states.where(F.col("status").isin(*GONE)).select(F.col("page_id").alias("final_id"), F.lit("gone").alias("gone"))
    final = F.when(F.col("outcome").isNull(), F.col("dst_id")).otherwise(F.col("end"))
    followed = links.where("dst_id is not null").join(ends, "dst_id", "left").withColumn("final_id", final)
    reason = F.when(F.col("outcome") == "loop", "loop").otherwise(F.col("gone"))
    judged = followed.join(gone, "final_id", "left").withColumn("reason", reason)
    return judged.where("reason is not null").select("src_id", "pos", "dst_id", "final_id", "reason")


def follow_redirects(links: DataFrame, ends: DataFrame) -> DataFrame:
    """Link lines without redirecting sources, and with each destination's final page in its place.

    Destinations that lead to no page are left out; the line stays. The order
    within a line is not kept.
    """
    ends = ends.select("page_id", "final_id")
    entries = links.join(ends, links.src == ends.page_id, "left_anti").select(
        "file", "line", "src", F.explode_outer("dsts").alias("dst")
    )
    final = F.when(F.col("page_id").isNull(), F.col("dst")).otherwise(F.col("final_id")).alias("dst")
    followed = entries.join(ends, entries.dst == ends.page_id, "left").select("file", "line", "src", final)
    return followed.groupBy("file", "line", "src").agg(F.collect_list("dst").alias("dsts"))

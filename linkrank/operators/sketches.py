"""Approximate counts and quantiles with Spark's built-in sketches.

Every sketch is an aggregate with a bounded partial state per group, merged
after the shuffle, so memory per task does not grow with the data.  Distinct
counts use Theta sketches: they are exact while a group has fewer distinct
values than the sketch's nominal size and estimate beyond it (relative
standard error about ``1 / sqrt(2 ** lg_k)``), which suits skewed groups
where most pages have few linkers and a few hubs have very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def distinct_linkers(records: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct ``src_id`` per ``dst_id``; exact below ``2 ** lg_k`` linkers."""
    return (
        records.where(F.col("dst_id").isNotNull())
        .groupBy("dst_id")
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("src_id", lg_k)).cast("bigint").alias("linkers")
        )
    )


def graph_pages_by_crawl(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct pages (sources and resolved destinations) per crawl and overall.

    One rollup over the stacked ids: a row per crawl label plus the total
    row with ``crawl`` null.
    """
    ids = records.select(
        "crawl", F.explode(F.array("src_id", "dst_id")).alias("page")
    ).where(F.col("page").isNotNull())
    return ids.rollup("crawl").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("page", lg_k)).cast("bigint").alias("pages")
    )


def heavy_destinations(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Destinations with at least ``share`` of all records: ``dst_id, records``.

    One aggregate holds the total and a frequent-items summary of fixed size,
    whose counts are off by far less than a tenth of ``share``.  The bar is
    lower by that tenth, so that no destination is missed.
    """
    most = int(2 / share)
    summary = records.where(F.col("dst_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(dst_id, {most}, {100 * most})").alias("top")
    )
    found = summary.select("total", F.explode("top").alias("one"))
    return found.where(F.col("one.count") >= 0.9 * share * F.col("total")).select(
        F.col("one.item").alias("dst_id"), F.col("one.count").alias("records")
    )


def rank_quantiles(ranks: DataFrame, quantiles=QUANTILES, accuracy: int = 100_000) -> DataFrame:
    """``q, value, min_rank, max_rank``; values within ``1/accuracy`` of the rank position."""
    summary = ranks.agg(
        F.percentile_approx("rank", list(quantiles), accuracy).alias("values"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
        "min_rank",
        "max_rank",
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"), "min_rank", "max_rank")

"""Joining ranks to titles and cutting the top k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import stored


def with_titles(ranks: DataFrame, titles: DataFrame) -> DataFrame:
    """``(id, title, rank)`` for ranked pages that have a title line."""
    return ranks.join(titles, "id").select("id", "title", "rank")


def top_pages(ranks: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k best titled pages: ``position, id, title, rank``.

    Untitled pages drop out before the cut; ties go to the lower id.  The
    order-and-limit plans as ``TakeOrderedAndProject`` (a per-partition
    top-k merged on one task), so the full rank table is never sorted; the
    position window then runs over at most k rows.
    """
    best = with_titles(ranks, titles).orderBy(F.desc("rank"), F.asc("id")).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc("id"))
    return best.select(
        F.row_number().over(order).cast("int").alias("position"), "id", "title", "rank"
    )


def best_of_each(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key in the given order, with their ``position`` from 1.

    Spark keeps at most ``k`` rows of a key on each task before it moves any, so
    a key with very many rows is no large group.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", place.cast("int")).where(F.col("position") <= k)


def positions(titled: DataFrame, name: str) -> DataFrame:
    """1-based place by rank descending, ties to the lower id, over all rows."""
    return numbered(titled.orderBy(F.desc("rank"), F.asc("id")), name)


def numbered(ordered: DataFrame, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """The rows of a sorted frame with ``name``, their 1-based number in that order.

    Numbers start anew for each value of the columns ``within``, which must
    come first in the order.  Spark sorts by ranges of the whole key, so even
    one value's rows fill many partitions.  The sorted rows are stored once
    with their partition and place in it, and only row counts by partition are
    summed up: no task numbers the whole table, or one whole group.
    """
    placed = stored(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()), "ordered"
    )
    counts = placed.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *within, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    number = (F.col("_offset") + F.col("_place") - F.col("_first") + 1).cast("bigint")
    return placed.join(offsets, ["_part", *within]).withColumn(name, number).drop("_part", "_place", "_first", "_offset")

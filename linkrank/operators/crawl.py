"""Crawler link records: de-duplication, target resolution, current links.

Records are re-delivered as exact copies with the same ``rec_id``, so one
copy per ``rec_id`` is kept.  "Latest" choices are ``max`` over a struct
ordered by (time, id), an aggregate with partial aggregation, so a hot key
(a page observed very often) is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.keys import match_key

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per ``rec_id``; copies are identical, so any copy will do."""
    return records.dropDuplicates(["rec_id"])


def title_keys(titles: DataFrame) -> DataFrame:
    return titles.select("id", match_key(F.col("title")).alias("key"))


def key_index(titles: DataFrame) -> DataFrame:
    """The smallest page id per non-empty key."""
    return (
        title_keys(titles)
        .where(F.col("key") != "")
        .groupBy("key")
        .agg(F.min("id").alias("title_id"))
    )


def resolve_targets(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``resolved_dst`` and ``resolved_by`` ('crawler', 'title' or null).

    Only records without a crawler destination are keyed and joined to the
    title keys; the rest pass through without a shuffle.  A hot written
    target is split by adaptive skew-join handling.
    """
    known = records.where(F.col("dst_id").isNotNull()).select(
        "*", F.col("dst_id").alias("resolved_dst"), F.lit("crawler").alias("resolved_by")
    )
    unknown = records.where(F.col("dst_id").isNull()).withColumn("_key", match_key(F.col("target")))
    matched = unknown.join(key_index(titles), unknown["_key"] == F.col("key"), "left").select(
        *[unknown[c] for c in records.columns],
        F.col("title_id").alias("resolved_dst"),
        F.when(F.col("title_id").isNotNull(), F.lit("title")).alias("resolved_by"),
    )
    return known.unionByName(matched)


def current_links(resolved: DataFrame) -> DataFrame:
    """Latest observation per (src_id, pos) by seen_at, ties to the larger rec_id."""
    latest = resolved.groupBy("src_id", "pos").agg(
        F.max(F.struct("seen_at", "rec_id", "resolved_dst", "nofollow")).alias("m")
    )
    return latest.select(
        "src_id",
        "pos",
        F.col("m.rec_id").alias("rec_id"),
        F.col("m.resolved_dst").alias("dst_id"),
        F.col("m.nofollow").alias("nofollow"),
        F.col("m.seen_at").alias("seen_at"),
    )


def quarantine_reason(target) -> F.Column:
    return F.when(
        target.isNull() | target.rlike(r"^[\s\p{Z}]*$"), F.lit("no_target")
    ).otherwise(F.lit("unresolved"))


def link_lines_from_current(current: DataFrame) -> DataFrame:
    """One link-file line per crawled page: ``src, value`` (``SRC: D D ...`` or ``SRC:``)."""
    per_page = current.groupBy(F.col("src_id").alias("src")).agg(
        F.array_sort(
            F.collect_list(F.when(F.col("dst_id").isNotNull(), F.struct("pos", "dst_id")))
        ).alias("slots")
    )
    dsts = F.transform("slots", lambda s: s["dst_id"].cast("string"))
    return per_page.select(
        "src",
        F.when(F.size(dsts) == 0, F.concat(F.col("src").cast("string"), F.lit(":")))
        .otherwise(F.concat(F.col("src").cast("string"), F.lit(": "), F.array_join(dsts, " ")))
        .alias("value"),
    )


def anchor_terms(resolved: DataFrame, k: int = 5) -> DataFrame:
    """The k most used anchor words per destination (ties by code point)."""
    words = resolved.where(
        F.col("resolved_dst").isNotNull() & F.col("anchor").isNotNull()
    ).select(
        F.col("resolved_dst").alias("dst_id"),
        F.explode(F.split(F.lower("anchor"), r"[^\p{L}\p{Nd}]+")).alias("term"),
    ).where(F.col("term") != "")
    counts = words.groupBy("dst_id", "term").agg(F.count(F.lit(1)).alias("uses"))
    order = Window.partitionBy("dst_id").orderBy(F.desc("uses"), F.asc("term"))
    return (
        counts.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= k)
        .select("dst_id", "position", "term", "uses")
    )


def first_sightings_per_day(resolved: DataFrame) -> DataFrame:
    first = (
        resolved.where(F.col("resolved_dst").isNotNull())
        .groupBy("src_id", "resolved_dst")
        .agg(F.min("seen_at").alias("first"))
    )
    return first.groupBy(utc_date(F.col("first")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_links")
    )


def late_records(records: DataFrame) -> DataFrame:
    delay = F.unix_micros("loaded_at") - F.unix_micros("seen_at")
    return records.groupBy("crawl").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay > F.lit(3_600_000_000), 1)).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )

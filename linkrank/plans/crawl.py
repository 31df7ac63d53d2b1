"""Crawl records, link changes and spam flags: cleaning, merging and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes as CH
from linkrank.operators import crawl as C
from linkrank.operators import pagerank as PR
from linkrank.operators.links import parse_links
from linkrank.operators.report import top_pages
from linkrank.plans.ranking import load_link_lines, load_title_lines
from linkrank.session import new_run_dir
from linkrank.sources import tables

RECORD_COLUMNS = [
    "rec_id", "src_id", "dst_id", "target", "anchor", "pos", "nofollow", "seen_at", "loaded_at", "crawl",
]


def crawl_records_dedup(spark: SparkSession, base: str) -> DataFrame:
    return C.dedup_records(tables.link_records(spark, base)).select(*RECORD_COLUMNS)


def title_keys(spark: SparkSession, base: str) -> DataFrame:
    return C.title_keys(load_title_lines(spark, base))


def resolved_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records with ``resolved_dst`` and ``resolved_by``."""
    records = C.dedup_records(tables.link_records(spark, base))
    return C.resolve_targets(records, load_title_lines(spark, base))


def resolve_link_targets(spark: SparkSession, base: str) -> DataFrame:
    return resolved_records(spark, base).select(
        "rec_id", F.col("resolved_dst").alias("dst_id"), "resolved_by"
    )


def crawl_current_links(spark: SparkSession, base: str) -> DataFrame:
    return C.current_links(resolved_records(spark, base))


def split_records(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records with resolved dst_id, quarantine ``rec_id, target, reason``)."""
    clean = resolved.where(F.col("resolved_dst").isNotNull()).select(
        *[F.col("resolved_dst").alias("dst_id") if c == "dst_id" else F.col(c) for c in RECORD_COLUMNS]
    )
    quarantine = resolved.where(F.col("resolved_dst").isNull()).select(
        "rec_id", "target", C.quarantine_reason(F.col("target")).alias("reason")
    )
    return clean, quarantine


def crawl_record_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write ``clean`` and ``quarantine`` tables to a new folder; return the quarantine."""
    out_dir = out_dir or new_run_dir(spark, "crawl-split")
    resolved = resolved_records(spark, base).checkpoint(eager=True)
    clean, quarantine = split_records(resolved)
    clean.write.parquet(os.path.join(out_dir, "clean"))
    quarantine.write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def crawl_link_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Link-file lines from the current crawl links, written as text to a new folder."""
    out_dir = out_dir or new_run_dir(spark, "crawl-links")
    lines = C.link_lines_from_current(crawl_current_links(spark, base)).checkpoint(eager=True)
    lines.select("value").write.mode("errorifexists").text(out_dir)
    return lines


def crawl_taxation_top10(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Taxed 25-step ranking on the current crawl links; the k best titled pages."""
    lines = C.link_lines_from_current(crawl_current_links(spark, base)).select(
        F.lit("crawl").alias("file"), F.col("src").alias("line"), "value"
    )
    ranks = PR.taxation_pagerank(parse_links(lines))
    return top_pages(ranks, load_title_lines(spark, base), k)


def late_crawl_records(spark: SparkSession, base: str) -> DataFrame:
    return C.late_records(C.dedup_records(tables.link_records(spark, base)))


def anchor_terms(spark: SparkSession, base: str) -> DataFrame:
    return C.anchor_terms(resolved_records(spark, base))


def daily_new_links(spark: SparkSession, base: str) -> DataFrame:
    return C.first_sightings_per_day(resolved_records(spark, base))


def daily_change_counts(spark: SparkSession, base: str) -> DataFrame:
    return CH.daily_change_counts(tables.link_changes(spark, base))


def latest_spam_flags(spark: SparkSession, base: str) -> DataFrame:
    return CH.latest_flags(tables.page_flags(spark, base))


def merged_links(spark: SparkSession, base: str) -> DataFrame:
    return CH.merge_changes(load_link_lines(spark, base), tables.link_changes(spark, base))


def link_changes_merge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merged lines ``src, dsts``, also written as new link files."""
    out_dir = out_dir or new_run_dir(spark, "merged-links")
    merged = merged_links(spark, base).checkpoint(eager=True)
    merged.select(CH.lines_text(F.col("src"), F.col("dsts")).alias("value")).write.mode(
        "errorifexists"
    ).text(out_dir)
    return merged


def link_list_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions of all link lists, from which the graph of any moment can be read."""
    return CH.list_history(load_link_lines(spark, base), tables.link_changes(spark, base))


def link_list_at_fetch(spark: SparkSession, base: str) -> DataFrame:
    """The version of the page's link list that held at each fetch, to check the crawl against it."""
    return CH.lists_at_fetch(tables.page_fetches(spark, base), load_link_lines(spark, base), tables.link_changes(spark, base))


def rerank_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """Taxed 25-step ranks of the graph after all link changes."""
    merged = merged_links(spark, base)
    return PR.taxation_pagerank(merged)

"""Stream jobs over a table set, run until all its files are read, and the tables they leave."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.ranking import load_link_lines
from linkrank.session import new_run_dir
from linkrank.streaming import frontier, jobs, ranks, visits
from linkrank.streaming.tables import table_stream


def _folders(spark: SparkSession, state_dir: str | None, purpose: str) -> tuple[str, str]:
    """Where a job keeps its table and its progress; a job given the same folder goes on from there."""
    state_dir = state_dir or new_run_dir(spark, purpose)
    return os.path.join(state_dir, "table"), os.path.join(state_dir, "progress")


def crawl_stream_dedup(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Every crawl record once, whatever the crawler delivered again."""
    table, progress = _folders(spark, state_dir, "clean-records")
    records = table_stream(spark, base, "link_records")
    jobs.dedup_stream(records, table, progress)
    return jobs.read_clean(spark, table, records.schema).select("rec_id", "src_id", "dst_id", "pos", "seen_at", "loaded_at")


def stream_current_links(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The current link at each place of each crawled page."""
    table, progress = _folders(spark, state_dir, "current-links")
    jobs.current_links_stream(table_stream(spark, base, "link_records"), table, progress)
    return jobs.read_current_links(spark, table)


def stream_in_degree(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """How many pages link to each page at present."""
    return jobs.in_degree_of_current(stream_current_links(spark, base, state_dir))


def hourly_link_counts_stream(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Link observations by the hour in which they were made."""
    table, progress = _folders(spark, state_dir, "hourly-counts")
    jobs.hourly_counts_stream(table_stream(spark, base, "link_records"), table, progress)
    return jobs.read_hourly_counts(spark, table)


def link_changes_stream_merge(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The link lines with all changes applied as they arrived."""
    table, progress = _folders(spark, state_dir, "link-lists")
    jobs.store_base_links(load_link_lines(spark, base), table)
    jobs.link_changes_stream(table_stream(spark, base, "link_changes"), table, progress)
    return jobs.read_merged_links(spark, table)


def stream_rank_refresh(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Taxed ranks after all link changes, corrected batch by batch instead of computed anew."""
    table, progress = _folders(spark, state_dir, "fresh-ranks")
    ranks.store_first_ranks(load_link_lines(spark, base), table)
    ranks.rank_refresh_stream(table_stream(spark, base, "link_changes"), table, progress)
    return ranks.read_fresh_ranks(spark, table)


def unfetched_pages(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Pages with links to them that the crawler never tried to fetch, as its to-do list."""
    table, progress = _folders(spark, state_dir, "unfetched")
    frontier.frontier_stream(table_stream(spark, base, "link_records"), table_stream(spark, base, "page_fetches"), table, progress)
    return frontier.read_unfetched(spark, table)


def crawl_visits(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The crawler's visits to each page, with how much it saw there."""
    table, progress = _folders(spark, state_dir, "visits")
    visits.visits_stream(table_stream(spark, base, "link_records"), table, progress)
    return visits.read_visits(spark, table)

"""Redirect reports, and ranks that count links to a moved page for the page it moved to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import redirects as R
from linkrank.operators.pagerank import taxation_pagerank
from linkrank.plans.crawl import crawl_current_links
from linkrank.plans.ranking import load_link_lines, load_title_lines
from linkrank.sources.tables import page_fetches


def resolve_redirects(spark: SparkSession, base: str) -> DataFrame:
    """The page on which visitors of each redirecting page end up."""
    return R.redirect_ends(R.page_states(page_fetches(spark, base)))


def broken_links(spark: SparkSession, base: str) -> DataFrame:
    """Current links to mend: their target is gone or redirects for ever."""
    return R.broken_links(crawl_current_links(spark, base), R.page_states(page_fetches(spark, base)))


def redirected_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Taxed 25-step ranks with redirects followed: ``id, title, rank``."""
    links = R.follow_redirects(load_link_lines(spark, base), resolve_redirects(spark, base))
    return taxation_pagerank(links).join(load_title_lines(spark, base), "id", "left").select("id", "title", "rank")

"""Approximate reports over crawl records and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import sketches as SK
from linkrank.operators.crawl import dedup_records
from linkrank.plans.ranking import taxation_ranks
from linkrank.sources import tables


def approx_distinct_linkers(spark: SparkSession, base: str) -> DataFrame:
    return SK.distinct_linkers(tables.link_records(spark, base))


def approx_top_inlinked(spark: SparkSession, base: str) -> DataFrame:
    return SK.heavy_destinations(dedup_records(tables.link_records(spark, base)))


def approx_graph_pages(spark: SparkSession, base: str) -> DataFrame:
    return SK.graph_pages_by_crawl(tables.link_records(spark, base))


def rank_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return SK.rank_quantiles(taxation_ranks(spark, base))

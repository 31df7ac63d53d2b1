"""Profiles of the link graph and titles before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import profile as P
from linkrank.plans.ranking import load_link_lines, load_title_lines


def in_degree(spark: SparkSession, base: str) -> DataFrame:
    return P.in_degree(load_link_lines(spark, base))


def out_degree(spark: SparkSession, base: str) -> DataFrame:
    return P.out_degree(load_link_lines(spark, base))


def degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.degree_histogram(load_link_lines(spark, base))


def _titled(ids: DataFrame, spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return ids.join(load_title_lines(spark, base), "id", "left").select(*cols)


def dead_end_pages(spark: SparkSession, base: str) -> DataFrame:
    return _titled(P.dead_ends(load_link_lines(spark, base)), spark, base, ["id", "title"])


def destination_only_pages(spark: SparkSession, base: str) -> DataFrame:
    return _titled(
        P.destination_only(load_link_lines(spark, base)), spark, base, ["id", "in_links", "title"]
    )


def pages_without_inlinks(spark: SparkSession, base: str) -> DataFrame:
    return _titled(P.without_inlinks(load_link_lines(spark, base)), spark, base, ["id", "title"])


def untitled_pages(spark: SparkSession, base: str) -> DataFrame:
    return P.untitled(load_link_lines(spark, base), load_title_lines(spark, base))


def unlinked_titles(spark: SparkSession, base: str) -> DataFrame:
    return P.unlinked_titles(load_link_lines(spark, base), load_title_lines(spark, base))


def self_links(spark: SparkSession, base: str) -> DataFrame:
    return P.self_links(load_link_lines(spark, base))


def repeated_edges(spark: SparkSession, base: str) -> DataFrame:
    return P.repeated_edges(load_link_lines(spark, base))


def repeated_source_lines(spark: SparkSession, base: str) -> DataFrame:
    return P.repeated_source_lines(load_link_lines(spark, base))


def reciprocal_links(spark: SparkSession, base: str) -> DataFrame:
    return P.reciprocal_links(load_link_lines(spark, base))


def duplicate_titles(spark: SparkSession, base: str) -> DataFrame:
    return P.duplicate_titles(load_title_lines(spark, base))


def top_inlinked_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k titled pages with the most distinct linking pages."""
    ranked = P.in_degree(load_link_lines(spark, base)).join(load_title_lines(spark, base), "id")
    order = [F.desc("in_pages"), F.desc("in_links"), F.asc("id")]
    best = ranked.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "id",
        "title",
        "in_pages",
        "in_links",
    )


def graph_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of counts over all link lines and titles."""
    return P.summary(load_link_lines(spark, base), load_title_lines(spark, base))

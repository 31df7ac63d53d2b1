"""Loading, single steps, the two 25-step rankings and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.formatting import preview_line
from linkrank.operators import links as L
from linkrank.operators import pagerank as PR
from linkrank.operators.report import positions, top_pages, with_titles
from linkrank.operators.titles import number_titles
from linkrank.sources import tables


def load_link_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed link lines ``file, line, src, dsts``; a bad line fails the job."""
    return L.parse_links(tables.link_lines(spark, base))


def load_title_lines(spark: SparkSession, base: str) -> DataFrame:
    """Titles with their page ids ``id, title``."""
    return number_titles(tables.title_lines(spark, base))


def page_count(spark: SparkSession, base: str) -> DataFrame:
    """``n``: the number of link lines (N)."""
    return load_link_lines(spark, base).agg(F.count("src").alias("n"))


def initial_ranks(spark: SparkSession, base: str) -> DataFrame:
    """One row per link line: its source and 1/N."""
    links = load_link_lines(spark, base)
    n = L.page_count(links)
    start = 1.0 / n if n else 0.0
    return links.select(F.col("src").alias("id"), F.lit(start).alias("rank"))


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    return L.link_edges(load_link_lines(spark, base))


def _first_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Each start row paired with every line of its source (m x m for m lines)."""
    links = load_link_lines(spark, base)
    n = L.page_count(links)
    start = links.select(F.col("src").alias("id"), F.lit(1.0 / n if n else 0.0).alias("rank"))
    edges = L.link_edges(links)
    return edges.join(start, edges.src == start.id).select(
        edges.dst.alias("id"), (start.rank / edges.out_degree).alias("share")
    )


def link_contributions(spark: SparkSession, base: str) -> DataFrame:
    """First step's shares ``id, share`` (one row per pair and entry)."""
    return _first_contributions(spark, base)


def incoming_rank(spark: SparkSession, base: str) -> DataFrame:
    """First step's incoming sum ``id, c`` per receiving page."""
    return _first_contributions(spark, base).groupBy("id").agg(F.sum("share").alias("c"))


def taxation_step(spark: SparkSession, base: str, beta: float = PR.BETA) -> DataFrame:
    """One taxed step from the start ranks, for every listed or linked page."""
    links = load_link_lines(spark, base)
    n = L.page_count(links)
    if n == 0:
        return spark.createDataFrame([], PR.RANK_SCHEMA)
    incoming = incoming_rank(spark, base)
    zero = links.select(F.col("src").alias("id"), F.lit(0.0).alias("c"))
    return (
        incoming.unionByName(zero)
        .groupBy("id")
        .agg((F.lit(beta) * F.sum("c") + F.lit((1.0 - beta) / n)).alias("rank"))
    )


def ideal_ranks(spark: SparkSession, base: str, iterations: int = PR.ITERATIONS) -> DataFrame:
    """Undamped ranks after exactly ``iterations`` steps; may be empty."""
    return PR.ideal_pagerank(load_link_lines(spark, base), iterations)


def taxation_ranks(
    spark: SparkSession, base: str, iterations: int = PR.ITERATIONS, beta: float = PR.BETA
) -> DataFrame:
    """Taxed ranks after exactly ``iterations`` steps, every source and destination kept."""
    return PR.taxation_pagerank(load_link_lines(spark, base), iterations, beta)


def titled_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Taxation ranks of titled pages: ``id, title, rank``."""
    return with_titles(taxation_ranks(spark, base), load_title_lines(spark, base))


def ideal_top_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_pages(ideal_ranks(spark, base), load_title_lines(spark, base), k)


def taxation_top_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_pages(taxation_ranks(spark, base), load_title_lines(spark, base), k)


def links_preview(spark: SparkSession, base: str, rows: int = 5) -> DataFrame:
    """First parsed lines by src, file, line as ``PageID <src> links: [...]``."""
    first = load_link_lines(spark, base).orderBy("src", "file", "line").limit(rows)
    order = Window.orderBy("src", "file", "line")
    return first.select(
        F.row_number().over(order).cast("int").alias("position"),
        preview_line(F.col("src"), F.col("dsts")).alias("preview"),
    )


def link_line_check(spark: SparkSession, base: str) -> DataFrame:
    """Every link line the strict parse would reject, with a reason; never fails."""
    return L.line_problems(tables.link_lines(spark, base))


def rank_mass_by_step(spark: SparkSession, base: str, iterations: int = PR.ITERATIONS) -> DataFrame:
    """Pages holding rank and total rank after each step of both variants.

    Each step's totals are taken where its ranks are worked out, so no ranks are stored.
    """
    links = load_link_lines(spark, base)
    graph = PR.prepare_graph(links)
    start = graph.lines.agg(F.countDistinct("src").alias("pages"), (F.count("src") / F.lit(max(graph.n, 1))).alias("total"))
    steps = spark.range(1, iterations + 1).select(F.col("id").cast("int").alias("step"))
    result = None
    try:
        for variant in ("ideal", "taxation"):
            mass = steps.join(PR.rank_mass(graph, variant, iterations), "step", "left").fillna(0, ["pages", "total"])
            rows = start.select(F.lit(0).alias("step"), "pages", "total").unionByName(mass)
            rows = rows.select(F.lit(variant).alias("variant"), "step", "pages", "total")
            result = rows if result is None else result.unionByName(rows)
    finally:
        graph.release()
    return result


def rank_variant_compare(spark: SparkSession, base: str) -> DataFrame:
    """Each titled taxation page with its place under both variants."""
    titles = load_title_lines(spark, base).persist()
    taxed = positions(with_titles(taxation_ranks(spark, base), titles), "taxation_position")
    ideal = positions(with_titles(ideal_ranks(spark, base), titles), "ideal_position")
    return taxed.join(
        ideal.select("id", F.col("rank").alias("ideal_rank"), "ideal_position"), "id", "left"
    ).select(
        "id",
        "title",
        F.col("rank").alias("taxation_rank"),
        "taxation_position",
        "ideal_rank",
        "ideal_position",
    )

"""Graph profiles over parsed link lines: degrees, dead ends, repeats, pairs.

All are aggregations with map-side partial aggregation, so pages with a huge
in-degree (the site-wide hubs) are reduced before the shuffle.  Pair-keyed
work (repeated and reciprocal edges) shuffles on the pair, never on one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entries(links: DataFrame) -> DataFrame:
    """``src, dst`` for every destination entry, repeats kept."""
    return links.select("src", F.explode("dsts").alias("dst"))


def in_degree(links: DataFrame) -> DataFrame:
    return (
        entries(links)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_links"), F.countDistinct("src").alias("in_pages"))
    )


def out_degree(links: DataFrame) -> DataFrame:
    per_line = links.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("dsts")).cast("bigint").alias("out_links")
    )
    distinct_dst = (
        entries(links).groupBy(F.col("src").alias("id")).agg(F.countDistinct("dst").alias("out_pages"))
    )
    return per_line.join(distinct_dst, "id", "left").select(
        "id", "lines", "out_links", F.coalesce("out_pages", F.lit(0)).cast("bigint").alias("out_pages")
    )


def source_ids(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("id")).distinct()


def destination_ids(links: DataFrame) -> DataFrame:
    return entries(links).select(F.col("dst").alias("id")).distinct()


def all_pages(links: DataFrame) -> DataFrame:
    return source_ids(links).unionByName(destination_ids(links)).distinct()


def degree_histogram(links: DataFrame) -> DataFrame:
    pages = all_pages(links)
    out_links = links.groupBy(F.col("src").alias("id")).agg(
        F.sum(F.size("dsts")).cast("bigint").alias("d")
    )
    in_links = entries(links).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("d"))

    def hist(kind: str, degrees: DataFrame) -> DataFrame:
        return (
            pages.join(degrees, "id", "left")
            .groupBy(F.coalesce("d", F.lit(0)).cast("bigint").alias("degree"))
            .agg(F.count(F.lit(1)).alias("pages"))
            .select(F.lit(kind).alias("kind"), "degree", "pages")
        )

    return hist("out", out_links).unionByName(hist("in", in_links))


def dead_ends(links: DataFrame) -> DataFrame:
    return (
        links.groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.size("dsts")).alias("n"))
        .where(F.col("n") == 0)
        .select("id")
    )


def destination_only(links: DataFrame) -> DataFrame:
    counts = entries(links).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    return counts.join(source_ids(links), "id", "left_anti")


def without_inlinks(links: DataFrame) -> DataFrame:
    return source_ids(links).join(destination_ids(links), "id", "left_anti")


def untitled(links: DataFrame, titles: DataFrame) -> DataFrame:
    sources = source_ids(links).select("id", F.lit(True).alias("s"))
    pages = all_pages(links).join(titles.select("id"), "id", "left_anti")
    return pages.join(sources, "id", "left").select(
        "id", F.coalesce("s", F.lit(False)).alias("is_source")
    )


def unlinked_titles(links: DataFrame, titles: DataFrame) -> DataFrame:
    return titles.join(all_pages(links), "id", "left_anti").select("id", "title")


def self_links(links: DataFrame) -> DataFrame:
    return (
        entries(links)
        .where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def repeated_edges(links: DataFrame) -> DataFrame:
    return (
        entries(links)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("times"))
        .where(F.col("times") >= 2)
    )


def repeated_source_lines(links: DataFrame) -> DataFrame:
    """Sources on two or more lines, with ``file:line`` of each in file, line order."""
    places = links.select("src", F.struct("file", "line").alias("place"))
    return (
        places.groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("lines"), F.collect_list("place").alias("places"))
        .where(F.col("lines") >= 2)
        .select(
            "id",
            "lines",
            F.transform(
                F.array_sort("places"),
                lambda p: F.concat(p["file"], F.lit(":"), p["line"].cast("string")),
            ).alias("places"),
        )
    )


def reciprocal_links(links: DataFrame) -> DataFrame:
    pairs = entries(links).where(F.col("src") != F.col("dst")).distinct()
    forward = pairs.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"])


def duplicate_titles(titles: DataFrame) -> DataFrame:
    return (
        titles.groupBy("title")
        .agg(F.count(F.lit(1)).alias("pages"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("pages") >= 2)
        .select("title", "ids", "pages")
    )


def is_blank(col):
    """Empty or only white space (ASCII white space and Unicode separators)."""
    return col.rlike(r"^[\s\p{Z}]*$")


def summary(links: DataFrame, titles: DataFrame) -> DataFrame:
    """One row of counts, from one aggregate per linked pair and one per page."""
    count, col = F.count(F.lit(1)), F.col
    pairs = entries(links).groupBy("src", "dst").agg(count.alias("times"))
    as_source = links.select(
        col("src").alias("id"), F.lit(1).alias("lines"), (F.size("dsts") == 0).cast("int").alias("dead_end_lines")
    )
    as_destination = pairs.select(
        col("dst").alias("id"),
        col("times").alias("entries"),
        F.when(col("src") == col("dst"), col("times")).alias("self_entries"),
        (col("times") >= 2).cast("int").alias("repeated_pairs"),
    )
    as_title = titles.select("id", F.lit(1).alias("titles"), is_blank(col("title")).cast("int").alias("blank_titles"))
    facts = as_source.unionByName(as_destination, allowMissingColumns=True).unionByName(as_title, allowMissingColumns=True)
    sums = [name for name in facts.columns if name != "id"]
    pages = facts.groupBy("id").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums])
    source, destination, titled = col("lines") > 0, col("entries") > 0, col("titles") > 0

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    return pages.agg(
        total("lines"),
        total("entries"),
        F.count_if(source | destination).alias("pages"),
        F.count_if(source).alias("sources"),
        total("dead_end_lines"),
        F.count_if(destination & ~source).alias("destination_only"),
        F.count_if(source & ~destination).alias("no_inlinks"),
        total("self_entries"),
        total("repeated_pairs"),
        F.count_if(col("lines") >= 2).alias("repeated_sources"),
        total("titles"),
        F.count_if((source | destination) & ~titled).alias("untitled"),
        total("blank_titles"),
    )

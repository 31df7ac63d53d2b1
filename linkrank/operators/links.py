"""Link lines to adjacency rows and edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.parsing import checked, parsed_destinations, parsed_source, problem


def parse_links(lines: DataFrame) -> DataFrame:
    """``(file, line, value)`` to ``(file, line, src, dsts)``, one row per line.

    Lines are never merged: a source written on two lines keeps two rows.
    An unparsable line fails every job over the result, even a bare count.
    """
    return lines.where(checked(F.col("value"))).select(
        "file",
        "line",
        parsed_source(F.col("value")).alias("src"),
        parsed_destinations(F.col("value")).alias("dsts"),
    )


def line_problems(lines: DataFrame) -> DataFrame:
    """Lines the strict parse would reject, with the reason; never fails."""
    return (
        lines.select("file", "line", "value", problem(F.col("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def link_edges(links: DataFrame) -> DataFrame:
    """One row per destination entry: ``file, line, slot, src, dst, out_degree``.

    The out-degree is the length of the entry's own line, taken before the
    explode, so two lines of one source keep their own degrees.
    """
    return links.select(
        "file",
        "line",
        "src",
        F.size("dsts").alias("out_degree"),
        F.posexplode("dsts").alias("slot0", "dst"),
    ).select(
        "file",
        "line",
        (F.col("slot0") + 1).cast("int").alias("slot"),
        "src",
        "dst",
        F.col("out_degree").cast("int").alias("out_degree"),
    )


def page_count(links: DataFrame) -> int:
    """N, the number of link lines."""
    return links.count()


def graph_pages(links: DataFrame) -> DataFrame:
    """Distinct ids that are a source or a destination, as ``id``."""
    sources = links.select(F.col("src").alias("id"))
    dests = links.select(F.explode("dsts").alias("id"))
    return sources.unionByName(dests).distinct()

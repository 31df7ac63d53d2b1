"""How links connect the graph: strongly connected components and the regions around the largest.

Most pages of a link graph lie in one huge component or hang on it.  That one
is found first: it is what a busy page reaches and is reached from.  No other
component spans the sets that these two searches divide the pages into, so few
links are left.  There, colours settle all components at once.  Every page
takes the smallest id from which it can be reached; a component whose smallest
id is a colour is what leads back to that id within the colour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.fanout import split_edges
from linkrank.operators.links import graph_pages
from linkrank.operators.traversal import distinct_pairs, reached
from linkrank.session import ensure_checkpoint_dir, stored


def graph_regions(links: DataFrame) -> DataFrame:
    """``id, component, region, is_trap`` for every page that is a source or destination.

    ``component`` is the smallest id of the pages that lead to each other.  The
    core is the component with the most pages, ties to the smaller id.
    ``region`` is 'core', 'in' (leads to the core), 'out' (reached from it) or
    'other'.  A trap has a link inside, a self link too, and none that leaves.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = stored(links.select("src", "dsts"), "lines")
    every = stored(distinct_pairs(links, drop_self=False), "pairs")
    pairs = every.where("src != dst")
    pages = stored(graph_pages(links), "pages")
    forward, backward = split_edges(pairs), split_edges(_turned(pairs))
    try:
        middle = _busy_page(pairs)
        ahead, behind = _around(forward, backward, middle)
        sides = _sides(pages, ahead, behind)
        components = _components(sides, pairs)
        sizes = components.groupBy("component").agg(F.count("*").alias("pages"))
        core = sizes.orderBy(F.desc("pages"), "component").limit(1).select("component")
        members = stored(components.join(core, "component", "left_semi").select("id"), "core")
        if members.join(middle, "id", "left_semi").isEmpty():  # the largest component lies elsewhere
            sides = _sides(pages, *_around(forward, backward, members))
    finally:
        forward.release()
        backward.release()
    region = (
        F.when(F.col("ahead") & F.col("behind"), "core").when(F.col("behind"), "in").when(F.col("ahead"), "out").otherwise("other")
    )
    return (
        components.join(sides, "id")
        .join(_traps(every, components), "component", "left")
        .select("id", "component", region.alias("region"), F.coalesce("is_trap", F.lit(False)).alias("is_trap"))
    )


def _turned(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _busy_page(pairs: DataFrame) -> DataFrame:
    """The page with the most ways through it, as ``id``; it most likely lies in the largest component."""
    leaving = pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("leaving"))
    coming = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("coming"))
    ways = F.least("leaving", "coming")
    return stored(leaving.join(coming, "id").orderBy(ways.desc(), "id").limit(1).select("id"), "middle")


def _around(forward, backward, start: DataFrame) -> tuple[DataFrame, DataFrame]:
    return reached(forward, start).select("id"), reached(backward, start).select("id")


def _sides(pages: DataFrame, ahead: DataFrame, behind: DataFrame) -> DataFrame:
    """``id, ahead, behind``: whether a page is reached from the start, and whether it leads there."""
    marked = pages.join(ahead.withColumn("ahead", F.lit(True)), "id", "left").join(behind.withColumn("behind", F.lit(True)), "id", "left")
    return stored(marked.fillna(False), "sides")


def _components(sides: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, component`` for every page."""
    both = sides.where("ahead and behind").select("id")
    found = [both.withColumn("component", F.lit(both.agg(F.min("id")).first()[0]).cast("bigint"))]
    side = lambda name: sides.select(F.col("id").alias(name), F.struct("ahead", "behind").alias(f"{name}_side"))
    rest = stored(
        pairs.join(side("src").where("not (src_side.ahead and src_side.behind)"), "src")
        .join(side("dst"), "dst")
        .where("src_side = dst_side")
        .select("src", "dst"),
        "rest",
    )
    while not (rest := _without_ends(rest)).isEmpty():
        colours = _colours(rest)
        coloured = lambda name: colours.select(F.col("id").alias(name), F.col("colour").alias(f"{name}_colour"))
        within = stored(
            rest.join(coloured("src"), "src").join(coloured("dst"), "dst").where("src_colour = dst_colour").select("src", "dst"), "within"
        )
        back = split_edges(_turned(within))
        members = reached(back, colours.where("id = colour")).select("id")
        back.release()
        settled = stored(colours.join(members, "id").select("id", F.col("colour").alias("component")), "components")
        found.append(settled)
        rest = stored(
            within.join(settled.select(F.col("id").alias("src")), "src", "left_anti").join(settled.select(F.col("id").alias("dst")), "dst", "left_anti"),
            "rest",
        )
    known = found[0]
    for part in found[1:]:
        known = known.unionByName(part)
    known = sides.select("id").join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    return stored(known, "components")


def _without_ends(pairs: DataFrame) -> DataFrame:
    """Links that can lie on a circle: those left once pages that nothing enters or leaves are taken off, layer by layer.

    Layers are taken off while that removes a good part of the links; the colours deal with the rest.
    """
    size = pairs.count()
    while size:
        kept = pairs.join(pairs.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        kept = stored(kept.join(pairs.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"), "trimmed")
        before, size, pairs = size, kept.count(), kept
        if size > 0.8 * before:
            break
    return pairs


def _colours(pairs: DataFrame) -> DataFrame:
    """``id, colour``: the smallest id from which each page of the links can be reached, itself included."""
    edges = split_edges(pairs)
    ids = pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct()
    colours = stored(ids.withColumn("colour", F.col("id")), "colours")
    changed = colours
    while not changed.isEmpty():
        offered = edges.with_values(changed).groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
        both = stored(colours.join(offered, "id", "left").select("id", F.least("colour", "offer").alias("colour"), (F.col("offer") < F.col("colour")).alias("new")), "colours")
        colours, changed = both.select("id", "colour"), both.where("new").select("id", "colour")
    edges.release()
    return colours


def _traps(every: DataFrame, components: DataFrame) -> DataFrame:
    """``component, is_trap`` for components that have a link from one of their pages."""
    own = lambda name: components.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
    linked = every.join(own("src"), "src").join(own("dst"), "dst")
    return linked.groupBy(F.col("src_component").alias("component")).agg(F.every(F.col("src_component") == F.col("dst_component")).alias("is_trap"))

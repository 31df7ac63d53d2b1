"""Each plan against its reference SQL, run by DuckDB over the same tables."""

import datetime
import os

import duckdb
import pytest

from linkrank.plans import crawl, crawl_sql, graph, graph_sql, ranking, ranking_sql

TABLES = ("title_lines", "link_lines", "link_records", "link_changes", "page_flags")

PAIRS = {
    "load_link_lines": (ranking.load_link_lines, ranking_sql.LOAD_LINK_LINES),
    "load_title_lines": (ranking.load_title_lines, ranking_sql.LOAD_TITLE_LINES),
    "page_count": (ranking.page_count, ranking_sql.PAGE_COUNT),
    "initial_ranks": (ranking.initial_ranks, ranking_sql.INITIAL_RANKS),
    "link_edges": (ranking.link_edges, ranking_sql.LINK_EDGES),
    "link_contributions": (ranking.link_contributions, ranking_sql.LINK_CONTRIBUTIONS),
    "incoming_rank": (ranking.incoming_rank, ranking_sql.INCOMING_RANK),
    "taxation_step": (ranking.taxation_step, ranking_sql.TAXATION_STEP),
    "ideal_ranks": (ranking.ideal_ranks, ranking_sql.IDEAL_RANKS),
    "taxation_ranks": (ranking.taxation_ranks, ranking_sql.TAXATION_RANKS),
    "titled_ranks": (ranking.titled_ranks, ranking_sql.TITLED_RANKS),
    "ideal_top_pages": (ranking.ideal_top_pages, ranking_sql.IDEAL_TOP_PAGES),
    "taxation_top_pages": (ranking.taxation_top_pages, ranking_sql.TAXATION_TOP_PAGES),
    "links_preview": (ranking.links_preview, ranking_sql.LINKS_PREVIEW),
    "in_degree": (graph.in_degree, graph_sql.IN_DEGREE),
    "out_degree": (graph.out_degree, graph_sql.OUT_DEGREE),
    "degree_histogram": (graph.degree_histogram, graph_sql.DEGREE_HISTOGRAM),
    "dead_end_pages": (graph.dead_end_pages, graph_sql.DEAD_END_PAGES),
    "destination_only_pages": (graph.destination_only_pages, graph_sql.DESTINATION_ONLY_PAGES),
    "pages_without_inlinks": (graph.pages_without_inlinks, graph_sql.PAGES_WITHOUT_INLINKS),
    "untitled_pages": (graph.untitled_pages, graph_sql.UNTITLED_PAGES),
    "unlinked_titles": (graph.unlinked_titles, graph_sql.UNLINKED_TITLES),
    "self_links": (graph.self_links, graph_sql.SELF_LINKS),
    "repeated_edges": (graph.repeated_edges, graph_sql.REPEATED_EDGES),
    "repeated_source_lines": (graph.repeated_source_lines, graph_sql.REPEATED_SOURCE_LINES),
    "reciprocal_links": (graph.reciprocal_links, graph_sql.RECIPROCAL_LINKS),
    "graph_summary": (graph.graph_summary, graph_sql.GRAPH_SUMMARY),
    "top_inlinked_pages": (graph.top_inlinked_pages, graph_sql.TOP_INLINKED_PAGES),
    "duplicate_titles": (graph.duplicate_titles, graph_sql.DUPLICATE_TITLES),
    "crawl_records_dedup": (crawl.crawl_records_dedup, crawl_sql.CRAWL_RECORDS_DEDUP),
    "title_keys": (crawl.title_keys, crawl_sql.TITLE_KEYS),
    "resolve_link_targets": (crawl.resolve_link_targets, crawl_sql.RESOLVE_LINK_TARGETS),
    "crawl_current_links": (crawl.crawl_current_links, crawl_sql.CRAWL_CURRENT_LINKS),
    "crawl_record_quarantine": (crawl.crawl_record_quarantine, crawl_sql.CRAWL_RECORD_QUARANTINE),
    "crawl_link_lines": (crawl.crawl_link_lines, crawl_sql.CRAWL_LINK_LINES),
    "crawl_taxation_top10": (crawl.crawl_taxation_top10, crawl_sql.CRAWL_TAXATION_TOP10),
    "late_crawl_records": (crawl.late_crawl_records, crawl_sql.LATE_CRAWL_RECORDS),
    "anchor_terms": (crawl.anchor_terms, crawl_sql.ANCHOR_TERMS),
    "daily_new_links": (crawl.daily_new_links, crawl_sql.DAILY_NEW_LINKS),
    "daily_change_counts": (crawl.daily_change_counts, crawl_sql.DAILY_CHANGE_COUNTS),
    "latest_spam_flags": (crawl.latest_spam_flags, crawl_sql.LATEST_SPAM_FLAGS),
    "link_changes_merge": (crawl.link_changes_merge, crawl_sql.LINK_CHANGES_MERGE),
    "link_list_history": (crawl.link_list_history, crawl_sql.LINK_LIST_HISTORY),
    "rerank_after_changes": (crawl.rerank_after_changes, crawl_sql.RERANK_AFTER_CHANGES),
}


def _norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _norm(rows):
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_tables, t)}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_plan_matches_reference_sql(spark, duck, small_tables, name):
    plan, sql = PAIRS[name]
    got = plan(spark, small_tables)
    want = duck.sql(sql)
    assert got.columns == list(want.columns)
    assert _norm([tuple(r) for r in got.collect()]) == _norm(want.fetchall())

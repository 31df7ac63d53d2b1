"""Chains, loops and dead targets of redirecting pages, with results written out by hand."""

from linkrank.operators import redirects as R

FETCHED = "fetch_id bigint, page_id bigint, status int, redirect_id bigint, fetched_at int"


def _states(spark):
    chain = [(i, i, 301, i + 1, 1) for i in range(100, 111)]  # 100 to 111, which answers 200
    rows = chain + [
        (200, 111, 200, None, 1),
        (201, 1, 302, 2, 1), (202, 2, 307, 1, 1), (203, 3, 301, 1, 1),  # a loop and a way into it
        (204, 4, 308, 4, 1), (205, 5, 303, None, 1), (206, 6, 301, 5, 1),  # itself; outside; by way of 5
        (207, 7, 301, 8, 1), (207, 7, 301, 8, 1), (208, 8, 404, None, 1),  # delivered twice; gone
        (209, 9, 301, 8, 1), (210, 9, 200, 8, 1), (211, 9, None, None, 5),  # the later fetch of a tie answers
        (212, 10, 301, 99, 1), (213, None, 301, 1, 1),  # to a page never fetched; no page
    ]
    return R.page_states(spark.createDataFrame(rows, FETCHED))


def test_ends(spark):
    got = {r.page_id: (r.outcome, r.final_id, r.hops) for r in R.redirect_ends(_states(spark)).collect()}
    wanted = {i: ("page", 111, 111 - i) for i in range(100, 111)}
    wanted |= {i: ("loop", None, None) for i in (1, 2, 3, 4)} | {i: ("outside", None, None) for i in (5, 6)}
    assert got == wanted | {7: ("page", 8, 1), 10: ("page", 99, 1)}


def test_links_to_moved_pages(spark):
    links = spark.createDataFrame(
        [(50, i, d) for i, d in enumerate([8, 7, 3, 6, 10, 100, 9, None])], "src_id bigint, pos int, dst_id bigint"
    )
    got = {(r.pos, r.dst_id, r.final_id, r.reason) for r in R.broken_links(links, _states(spark)).collect()}
    assert got == {(0, 8, 8, "gone"), (1, 7, 8, "gone"), (2, 3, None, "loop")}
    lines = [("f", 1, 50, [7, 7, 3, 100, 50]), ("f", 2, 7, [50]), ("f", 3, 51, [1]), ("f", 4, 52, [])]
    lines = spark.createDataFrame(lines, "file string, line bigint, src bigint, dsts array<bigint>")
    followed = R.follow_redirects(lines, R.redirect_ends(_states(spark)))
    assert {r.src: sorted(r.dsts) for r in followed.collect()} == {50: [8, 8, 50, 111], 51: [], 52: []}

"""URL parts, rules and the learnt verdict."""

import pytest
from pyspark.sql import functions as F

from linkrank.llm.urls import Rule, judge_urls, names_unwanted

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.com/de/", "notexample.com", "/de/", None, None),
        ("ftp://example.com#/de/", "example.com", "", None, None),
        ("x://y?u=http://b.net/", "y", "", None, None),
        ("https://net", "net", "", None, None),
        ("://ÄB.net/\n?", "Äb.net", "/\n", "net/", "block"),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ],
)
def test_parts_and_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "old")], "page_id long, url string, host string")
    (row,) = judge_urls(pages, RULES).collect()
    assert (row.page_id, row.url, row.host, row.path, row.rule) == (1, url, host, path, rule)
    assert row.verdict == (verdict or "allow")


def test_learns_from_the_urls_that_rules_decide(spark):
    """Made-up URLs: the blocked ones are long and full of digits and parameters."""
    clean = [(i, f"https://site{i % 7}.org/page/{'abc' * (i % 3)}") for i in range(150)]
    bad = [(i, f"https://x{i * 7919}.biz/{i * 104729}/{i}?a={i}&b=9{i}&c=1") for i in range(150, 300)]
    rest = [(300 + i, u.replace("org", "info").replace("biz", "info")) for i, (_, u) in enumerate(clean + bad)]
    pages = spark.createDataFrame([*clean, *bad, *rest, (900, None)], "page_id long, url string").repartition(4)
    rows = {r.page_id: r for r in judge_urls(pages, [Rule("allow", "org", "/"), Rule("block", "biz", "/")]).collect()}
    assert len(rows) == 601 and all(rows[i].rule is None for i in range(300, 600))
    assert sum(rows[300 + i].verdict == ("allow" if i < 150 else "block") for i in range(300)) > 285
    assert rows[900].verdict in ("allow", "block")


def test_judges_urls_that_no_rule_fits_by_what_their_pages_say(spark):
    """Made-up pages: the rules part the suffixes, but the unwanted pages of both are on hosts with dashes."""
    rows = []
    for i in range(1224):
        bad, suffix, part = i % 6 == 0, ("com", "org")[i // 6 % 2], ("en", "de", "fr")[i // 12 % 3]
        host = f"{'free-bets' if bad else 'garden'}.example.{suffix}"
        rows.append((i, f"https://{host}/{part}/{i}", f"<script>casino</script><p>{'Best casino' if bad else 'Roses'}</p>", bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, bad boolean").repartition(4)
    labels = pages.select("url", names_unwanted(F.col("html")).alias("unwanted"))
    rules = [Rule("block", "example.com", "/de/"), Rule("allow", "example.org", "/fr/")]
    judged = judge_urls(pages, rules, sample=200, labels=labels).where("rule is null").collect()
    assert len(judged) == 816  # at least 616 of them are held out
    assert sum((r.verdict == "block") == r.bad for r in judged) >= 0.98 * 816


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0

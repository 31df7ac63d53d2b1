"""URL filter: listed hosts and paths first, boosted trees on lexical signs for the rest.

Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import stored

BLOCK, ALLOW = "block", "allow"
#: Most labelled URLs to train on, chosen by a hash of the URL.
SAMPLE = 10_000
TREES, DEPTH = 10, 4
#: Training rows fall into so many parts; a row's suffix statistics come from the other parts.
FOLDS = 5
#: Words of pages about gambling, adult content, doubtful medicine, advertising networks and link farms.
UNWANTED = ("casino", "poker", "jackpot", "bets", "betting", "adult", "porn", "xxx", "escorts", "viagra", "pills", "ads", "adserver", "spam")
SIGNS = ("length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "dashes", "host_dashes", "suffix_seen", "suffix_blocked")


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def names_unwanted(html: Column, words: tuple[str, ...] = UNWANTED) -> Column:
    """Whether a page's visible text has one of the words; null without a page."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return text.rlike(rf"(?i)\b({'|'.join(words)})\b")


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", sample: int = SAMPLE, labels: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides and is named in ``rule``.  Other URLs
    have a null rule and the verdict of trees.  These learn from ``labels``,
    which has ``url_col`` and the boolean ``unwanted``, known from other
    evidence such as the page's text: from a sample of its URLs that no rule
    fits, as rules by host and path say little about those.  Without labels
    they learn from the URLs that rules decide.  A URL that is null or has no
    ``://`` has an empty host and path and is judged by the trees too.  If no
    URL is labelled, or all alike, there is nothing to learn and the rest is
    allowed, or treated the same.
    Input columns of those names are replaced.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = [url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path")]
    found = _ruled(pages.select(row, *parts), rules)
    if labels is None:
        known = found.where("rule is not null").select("url", "host", "path", (F.col("ruled") == BLOCK).cast("double").alias("label")).distinct()
    else:
        known = _labelled(_ruled(labels.select(*parts, "unwanted"), rules).where("rule is null"), sample)
    taught = stored(known.orderBy(F.xxhash64("url"), "url").limit(sample), "labelled")
    kinds = [r.label for r in taught.select("label").distinct().limit(2).collect()]
    if len(kinds) == 2:
        suffixes = _suffix_statistics(taught)
        guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
        found = _trained(taught, suffixes).transform(_with_signs(found, suffixes, F.lit(-1)))
    else:
        guess = F.lit(BLOCK if kinds == [1.0] else ALLOW)
    return found.select(*[F.col("row")[c].alias(c) for c in names], "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))


def _labelled(free: DataFrame, sample: int) -> DataFrame:
    """About twice the sample of distinct URLs, so that few pages are looked into; one unwanted page marks its URL."""
    n = free.agg(F.approx_count_distinct("url")).first()[0]
    few = free.where(F.xxhash64("url") / 2.0**64 + 0.5 <= (2.0 * sample + 20) / max(n, 1)).where("unwanted is not null")
    return few.groupBy("url", "host", "path").agg(F.max(F.col("unwanted").cast("double")).alias("label"))


def _ruled(found: DataFrame, rules: list[Rule]) -> DataFrame:
    rule = verdict = F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = one.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, one.host + one.path).otherwise(rule)
        verdict = F.when(fits, one.verdict).otherwise(verdict)
    return found.withColumns({"rule": rule, "ruled": verdict})


def _suffix() -> Column:
    """The host's last two labels."""
    return F.substring_index("host", ".", -2)


def _fold() -> Column:
    return F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(FOLDS)).cast("int")


def _suffix_statistics(taught: DataFrame) -> DataFrame:
    """How often the training rows have a suffix, and the share blocked there, drawn toward one half.

    Once for each part of the rows, without that part, and for ``fold`` -1 over all.
    """
    counts = taught.groupBy(_suffix().alias("suffix"), _fold().alias("own")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    folds = F.explode(F.array_remove(F.sequence(F.lit(-1), F.lit(FOLDS - 1)), F.col("own"))).alias("fold")
    return counts.select("suffix", "n", "blocked", folds).groupBy("suffix", "fold").agg(
        F.log1p(F.sum("n")).alias("suffix_seen"), ((F.sum("blocked") + 1) / (F.sum("n") + 2)).alias("suffix_blocked")
    )


def _with_signs(urls: DataFrame, suffixes: DataFrame, fold: Column) -> DataFrame:
    size = F.greatest(F.length("url"), F.lit(1))
    letters = F.array_distinct(F.split("url", ""))
    share = lambda c: (F.length("url") - F.length(F.replace(F.col("url"), c, F.lit("")))) / size
    signs = {
        "length": F.log1p(F.length("url")),
        "host_length": F.length("host"),
        "labels": F.size(F.split("host", r"\.")),
        "depth": F.size(F.split("path", "/")),
        "digits": F.length(F.regexp_replace("url", "[^0-9]", "")) / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda s, c: s - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)),
        "parameters": F.regexp_count("url", F.lit("[?&][^=&#]*=")),
        "dashes": F.regexp_count("url", F.lit("[-_]")),
        "host_dashes": F.regexp_count("host", F.lit("-")),
    }
    # At most as many suffixes as training rows, for each fold.
    joined = urls.withColumns(signs).withColumns({"suffix": _suffix(), "fold": fold}).join(F.broadcast(suffixes), ["suffix", "fold"], "left")
    return joined.fillna({"suffix_seen": 0.0, "suffix_blocked": 0.5})


def _trained(taught: DataFrame, suffixes: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(SIGNS), outputCol="signs")
    trees = GBTClassifier(featuresCol="signs", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1)
    rows = assembler.transform(_with_signs(taught, suffixes, _fold())).select("signs", "label").coalesce(1).cache()  # bounded by the sample
    try:
        return PipelineModel([assembler, trees.fit(rows)])
    finally:
        rows.unpersist()

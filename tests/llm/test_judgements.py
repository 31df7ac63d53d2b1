"""Language and quality on held-out rows of the test tables, and odd rows."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.llm import language, quality, queries

ODD = [(1, None, "en"), (2, "", "en"), (3, " \n", None), (4, "12 345 !!", "fr"), (5, "x", None), (5, "x", None), (7, "über uns " * 20000, "de"), (None, "y", None)]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_held_out_languages_are_found(spark, tables):
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(truth, "doc_id").where("held_out").toPandas()
    assert len(found) > 150 and (found.lang == found.lang_pred).mean() > 0.95
    assert found.score.between(0, 1).all()


def test_odd_texts_have_a_defined_language(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumn("score", F.lit("old"))
    network = language.learn_languages(docs)
    assert network.languages == ["de"]
    rows = language.with_language(docs, network).collect()
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["de"] * 4
    assert language.learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language.with_language(docs, None).collect()} == {"und"}
    assert language.with_language(docs.limit(0), network).count() == 0


def test_quality_separates_held_out_labels(spark, tables):
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    classifier = quality.learn_quality(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(docs, classifier, F.col("source"), F.col("lang")).withColumnRenamed("id", "doc_id")
    judged = judged.join(labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "label"), "doc_id").toPandas()
    assert ((judged.quality >= 0.5) == (judged.label == 1)).mean() > 0.97


def test_odd_texts_have_a_defined_quality(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumn("quality", F.lit("old"))
    labels = spark.createDataFrame([(5, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    blank = sorted(str(key) for key, text, _ in ODD if not (text or "").strip())
    for classifier in (quality.learn_quality(docs.drop("quality"), labels), None):
        rows = quality.judge_quality(docs, classifier, F.lit(None).cast("string"), F.col("lang")).collect()
        assert len(rows) == len(ODD)
        assert sorted(str(r.id) for r in rows if r.quality == 0) == blank
    assert quality.judge_quality(docs.limit(0), None, F.lit("h"), F.lit("p")).count() == 0


def plain_quality(rows, base):
    """Quality by id from (id, host, path, evidence) rows, each prior from the other rows of its site."""
    own = {key: 1 / (1 + math.exp(-evidence - base)) for key, _, _, evidence in rows}
    keep = lambda share: min(max(share, 0.001), 0.999)
    mean = sum(own.values()) / len(own)

    def strength(sites, toward):
        apart = sum(len(s) * (sum(s) / len(s) - toward(k)) ** 2 for k, s in sites.items())
        chance = {k: toward(k) * (1 - toward(k)) for k in sites}
        beyond = max(apart - sum(chance.values()), 0) / sum(len(s) * chance[k] for k, s in sites.items())
        return min(max(1 / max(beyond, 1e-4) - 1, 1), 10_000)

    hosts, paths = defaultdict(list), defaultdict(list)
    for key, host, path, _ in rows:
        hosts[host].append(own[key])
        paths[host, path].append(own[key])
    of_hosts = strength(hosts, lambda _: mean)
    whole = {host: keep((sum(s) + of_hosts * mean) / (len(s) + of_hosts)) for host, s in hosts.items()}
    of_paths = strength(paths, lambda site: whole[site[0]])
    found = {}
    for key, host, path, evidence in rows:
        above = keep((sum(hosts[host]) - own[key] + of_hosts * mean) / (len(hosts[host]) - 1 + of_hosts))
        prior = keep((sum(paths[host, path]) - own[key] + of_paths * above) / (len(paths[host, path]) - 1 + of_paths))
        found[key] = 1 / (1 + math.exp(-math.log(prior / (1 - prior)) - evidence))
    return found


def test_quality_equals_a_plain_model(spark):
    """Made-up documents on sites of one to many, some good and some bad."""
    texts = ["a fair line of words", "bad", "!!! ??? 7 7 7", "another quite fair and longer line of words"]
    docs = [(i, texts[(i * i) % 7 % 4], f"h{i % 40 // 13}" if i % 9 else f"lone{i}", "p" * (i % 3)) for i in range(150)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, host string, path string").repartition(3)
    labels = docs.select("doc_id", F.col("text").like("%fair%").cast("int").alias("quality")).where("doc_id % 4 < 3")
    classifier = quality.learn_quality(docs, labels)
    found = quality.judge_quality(docs, classifier, F.col("host"), F.col("path"))
    places = docs.select(F.col("doc_id").alias("id"), "host", "path")
    rows = [tuple(r) for r in found.join(places, "id").select("id", "host", "path", "evidence").collect()]
    assert {r.id: r.quality for r in found.collect()} == pytest.approx(plain_quality(rows, classifier.base))


def test_sparse_sites_lean_on_the_whole(spark):
    """A made-up corpus: one large bad host, one large good host, and single documents elsewhere."""
    text = {True: "a fair line of words", False: "bad"}
    docs = [(i, text[i % 10 > 0], "good") for i in range(200)] + [(i, text[i % 10 == 0], "poor") for i in range(200, 400)] + [(400, text[True], "new")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, host string")
    labels = docs.select("doc_id", (F.col("text") != "bad").cast("int").alias("quality"))
    judged = quality.judge_quality(docs, quality.learn_quality(docs, labels), F.col("host"), F.lit("/"))
    prior = {r.id: r.path_prior for r in judged.collect()}
    assert all(prior[i] < 0.25 < prior[400] < 0.8 < prior[i - 200] for i in range(200, 400))

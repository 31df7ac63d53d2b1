"""The corpus pipeline from documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_hand_on_documents_and_pack_what_is_left(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    labels = spark.read.parquet(os.path.join(small_tables, "labels.parquet"))
    assert docs.join(labels.where("quality = 0"), "doc_id").count() == 0
    places = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert places.select("doc_id").distinct().count() == counts[-1]
    assert places.selectExpr("max(offset + length)").first()[0] <= 2048


def test_an_empty_table_passes_through(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        last, docs = docs, stage(spark, docs, small_tables)
    assert docs.count() == 0 and last.columns == spark.read.parquet(os.path.join(small_tables, "documents.parquet")).columns

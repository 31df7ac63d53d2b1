"""Ready-made runs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import language, metric_tree, packing, passages, pieces, quality, token_store, urls
from linkrank.llm.centroids import centroid_clusters
from linkrank.llm.licenses import PHRASE, with_licenses
from linkrank.llm.near_copies import near_copy_groups
from linkrank.llm.resampling import resample
from linkrank.llm.vector_copies import vector_copy_groups
from linkrank.session import new_run_dir, stored
from linkrank.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many lie in passages that earlier documents hold, and a digest of the rest."""
    cut = passages.cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent, directly or through others."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"), words=3, percent=85)
    return groups.withColumnRenamed("id", "doc_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie when all are packed into sequences of 2048."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.withColumnRenamed("id", "doc_id")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and checksums of all documents' token ids, read back from a store written for them."""
    path = new_run_dir(spark, "tokens")
    token_store.write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, path).withColumnRenamed("id", "doc_id")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, directly or through others."""
    return vector_copy_groups(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.learn_languages(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, from its text and from its source's documents in its language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    classifier = quality.learn_quality(docs, read_table(spark, tables_dir, "labels"))
    judged = quality.judge_quality(docs, classifier, host=F.col("source"), path=F.col("lang"))
    return judged.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("quality") >= 0.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows of highest integer inner product for every fiftieth vector."""
    found = metric_tree.highest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


#: Hosts and paths that are decided by hand.
URL_RULES = [
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or else by its looks, learnt from the text of some pages."""
    pages = read_table(spark, tables_dir, "pages")
    labels = pages.select("url", urls.names_unwanted(F.col("html")).alias("unwanted"))
    return urls.judge_urls(pages.select("page_id", "url"), URL_RULES, labels=labels).drop("url")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text spelled out from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = tokenizer("piece_bpe_32k.model")
    # Stored in between, so that no task needs two Python workers at once.
    return pieces.decode(stored(pieces.encode(docs, model).drop("text"), "pieces"), model)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document toward the benchmark's wording, and the place of the five percent drawn by it."""
    drawn = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")


#: Wordings that stand for a licence whatever surrounds them.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where the fixed wordings stand."""
    found = with_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    starts = F.transform(F.filter("licenses", lambda x: x["priority"] == PHRASE), lambda x: x["first_word"])
    base = F.filter("licenses", lambda x: x["priority"] == PHRASE)
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def _labels(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda x: x["label"]))), ",")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of all vectors of length 64 after three rounds, with their inertia."""
    clusters = centroid_clusters(read_table(spark, tables_dir, "embeddings"))
    return clusters.drop("vector", "centroid").withColumnRenamed("id", "vec_id")

"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table with the
columns of ``docs``, which is written and read back as the next one's input;
the last stage returns where every document's tokens lie in the sequences.

Documents without a text, or with a blank one, go in the first stage.  An
empty table gives empty results.  Rows that repeat an id share its fate, and
of equal rows the passage stage keeps the words once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import language, packing, passages, quality
from linkrank.llm.near_copies import near_copy_groups
from linkrank.llm.queries import tokenizer
from linkrank.session import stored
from linkrank.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than bad by their text and their source."""
    classifier = quality.learn_quality(docs, read_table(spark, tables_dir, "labels"))
    judged = quality.judge_quality(docs, classifier, host=F.col("source"), path=F.col("lang"))
    return _only(docs, judged.where("quality >= 0.5").select("id"))


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages; those in none, or torn between them, go."""
    judged = language.with_language(docs, language.learn_languages(docs))
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.4)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    groups = near_copy_groups(docs, words=5, percent=80)
    return _only(docs, groups.where("kept").select("id"))


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents with one of the ids.  These are stored first, so that Spark knows their size and moves no text if they are few."""
    kept = stored(ids, "kept")
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.id), "left_semi")


def own_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left with nothing go."""
    cut = passages.cut_repeated_passages(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near copies", one_of_each),
    ("repeated passages", own_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""Input tables stored as Parquet, one folder per table set.

A table set is a folder holding ``<name>.parquet`` for each input:
``link_lines`` and ``title_lines`` (the text files as rows of
``file, line, value``), ``link_records`` (crawler observations),
``link_changes`` (edits to link lists), ``page_flags`` (spam judgements)
and ``page_fetches`` (answers to the crawler).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("title_lines", "link_lines", "link_records", "link_changes", "page_flags", "page_fetches")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def link_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_lines")


def title_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "title_lines")


def link_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_records")


def link_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_changes")


def page_flags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_flags")


def page_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_fetches")

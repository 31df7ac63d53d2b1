"""Pages that the crawler found links to but never tried to fetch, while links and fetches stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.streaming.jobs import run_until_idle
from linkrank.streaming.tables import StoredTable, Versions

#: A link seen from ``src_id``, or a fetch of the page, which has no ``src_id``.
SIGHTINGS = "id bigint, src_id bigint, first_seen timestamp"


def open_sightings(rows: DataFrame) -> DataFrame:
    """One row per link and per fetched page; links to fetched pages go, as no later row brings them back."""
    fetched = rows.where("src_id is null").select("id").distinct()
    links = rows.where("src_id is not null").groupBy("id", "src_id").agg(F.min("first_seen").alias("first_seen"))
    return links.join(fetched, "id", "left_anti").unionByName(fetched, allowMissingColumns=True)


def frontier_table(spark: SparkSession, table_dir: str) -> StoredTable:
    return StoredTable(Versions(spark, table_dir), SIGHTINGS, open_sightings)


def frontier_stream(records: DataFrame, fetches: DataFrame, table_dir: str, progress_dir: str) -> None:
    """Bring the stored list up to date with each batch of link records and fetches, in whatever order they come."""
    table = frontier_table(records.sparkSession, table_dir)
    links = records.where("dst_id is not null").select(F.col("dst_id").alias("id"), "src_id", F.col("seen_at").alias("first_seen"))
    asked = fetches.select(F.col("page_id").alias("id"), F.lit(None).cast("bigint").alias("src_id"), F.lit(None).cast("timestamp").alias("first_seen"))
    run_until_idle(
        links.unionByName(asked).writeStream.option("checkpointLocation", progress_dir).foreachBatch(lambda batch, _: table.add(batch))
    )


def read_unfetched(spark: SparkSession, table_dir: str) -> DataFrame:
    """``id, first_seen, linkers`` for every page that was linked to but never asked for."""
    links = frontier_table(spark, table_dir).read().where("src_id is not null")
    return links.groupBy("id").agg(F.min("first_seen").alias("first_seen"), F.count("*").alias("linkers"))

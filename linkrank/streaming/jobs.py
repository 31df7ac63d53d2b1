"""Streaming maintenance of crawl and link-change tables.

Each job reads a streaming DataFrame and returns when the source is drained.  A
restart with the same folders resumes after the last finished micro-batch:

* de-duplication appends to a Parquet file sink, whose commit log makes the
  output exactly-once;
* "latest wins" tables (current link per page position, current link list per
  page) fold each batch into a stored table by ``max`` over a struct ordered by
  (event time, id), so neither a repeated batch nor a late, older observation
  can override a newer one;
* hourly counts keep a number per hour and page without a watermark, so rows
  are counted however late they arrive.

An empty stream leaves an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.files import path_exists
from linkrank.streaming.tables import StoredTable, Versions, latest

LINK_LIST = "src bigint, m struct<changed_at: timestamp, change_id: bigint, op: string, dsts: array<bigint>>"


def run_until_idle(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _apply(stream: DataFrame, table: StoredTable, rows, progress_dir: str) -> None:
    """Fold ``rows`` of each batch into the table."""
    run_until_idle(
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", progress_dir)
        .foreachBatch(lambda batch, _: table.add(rows(batch)))
    )


# ------------------------------------------------------------- de-duplication


def dedup_stream(records: DataFrame, table_dir: str, progress_dir: str) -> None:
    """Append each ``rec_id`` once to ``table_dir``, across restarts."""
    run_until_idle(
        records.dropDuplicates(["rec_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", progress_dir)
        .option("path", table_dir)
        .outputMode("append")
    )


def read_clean(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


# ------------------------------------------------------------- current links


def current_links_table(spark: SparkSession, table_dir: str) -> StoredTable:
    schema = "src_id bigint, pos int, m struct<seen_at: timestamp, rec_id: bigint, dst_id: bigint>"
    return StoredTable(Versions(spark, table_dir), schema, latest(["src_id", "pos"]))


def current_links_stream(records: DataFrame, table_dir: str, progress_dir: str) -> None:
    """Keep the latest observation per page and position, ties to the larger ``rec_id``."""
    rows = lambda batch: batch.select("src_id", "pos", F.struct("seen_at", "rec_id", "dst_id").alias("m"))
    _apply(records, current_links_table(records.sparkSession, table_dir), rows, progress_dir)


def read_current_links(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_links_table(spark, table_dir).read().select("src_id", "pos", "m.rec_id", "m.dst_id", "m.seen_at")


def in_degree_of_current(current: DataFrame) -> DataFrame:
    """Distinct linking pages and current rows per destination."""
    return (
        current.where(F.col("dst_id").isNotNull())
        .groupBy(F.col("dst_id").alias("id"))
        .agg(F.countDistinct("src_id").alias("in_pages"), F.count(F.lit(1)).alias("in_links"))
    )


# ------------------------------------------------------------- hourly counts


def hourly_counts_table(spark: SparkSession, table_dir: str) -> StoredTable:
    return StoredTable(Versions(spark, table_dir), "hour_start timestamp, src_id bigint, m bigint", latest(["hour_start", "src_id"]))


def hourly_counts_stream(records: DataFrame, table_dir: str, progress_dir: str) -> None:
    """Distinct records per UTC hour of ``seen_at`` and source page.

    Copies are dropped by ``rec_id`` first; no watermark is set, so every
    late row is still counted.  Counts only grow, so the largest one stored
    for an hour and page is its latest.
    """
    hours = records.dropDuplicates(["rec_id"]).select(F.window("seen_at", "1 hour").start.alias("hour_start"), "src_id")
    counts = hours.groupBy("hour_start", "src_id").agg(F.count(F.lit(1)).alias("m"))
    _apply(counts, hourly_counts_table(records.sparkSession, table_dir), lambda batch: batch, progress_dir)


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = hourly_counts_table(spark, table_dir).read()
    return counts.groupBy("hour_start").agg(F.sum("m").alias("records"), F.count(F.lit(1)).alias("pages"))


# ------------------------------------------------------------- link lists


def link_lists(rows: DataFrame) -> DataFrame:
    """Rows of ``LINK_LIST`` that hold: a page's latest change, or all its lines while it has none.

    A line has no time and no change id.  A dropped list stays as a row, so
    that an older change that arrives late cannot bring it back.
    """
    changed = rows.where("m.change_id is not null").groupBy("src").agg(F.max("m").alias("m"))
    return rows.where("m.change_id is null").join(changed.select("src"), "src", "left_anti").unionByName(changed)


def link_lists_table(spark: SparkSession, table_dir: str) -> StoredTable:
    return StoredTable(Versions(spark, table_dir), LINK_LIST, link_lists)


def line_rows(links: DataFrame) -> DataFrame:
    """Parsed lines as rows of ``LINK_LIST``."""
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("changed_at", "timestamp"), ("change_id", "bigint"))]
    return links.select("src", F.struct(*none, F.lit("put").alias("op"), "dsts").alias("m"))


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes as rows of ``LINK_LIST``; a put without a list leaves an empty one."""
    dsts = F.when(F.col("op") == "put", F.coalesce("dsts", F.array().cast("array<bigint>"))).alias("dsts")
    return changes.select(F.col("src_id").alias("src"), F.struct("changed_at", "change_id", "op", dsts).alias("m"))


def lines_of(rows: DataFrame) -> DataFrame:
    """The link lines ``src, dsts`` of folded rows."""
    return rows.where("m.op = 'put'").select("src", "m.dsts")


def store_base_links(links: DataFrame, table_dir: str) -> None:
    """Load parsed link lines into the stored table, unless it has a version already."""
    table = link_lists_table(links.sparkSession, table_dir)
    if table.versions.newest() is None:
        table.versions.publish({"base": [table.versions.write(line_rows(links), "base")], "changes": []})


def link_changes_stream(changes: DataFrame, table_dir: str, progress_dir: str) -> None:
    """Bring the stored link lists up to date with each batch of changes."""
    _apply(changes, link_lists_table(changes.sparkSession, table_dir), change_rows, progress_dir)


def read_merged_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored link lines with all changes applied: ``src, dsts``."""
    return lines_of(link_lists_table(spark, table_dir).read())

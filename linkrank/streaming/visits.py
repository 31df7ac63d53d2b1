"""What the crawler saw on each page, grouped into visits while records stream in.

A record seen less than ``GAP`` after the one before it on the same page
belongs to the same visit.  Records count if they arrive within ``LATEST`` of
being seen.  They must stream in by their time of arrival, so once that has
moved on far enough, no record can reach an old visit any more.  Then the visit
is written out and its records are forgotten.  A record that breaks this order
so far that its time is settled already is too late as well.

Records of a page within one hour always share a visit, so visits are told
apart over hours, of which even the busiest page has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import stored
from linkrank.streaming.jobs import run_until_idle
from linkrank.streaming.tables import Versions

HOUR = 3600 * 1_000_000  # microseconds
GAP = 6 * HOUR
LATEST = 7 * 24 * HOUR
RECORDS = "rec_id bigint, src_id bigint, pos int, seen bigint"
VISITS = "src_id bigint, first bigint, last bigint, records bigint, positions bigint"


def with_visits(records: DataFrame) -> DataFrame:
    """``records`` with ``first`` and ``last``, when their visit began and ended."""
    records = records.withColumn("hour", F.expr(f"seen div {HOUR}"))
    hours = records.groupBy("src_id", "hour").agg(F.min("seen").alias("start"), F.max("seen").alias("end"))
    in_order = Window.partitionBy("src_id").orderBy("hour")
    gap = F.col("start") - F.lag("end").over(in_order)
    hours = hours.withColumn("begins", F.when(F.coalesce(gap, F.lit(GAP)) >= GAP, F.col("start")))
    hours = hours.withColumn("first", F.last("begins", ignorenulls=True).over(in_order))
    hours = hours.withColumn("last", F.max("end").over(Window.partitionBy("src_id", "first")))
    return records.join(hours.select("src_id", "hour", "first", "last"), ["src_id", "hour"]).drop("hour")


def summed_up(records: DataFrame) -> DataFrame:
    """One row of ``VISITS`` per visit."""
    places = records.groupBy("src_id", "first", "last", "pos").agg(F.count("*").alias("n"))
    return places.groupBy("src_id", "first", "last").agg(F.sum("n").alias("records"), F.count("pos").alias("positions"))


def visits_stream(records: DataFrame, table_dir: str, progress_dir: str) -> None:
    """Bring the stored visits up to date with each batch of link records."""
    versions = Versions(records.sparkSession, table_dir)
    rows = records.select("rec_id", "src_id", "pos", F.unix_micros("seen_at").alias("seen"), F.unix_micros("loaded_at").alias("loaded"))
    run_until_idle(rows.writeStream.option("checkpointLocation", progress_dir).foreachBatch(lambda batch, number: _add(batch, number, versions)))


def _add(batch: DataFrame, number: int, versions: Versions) -> None:
    version = versions.newest() or {"batch": -1, "arrived": None, "open": [], "ended": []}
    if number <= version["batch"]:  # published before a restart
        return
    arrived = [moment for moment in (version["arrived"], batch.agg(F.max("loaded")).first()[0]) if moment is not None]
    if not arrived:
        return
    in_time = batch.where(F.col("loaded") - F.col("seen") <= LATEST)
    if version["arrived"] is not None:
        in_time = in_time.where(F.col("seen") >= version["arrived"] - LATEST)
    known = _read(batch.sparkSession, version["open"], RECORDS).unionByName(in_time.drop("loaded")).dropDuplicates(["rec_id"])
    visits = stored(with_visits(stored(known, "known")), "visits")
    ended = F.col("last") + GAP <= max(arrived) - LATEST
    still_open = versions.write(visits.where(~ended).select("rec_id", "src_id", "pos", "seen"), "open")
    done = versions.write(summed_up(visits.where(ended)), "ended")
    versions.publish({"batch": number, "arrived": max(arrived), "open": [still_open], "ended": [*version["ended"], done]})


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """``src_id, visit_start, visit_end, records, positions`` for ended visits and for those still open."""
    version = Versions(spark, table_dir).newest() or {"open": [], "ended": []}
    running = summed_up(with_visits(_read(spark, version["open"], RECORDS)))
    return _read(spark, version["ended"], VISITS).unionByName(running).select(
        "src_id", F.timestamp_micros("first").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"), "records", "positions"
    )

"""Line-oriented text files as ``(file, line, value)`` rows.

Spark packs file splits into partitions by size, so neither the partition
order nor ``monotonically_increasing_id`` alone gives a line its number.
Within one split, however, the ids are consecutive and follow the file.  We
therefore pin the ids once with a checkpoint, count each split, turn the
counts into per-file offsets over the small table of splits, and join the
offsets back: ``line = offset + (id - first id of the split) + 1``.  Lines are
never gathered into one task, whatever the size of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path``; LF, CRLF and CR all end a line.

    Returns ``file STRING, line BIGINT, value STRING`` with 1-based line
    numbers within each file, the shape of the ``link_lines`` and
    ``title_lines`` tables.
    """
    ensure_checkpoint_dir(spark)
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        "value",
    )
    # The ids depend on how the splits were packed; freeze them once.
    pinned = raw.checkpoint(eager=True)
    splits = pinned.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.min("rid").alias("first_rid")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file",
        "block",
        "first_rid",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
    )
    return pinned.join(offsets, ["file", "block"]).select(
        "file",
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("line"),
        "value",
    )


def write_text_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row into a new folder; an existing folder is an error.

    Rows keep their order when the frame is already sorted: a single
    partition is written, which suits bounded outputs such as a top-k list.
    """
    lines.select(column).coalesce(1).write.mode("errorifexists").text(path)

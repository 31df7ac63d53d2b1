"""Title lines to page ids.

A title's id is its 1-based position over all title files ordered by file
path (byte order), then line.  Line numbers of a file run from 1 without
gaps, so the id is the number of lines in earlier files plus the line
number.  Only the small per-file table is ordered; the lines themselves are
never sorted or gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOM = "﻿"


def number_titles(title_lines: DataFrame) -> DataFrame:
    """``(file, line, value)`` to ``(id BIGINT, title STRING)``.

    A U+FEFF at the start of line 1 of a file is dropped; nothing else is
    changed, so blank and repeated titles keep their own ids.  A file whose
    line numbers have gaps fails the job rather than misnumbering pages.
    """
    per_file = title_lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("line").alias("last_line")
    )
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "file",
        F.when(
            F.col("rows") == F.col("last_line"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)),
        ).otherwise(
            F.raise_error(F.concat(F.lit("title file has gaps in its line numbers: "), "file"))
        ).cast("bigint").alias("offset"),
    )
    value = F.col("value")
    title = F.when(
        (F.col("line") == 1) & value.startswith(BOM), F.substring(value, 2, 1 << 30)
    ).otherwise(value)
    return title_lines.join(offsets, "file").select(
        (F.col("offset") + F.col("line")).cast("bigint").alias("id"),
        title.alias("title"),
    )

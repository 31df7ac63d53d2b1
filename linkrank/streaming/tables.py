"""Stored tables that streams keep up to date, one version after another.

A version is a small file that names the folders it consists of: a base, and
the changes of the batches since.  It appears by a single rename, so a reader
sees a batch whole or not at all, and a stopped batch leaves no trace in the
table.  After some batches the changes are folded into a new base.  Folders
that the newest version does not name are no longer read.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.files import file_system, read_small_text, rename_path, write_small_text
from linkrank.sources.tables import table_path

#: Batches whose changes are kept apart before they are folded into the base.
MOST_CHANGES = 8


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """An input table's files as a stream, older files first."""
    path = table_path(base, name)
    # Spark streams a table that is a single file only by a pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


class Versions:
    """The versions of a stored table; each is a dictionary of what it consists of."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def newest(self) -> dict | None:
        fs, pattern = file_system(self.spark, os.path.join(self.folder, "version-*"))
        found = sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])
        return json.loads(read_small_text(self.spark, found[-1])) if found else None

    def publish(self, content: dict) -> None:
        number = ((self.newest() or {}).get("number", 0)) + 1
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        unseen = os.path.join(self.folder, f"new-{name}")
        write_small_text(self.spark, unseen, json.dumps(content | {"number": number}))
        if not rename_path(self.spark, unseen, os.path.join(self.folder, f"version-{name}")):
            raise RuntimeError(f"could not publish version {number} of {self.folder}")

    def write(self, rows: DataFrame, purpose: str) -> str:
        """A new folder with the rows, which no version names yet."""
        folder = os.path.join(self.folder, f"{purpose}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(folder)
        return folder


def latest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps for each key the row with the largest ``m``, a struct that begins with what decides."""
    return lambda rows: rows.groupBy(*keys).agg(F.max("m").alias("m"))


@dataclass
class StoredTable:
    """Rows of ``schema`` in which ``fold`` settles what holds.

    Folding again, or rows twice, must change nothing.  Then a batch that is
    applied anew after a restart does no harm.
    """

    versions: Versions
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def rows(self, version: dict | None) -> DataFrame:
        spark, folders = self.versions.spark, [*(version or {}).get("base", []), *(version or {}).get("changes", [])]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The table as of the newest version; empty before the first."""
        return self.fold(self.rows(self.versions.newest()))

    def with_rows(self, version: dict | None, rows: DataFrame) -> dict:
        """The version with more rows, written but not yet published."""
        version = version or {"base": [], "changes": []}
        changes = [*version["changes"], self.versions.write(rows, "changes")]
        if len(changes) <= MOST_CHANGES:
            return version | {"changes": changes}
        whole = self.fold(self.rows(version | {"changes": changes}))
        return version | {"base": [self.versions.write(whole, "base")], "changes": []}

    def add(self, rows: DataFrame) -> None:
        self.versions.publish(self.with_rows(self.versions.newest(), self.fold(rows)))

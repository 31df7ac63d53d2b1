"""Session helpers: the shared folder used for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as named by ``spark.checkpoint.dir``.

    The session's setting wins.  Only a local-mode session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context reports a per-application subfolder of what was set.
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running ranking jobs"
        )
    folder = tempfile.mkdtemp(prefix="linkrank-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once as a table in the shared folder and read back.

    Cuts the lineage like a reliable checkpoint, but as compressed columns
    that any executor can read again after another one is lost.
    """
    folder = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def shuffled_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Jobs run inside shuffle into so many partitions, and are planned as a whole.

    Rows grouped by a key then lie where cached rows dealt by that key into as
    many partitions lie, and a join of the two moves neither.  Steps over a
    known graph gain nothing from being planned anew after each shuffle, which
    would take longer than a step over a small graph.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)

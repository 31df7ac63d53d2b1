import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="linkrank-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def lines_frame(spark, text_lines, file="links/l0.txt"):
    """``file, line, value`` rows for the given lines of one file."""
    rows = [(file, i + 1, v) for i, v in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file string, line bigint, value string")


def write_table_set(spark, folder, link_text, titles):
    """A table set folder with link_lines and title_lines built from Python lists."""
    lines_frame(spark, link_text).write.parquet(os.path.join(folder, "link_lines.parquet"))
    lines_frame(spark, titles, "titles/t0.txt").write.parquet(os.path.join(folder, "title_lines.parquet"))
    return folder

"""Small files and renames on whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = file_system(spark, src)
    _, jdst = file_system(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = file_system(spark, path)
    stream = fs.create(jpath, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a ``_SUCCESS`` marker, sorted."""
    fs, jpattern = file_system(spark, pattern)
    found = fs.globStatus(jpattern) or []
    paths = sorted(st.getPath().toString() for st in found)
    return [p for p in paths if path_exists(spark, p + "/_SUCCESS")]

"""Vector columns: which rows can be compared, and matrices from their packed values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) without null ids, null and empty vectors, and without null, NaN or infinite components."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where("id is not null and size(vector) > 0").where(F.forall("vector", finite))


def lengths(vectors: DataFrame) -> list[int]:
    """The lengths of the vectors; only those of one length can be compared."""
    return [row.length for row in vectors.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()]


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

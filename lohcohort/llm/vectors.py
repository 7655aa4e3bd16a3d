"""Checks and packing shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and none is null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def common_width(vectors: DataFrame) -> tuple[int, int]:
    """How many components most rows have, the larger number on a tie, and how many rows that are."""
    sizes = vectors.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    found = sizes.orderBy(F.desc("n"), F.desc("width")).first()
    return (found["width"], found["n"]) if found else (0, 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix, one row each."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)

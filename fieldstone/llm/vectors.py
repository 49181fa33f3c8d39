"""Columns of embedding vectors, cleaned in Spark and read as matrices in Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def doubles(vector_col: str) -> Column:
    """The vector as doubles; null if it is null or empty, or holds a null, NaN or infinite component."""
    raw = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(raw) > 0) & finite, raw)


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A list column whose lists have equal lengths, one matrix row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1) if rows else values.reshape(0, 0)

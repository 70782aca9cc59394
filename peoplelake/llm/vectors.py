"""Embedding columns as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null, holds no null, NaN or infinite component, and is not all zero."""
    large = F.transform(vector, lambda x: F.abs(x.cast("double")))
    finite = F.forall(large, lambda x: x.isNotNull() & ~F.isnan(x) & (x < float("inf")))
    return F.coalesce(finite & F.exists(large, lambda x: x > 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, in double precision and of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))

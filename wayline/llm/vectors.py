"""Shared steps for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is present and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x.cast("double")) < F.lit(float("inf")))), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """The vectors of a column as rows of doubles; missing trailing components are 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = np.asarray(column.flatten(), dtype=np.float64)
    return out

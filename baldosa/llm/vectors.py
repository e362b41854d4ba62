"""Vector columns: which rows hold a usable vector, their common length, and their numbers as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null vector."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The length that all vectors share (0 for no rows). Different lengths are an error."""
    low, high = vectors.select(F.size(vector).alias("n")).agg(F.min("n"), F.max("n")).first()
    if low != high:
        raise ValueError(f"{vector} holds vectors of {low} to {high} components; one length is needed")
    return low or 0


def as_matrix(column: pa.Array | pa.ChunkedArray, dtype=float) -> np.ndarray:
    """One row for each list of an Arrow column of equally long lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)

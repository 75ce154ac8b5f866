"""Vector helpers for numeric arrays: mean aggregation in Spark and Arrow/NumPy conversion in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_vector(vector_col: str, size: int, weight: Column | float = 1.0) -> Column:
    """Aggregate arrays of length ``size`` into their weighted mean. Intended for small groups."""
    weighted_vectors = F.collect_list(
        F.transform(vector_col, lambda value: value * weight)
    )
    weighted_sum = F.aggregate(
        weighted_vectors,
        F.array_repeat(F.lit(0.0), size),
        lambda acc, vector: F.zip_with(acc, vector, lambda x, y: x + y),
    )
    return F.transform(weighted_sum, lambda value: value / F.sum(F.lit(weight)))


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a NumPy matrix, one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array, one list per row."""
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )

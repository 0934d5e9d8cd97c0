"""Helpers to validate embedding columns and convert them to matrices of unit vectors inside tasks."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    size,
    when,
)


def as_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each row's vec_id and double-precision `vector`, which is null if the embedding is invalid.

    An embedding is invalid if it is null, empty or all zeros, or contains a null, NaN or infinite value.
    """
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact("embedding")) == size("embedding"))
    )
    return embeddings.select(
        col("vec_id").cast("long"), when(is_valid, vector).alias("vector")
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with L2-normalised rows."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    # Prescaling by a power of two is lossless and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))

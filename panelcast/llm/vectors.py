"""Helpers for embedding columns: validation, quantization and conversion to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column | str) -> Column:
    """Return false if the vector is null or has a null, NaN or infinite component, and true otherwise."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(is_finite, F.lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null for vectors that fail `all_finite`."""
    return F.when(
        all_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def max_vector_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in columns
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix

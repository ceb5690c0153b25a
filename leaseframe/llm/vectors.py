"""Helpers for vector columns: quantization, validation and conversion to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of at least this magnitude have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def quantize(embedding: str | Column, scale: int = 1024, offset: int = 0) -> Column:
    """Map each element x to floor(scale * x) + offset, as a double to avoid overflow. Nulls and NaNs are preserved."""

    def quantize_element(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return (
            F.when(
                F.abs(scaled) < _DOUBLE_INTEGER_THRESHOLD, F.floor(scaled)
            ).otherwise(scaled)
            + offset
        )

    return F.transform(embedding, quantize_element)


def is_finite(vector: str | Column) -> Column:
    """Return true if every element of the vector is finite, and false or null otherwise."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def vector_sizes(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each vector."""
    return pc.list_value_length(vectors).to_numpy()


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, fill_value: float = 0
) -> np.ndarray:
    """Stack the vectors as matrix rows, truncating or padding each to `width`."""
    lengths = np.minimum(vector_sizes(vectors), width)
    values = pc.list_flatten(vectors).to_numpy()
    if lengths.sum() < len(values):
        values = (
            pc.list_flatten(pc.list_slice(vectors, 0, width)).to_numpy()
            if width
            else values[:0]
        )
    matrix = np.full((len(vectors), width), fill_value, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix

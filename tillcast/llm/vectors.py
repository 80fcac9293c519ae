"""Shared helpers for working with embeddings as integer vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``; null if the vector is null or has a null or non-finite component."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def is_whole(vector: Column | str) -> Column:
    """Check that the vector and all of its components are non-null."""
    return F.forall(vector, lambda x: x.isNotNull())


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors into a matrix with at least ``min_width`` columns, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad rows to ``width``, which preserves their inner products with vectors of that width."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def require_int64_range(upper_bound: float, description: str) -> None:
    """Raise ``OverflowError`` if values as large as ``upper_bound`` might not fit in a 64-bit integer."""
    if upper_bound * (1 + 1e-9) >= 2.0**63:
        raise OverflowError(
            f"The {description} may not fit in 64 bits; quantise with a smaller scale."
        )

"""Helpers for converting model features between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, split

from creditloom.features.master import MODEL_FEATURES

# Amortise the fixed cost of traversing a large model over this many rows.
ROWS_PER_CHUNK = 50_000


def feature_array() -> Column:
    """Return an array column of feature values in ``MODEL_FEATURES`` order."""
    return expr(f"array({', '.join(MODEL_FEATURES)})")


def feature_names() -> Column:
    return split(lit(",".join(MODEL_FEATURES)), ",")


def chunk_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Group consecutive batches into lists of at least ``min_rows`` rows, plus any remainder."""
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield chunk
            chunk, n_rows = [], 0
    if n_rows:
        yield chunk


def arrays_to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def iter_feature_matrices(batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Concatenate batches of feature arrays into matrices of shape ``(n_features, n_rows)``."""
    for chunk in chunk_batches(batches, ROWS_PER_CHUNK):
        yield arrays_to_matrix(pa.concat_arrays(chunk)).T.copy()


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`arrays_to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

"""Utilities for converting embedding vectors between Spark, Arrow and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Rows = pa.RecordBatch | pa.Table

_CELLS_PER_BATCH = 1 << 17

# Keeps the maximum squared distance, (2 * norm) ** 2, just below 2 ** 63.
_MAX_QUANTISED_NORM = 1.5e9


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null or non-finite components."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def lists_of(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_by_dimension(rows: Rows) -> Iterator[tuple[int, Rows]]:
    """Group ``rows`` by ``vector`` length, yielding ``(dimension, rows)`` pairs."""
    dimensions = pc.list_value_length(rows["vector"])
    return (
        (dim.as_py(), rows.filter(pc.equal(dimensions, dim)))
        for dim in dimensions.unique()
    )


def quantise(matrix: np.ndarray, scale: int) -> np.ndarray:
    """Quantise to ``floor(scale * x)``, ensuring inner products and squared distances fit int64."""
    values = np.floor(matrix.astype(np.float64) * scale)
    if not (np.linalg.norm(values, axis=1) <= _MAX_QUANTISED_NORM).all():
        max_norm = _MAX_QUANTISED_NORM / scale
        raise OverflowError(
            f"vectors longer than {max_norm:.3g} need a scale below {scale}"
        )
    return values.astype(np.int64)


def paired_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: tuple
) -> np.ndarray:
    """Compute the row-wise inner products of ``left[pairs[0]]`` and ``right[pairs[1]]``."""
    products = np.empty(len(pairs[0]), left.dtype)
    batch_size = _CELLS_PER_BATCH // max(left.shape[1], 1) + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(products), batch_size)
    ):
        left_rows = left.take(pairs[0][batch], axis=0)
        right_rows = right.take(pairs[1][batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", left_rows, right_rows)
    return products

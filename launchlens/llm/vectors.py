"""Batch embeddings into NumPy matrices of bounded size and compute inner products for selected pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of elements per matrix, unless a single vector exceeds it.
MAX_COMPONENTS = 1 << 20
# At or above this density of requested pairs, one matrix multiplication is faster than computing each pair separately.
DENSITY_THRESHOLD = 1 / 16


def iter_matrices(
    column: pa.Array | pa.ChunkedArray, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) batches from a vector column, zero-padding shorter vectors.

    Vectors are bucketed by length to within a factor of two, so a very long vector does not inflate the padding of
    short ones.
    """
    vectors = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = vectors.value_lengths().to_numpy()
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        width = int(lengths[bucket_indices].max())
        batch_size = max(min(max_rows, MAX_COMPONENTS // max(width, 1)), 1)
        for row_indices in np.split(
            bucket_indices, range(batch_size, len(bucket_indices), batch_size)
        ):
            values = vectors.take(row_indices).flatten().to_numpy()
            matrix = np.zeros(
                (len(row_indices), width),
                np.float64 if values.dtype.kind == "f" else np.int64,
            )
            matrix[np.arange(width) < lengths[row_indices, None]] = values
            yield row_indices, matrix


def paired_inner_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each given row pair, summing sequentially so that equal vectors tie exactly."""
    width = min(left.shape[1], right.shape[1])
    products = np.zeros(len(left_indices), np.result_type(left, right))
    batch_size = MAX_COMPONENTS // max(width, 1) + 1
    for start in range(0, len(left_indices) if width else 0, batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(
            left[left_indices[batch], :width] * right[right_indices[batch], :width],
            axis=1,
        )[:, -1]
    return products


def masked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return a matrix with the inner product of every row pair in ``mask``, and the number of products computed."""
    width = min(left.shape[1], right.shape[1])
    n_pairs = np.count_nonzero(mask)
    left_indices = np.flatnonzero(mask.any(axis=1))
    right_indices = np.flatnonzero(mask.any(axis=0))
    products = np.zeros(mask.shape, np.result_type(left, right))
    if n_pairs < DENSITY_THRESHOLD * len(left_indices) * len(right_indices):
        products[mask] = paired_inner_products(left, right, *np.nonzero(mask))
        return products, n_pairs
    dense_products = left[left_indices, :width] @ right[right_indices, :width].T
    if dense_products.shape == mask.shape:
        return dense_products, dense_products.size
    products[np.ix_(left_indices, right_indices)] = dense_products
    return products, dense_products.size

"""Integer vectors in Arrow columns as NumPy matrices, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, short ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = values
    return out


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where all sums are small enough for it."""
    bound = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x.astype(float) @ y.astype(float).T).astype(np.int64) if bound < 2**53 else x @ y.T


def padding(x: np.ndarray, top: float) -> np.ndarray:
    """The coordinate that brings each vector to a squared length of `top`.

    With it on the data and 0 on a query, nearer data are exactly those with larger products.
    """
    x = x.astype(float)
    return np.sqrt(np.maximum(top - (x * x).sum(axis=1), 0))[:, None]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row of `x` to each row of `y`."""
    squares = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))

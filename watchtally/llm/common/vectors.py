"""Convert batches of embeddings to NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from watchtally.llm.common.arrays import flatten_lists


def rebatch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that every ``embedding`` in an output batch has the same dimension."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            yield batch.filter(dims == dim)


def to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Copy vectors of equal dimension into the rows of a new float64 matrix."""
    return flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)


def to_normalized_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors with ``to_matrix`` and scale each row to unit L2 norm. Vectors must be non-zero."""
    matrix = to_matrix(embeddings)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

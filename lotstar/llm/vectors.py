"""Shared helpers for the vector operators, which expect an integer `vec_id` column and an array `embedding` column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lotstar.llm.arrays import as_matrix

# Excludes vectors with no direction: null, empty or all-zero vectors, and those with a null or non-finite component.
IS_VALID_VECTOR = """vec_id IS NOT NULL AND coalesce(
    array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) != 0 OR array_min(embedding) != 0)
    AND size(array_compact(embedding)) = size(embedding), false)"""


def rescale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. The embeddings must be valid and have the same dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    vectors = as_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct `embedding` length, preserving row order."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        yield batch.filter(lengths == length)

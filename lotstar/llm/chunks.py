"""Tokenization with chunk-level caching.

Texts are split at boundaries that no token can span, so a text's token ids are the concatenation of its chunks' ids.
Most chunks are common words, which each worker tokenizes once and then reads from its cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from lotstar.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    flatten_bytes,
    flat_lists,
    to_list_array,
)

type Tokenize = Callable[[list[str]], pa.Array]

_SLICE_BYTES = 8 * 2**20
_CACHE_BYTES = 32 * 2**20


def read_vocabulary(file_name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_bytes()


class ChunkEncoder:
    """Encodes texts chunk by chunk, caching new chunks until the cache reaches `memory_bytes`, with no eviction.

    `cuts[a, b]` indicates whether a text may be split between bytes a and b.
    """

    def __init__(self, cuts: np.ndarray, memory_bytes: int = _CACHE_BYTES):
        self._cuts = cuts.ravel()
        self._memory_bytes = memory_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, tokenize: Tokenize) -> Iterator[pa.Array]:
        """Yield the token ids of non-null texts in batches. `tokenize` returns a list of ids per uncached chunk."""
        data, offsets = flatten_bytes(texts)
        for start, stop in iter_bounded_slices(offsets, _SLICE_BYTES):
            batch_offsets = offsets[start : stop + 1]
            yield self._encode(
                data[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
                tokenize,
            )
            pa.default_memory_pool().release_unused()

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray, tokenize: Tokenize
    ) -> pa.Array:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        # Put cached chunks first so their dictionary indices stay stable; new chunks are appended after them.
        encoded = pa.concat_arrays(
            [self._chunks, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        num_cached = len(self._chunks)
        ids = pa.concat_arrays(
            [
                self._ids,
                tokenize(encoded.dictionary[num_cached:].cast(pa.string()).to_pylist()),
            ]
        )
        if self._chunks.nbytes + self._ids.nbytes < self._memory_bytes:
            self._chunks, self._ids = encoded.dictionary, ids
        values, chunk_offsets = flat_lists(ids.take(encoded.indices[num_cached:]))
        return to_list_array(
            values, chunk_offsets[np.searchsorted(boundaries, offsets)]
        )

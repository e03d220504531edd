"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotstar.llm.arrays import to_list_array, sizes_to_offsets
from lotstar.llm.chunks import ChunkEncoder

_CHUNK_BATCH_SIZE = 256
_PUNCTUATION = ",.;:!?"


class TextTokenizer:
    """Produces the same ids as encoding whole texts with `tokenizers`, without adding special tokens.

    If the tokenizer works word by word and discards whitespace, each distinct word is encoded only once.
    """

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return TextTokenizer, (self._content,)

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text in small batches. `texts` must not contain nulls."""
        return self._encoder.encode(texts, self._tokenize)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        can_split = np.zeros((256, 256), bool)
        if all(
            self._words(f"a{space}b{space}{space}.{space}.") == list("ab..")
            for space in string.whitespace
        ):
            can_split[:, list(string.whitespace.encode())] = True
            for punct in _PUNCTUATION:
                can_split[list(string.ascii_letters.encode()), ord(punct)] = (
                    self._words(f"a{punct}b") == ["a", punct, "b"]
                )
        for token in self._library.get_added_tokens_decoder().values():
            for byte_pair in pairwise(token.content.encode()):
                can_split[byte_pair] = False
        return ChunkEncoder(can_split)

    def _words(self, text: str) -> list[str]:
        pre_tokenizer = self._library.pre_tokenizer
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _tokenize(self, chunks: list[str]) -> pa.Array:
        ids = [np.empty(0, np.int32)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks[start : start + _CHUNK_BATCH_SIZE]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )

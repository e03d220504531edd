"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each chunk of text starts as single characters. A priority queue holds every adjacent symbol pair that forms a piece,
and pairs are merged highest score first, leftmost on ties. In each Arrow batch, every newly merged chunk and one full
text, encoded and decoded, are validated against the sentencepiece library; any mismatch fails the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from lotstar.llm.arrays import to_binary_array, flatten_bytes, flat_lists
from lotstar.llm.chunks import ChunkEncoder
from lotstar.llm.documents import key_documents, restore_with_results
from lotstar.llm.steps import Batches, map_batches, make_arrow_udf
from lotstar.operators.sizing import repartition_small_input

_SPACE_MARK = "▁"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Sample text that detects any normalization other than whitespace escaping.
_NORMALISATION_TEST_TEXT = " Å  ﬁ\tＡ \n"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_DECODE_BATCH_SIZE = 256


class SentencePieceModel:
    """Tokenizer for a `.model` file. Lookup tables are built lazily and use literal spaces instead of the space marker."""

    def __init__(self, content: bytes):
        self._content = content
        self._library = processor = SentencePieceProcessor(model_proto=content)
        expected = (" " + _NORMALISATION_TEST_TEXT).replace(" ", _SPACE_MARK)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if processor.normalize(_NORMALISATION_TEST_TEXT) != expected or not all(
            processor.is_byte(self._byte_ids)
        ):
            raise ValueError(
                "The model must have byte fallback, a dummy prefix and the identity normaliser."
            )

    def __reduce__(self):
        return SentencePieceModel, (self._content,)

    def merge(self, chunk: str) -> list[int]:
        """BPE-encode a chunk into token ids. `ends` maps each symbol's start offset to its end, or to 0 once merged away."""
        ranks, size = self._ranks, len(chunk)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[pair], pos, pos + 1, pos + 2)
            for pos in range(size - 1)
            if (pair := chunk[pos : pos + 2]) in ranks
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start and (pair := chunk[prev_starts[start] : end]) in ranks:
                    heappush(heap, (ranks[pair], prev_starts[start], start, end))
                if end < size and (pair := chunk[start : ends[end]]) in ranks:
                    heappush(heap, (ranks[pair], start, end, ends[end]))
        piece_ids, ids, start = self._piece_ids, [], 0
        while start < size:
            symbol, start = chunk[start : ends[start]], ends[start]
            if symbol in piece_ids:
                ids.append(piece_ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def encode(self, prefixed_texts: pa.Array) -> Iterator[pa.Array]:
        """Yield token ids in small batches. Each text must be empty or start with the dummy prefix space."""
        for ids in self._encoder.encode(prefixed_texts, self._merge_checked):
            _check_library_parity(
                ids[0].as_py() == self._library.encode(prefixed_texts[0].as_py()[1:]),
                "encodes a text",
            )
            prefixed_texts = prefixed_texts[len(ids) :]
            yield ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        parts = (
            self._decode(ids[start : start + _DECODE_BATCH_SIZE])
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )
        texts = pa.concat_arrays([pa.array([], pa.string()), *parts])
        _check_library_parity(
            texts[:1].to_pylist()
            == list(map(self._library.decode, ids[:1].to_pylist())),
            "decodes a text",
        )
        return texts

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        processor = self._library
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in normal_ids
        }

    @cached_property
    def _ranks(self) -> dict[str, float]:
        return {
            piece: -self._library.get_score(token_id)
            for piece, token_id in self._piece_ids.items()
        }

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        """Build an encoder that splits between characters whose adjacent bytes occur in no piece, so cannot be merged."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._piece_ids for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return ChunkEncoder(can_split)

    def _merge_checked(self, chunks: list[str]) -> pa.Array:
        """Encode chunks and validate against sentencepiece. Joining them with line feeds is safe as no piece contains one."""
        merged = pa.array(map(self.merge, chunks), _TOKEN_IDS_TYPE)
        ids, offsets = flat_lists(merged)
        joined_chunks = [
            "\n" + "\n".join(chunks[start : start + 16])
            for start in range(0, len(chunks), 16)
        ]
        expected = [
            token_id
            for encoded in self._library.encode(joined_chunks, num_threads=1)
            for token_id in encoded[1:]
        ]
        _check_library_parity(
            np.array_equal(
                np.insert(ids, offsets[:-1], self._byte_ids[ord("\n")]), expected
            ),
            "encodes a word",
        )
        return merged

    @cached_property
    def _spellings(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each token's bytes, whether it starts with a space marker, and whether it is a control token (no output)."""
        token_bytes = {
            token_id: piece.encode() for piece, token_id in self._piece_ids.items()
        }
        vocab_ids = range(len(self._library))
        has_space_prefix = np.array(
            [token_bytes.get(token_id, b"").startswith(b" ") for token_id in vocab_ids]
        )
        token_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        token_bytes[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        is_control = np.array([token_id not in token_bytes for token_id in vocab_ids])
        return (
            pa.array([token_bytes.get(token_id, b"") for token_id in vocab_ids]),
            has_space_prefix,
            is_control,
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        token_bytes, has_space_prefix, is_control = self._spellings
        ids, offsets = flat_lists(id_lists)
        data, byte_offsets = flatten_bytes(token_bytes.take(ids))
        # A control token terminates a run of byte pieces, so decode each span between control tokens separately.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control[ids]))
        spans = map(
            _decode_utf8, to_binary_array(data, byte_offsets[boundaries]).to_pylist()
        )
        texts = [""] * len(id_lists)
        for row, parts in groupby(
            zip(np.searchsorted(offsets, boundaries, "right") - 1, spans),
            lambda part: part[0],
        ):
            non_control_ids = (
                token_id
                for token_id in ids[offsets[row] : offsets[row + 1]]
                if not is_control[token_id]
            )
            has_dummy_prefix = has_space_prefix[
                next(non_control_ids, self._library.unk_id())
            ]
            texts[row] = "".join(text for _, text in parts)[int(has_dummy_prefix) :]
        return pa.array(texts, pa.string())


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, and_decode: bool = False
) -> DataFrame:
    """Replace each row's `text` with token `ids`, matching the sentencepiece library's output without BOS or EOS tokens.

    `and_decode` also adds the `decoded` column of `decode_pieces`, without sending the ids to a second Python worker.

    Null or empty text yields no ids, long text is not truncated, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, so duplicates and null ids need no special handling. Result columns overwrite input columns of the
    same name.
    """
    prefixed_text = expr(
        f"if(text = '', '', ' ' || replace(make_valid_utf8(text), '{_SPACE_MARK}', ' ')) AS spaced"
    )
    rows = key_documents(repartition_small_input(docs)).select(
        col("row").dropFields("text").alias("row"), prefixed_text
    )
    result_types = {"ids": ArrayType(IntegerType())} | (
        {"decoded": StringType()} if and_decode else {}
    )
    schema = StructType(
        [rows.schema["row"], *starmap(StructField, result_types.items())]
    )
    encode = partial(
        _encode_batches, docs.sparkSession.sparkContext.broadcast(model), and_decode
    )
    return restore_with_results(
        map_batches(rows, encode, schema), **{name: col(name) for name in result_types}
    )


def decode_pieces(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's token `ids` into a `decoded` text column.

    A null list is treated as empty and null ids are skipped; an out-of-vocabulary id raises an error. Each byte piece
    that is not part of a valid UTF-8 character decodes to U+FFFD. An existing `decoded` column is overwritten.
    """
    spark = df.sparkSession
    decode_udf = make_arrow_udf(
        spark, partial(_decode_column, spark.sparkContext.broadcast(model)), "string"
    )
    ids_sql = "if(array_contains(ids, -1) IS NULL, coalesce(array_compact(ids), array()), ids) AS ids"
    return restore_with_results(
        df.selectExpr(ids_sql, "struct(*) AS row"), decoded=decode_udf("ids")
    )


def _encode_batches(model: Broadcast, and_decode: bool, batches: Batches) -> Batches:
    """Encode Arrow batches. Workers reuse the broadcast model across tasks, including its cache of merged chunks."""
    for batch in batches:
        rows = batch["row"]
        for ids in model.value.encode(batch["spaced"]):
            decoded = {"decoded": model.value.decode(ids)} if and_decode else {}
            yield pa.record_batch({"row": rows[: len(ids)], "ids": ids, **decoded})
            rows = rows[len(ids) :]


def _decode_column(model: Broadcast, ids: pa.Array) -> pa.Array:
    return model.value.decode(ids)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _check_library_parity(is_match: bool, operation: str) -> None:
    if not is_match:
        raise ValueError(
            f"The sentencepiece library {operation} differently; is this a plain merge-type vocabulary?"
        )

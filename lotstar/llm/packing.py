"""Harmonic packing of documents into training sequences (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985).

A piece belongs to size class k if it fits into a sequence k times but not k + 1 times, and each sequence of that class
holds exactly k pieces. This requires no sorting or global state, so each worker packs its documents as it tokenizes
them, without a shuffle, and keeps only one open sequence per class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lotstar.llm.arrays import flat_lists
from lotstar.llm.documents import key_documents
from lotstar.llm.steps import Batches, map_batches
from lotstar.llm.tokens import TextTokenizer
from lotstar.operators.sizing import repartition_small_input

_ID_BYTES = 4
_SEQUENCE_BATCH_SIZE = 500
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each document, append `end_id`, split it into pieces and pack them into sequences of `capacity` tokens.

    Returns one row per piece with `doc_id`, `start` (position in the document), `length`, `doc_tokens` (document token
    count), `sequence_id`, `offset` (position in the sequence, without gaps) and `ids` (little-endian 32-bit integers).
    Pieces of the same sequence are in adjacent rows. `max_padding` limits the padding a document may introduce, as a
    fraction of its length; lower values cause more splits.

    Null or empty text yields only `end_id`. Duplicate rows and rows with a null id are packed like any other. Long texts
    span as many sequences as needed. Other columns are ignored. Documents are sorted within each partition so that
    packing is deterministic across task retries.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative."
        )
    texts = key_documents(repartition_small_input(docs)).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", "spark_partition_id() AS worker"
    )
    pack = partial(
        _pack_partition,
        docs.sparkSession.sparkContext.broadcast(tokenizer),
        end_id,
        capacity,
        max_padding,
    )
    schema = ", ".join([*(f"{name} long" for name in _INTEGER_COLUMNS), "ids binary"])
    return map_batches(texts.sortWithinPartitions("doc_id", "text"), pack, schema)


def iter_piece_lengths(
    num_tokens: int, capacity: int, max_padding: float
) -> Iterator[int]:
    """Yield piece lengths, splitting off the largest full slot (`capacity // k`) until the rest meets the padding limit."""
    remaining = num_tokens
    while remaining:
        size_class = capacity // remaining
        length = (
            remaining
            if size_class
            and capacity // size_class - remaining <= max_padding * num_tokens
            else capacity // (size_class + 1)
        )
        yield length
        remaining -= length


def pack_harmonic(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack k pieces per sequence for each size class k, then pack any leftovers with first-fit decreasing."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    leftovers = sorted(
        chain.from_iterable(open_sequences.values()), key=lambda piece: -piece.length
    )
    while leftovers:
        sequence = []
        deferred = []
        remaining_capacity = capacity
        for piece in leftovers:
            if piece.length <= remaining_capacity:
                sequence.append(piece)
                remaining_capacity -= piece.length
            else:
                deferred.append(piece)
        yield sequence
        leftovers = deferred


def _pack_partition(
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    max_padding: float,
    batches: Batches,
) -> Batches:
    first_batch = next(filter(len, batches), None)
    if first_batch is None:
        return

    def iter_pieces() -> Iterator[Piece]:
        for doc_id, ids in _tokenize_batches(
            tokenizer, end_id, chain([first_batch], batches)
        ):
            num_tokens, start = len(ids) // _ID_BYTES, 0
            for length in iter_piece_lengths(num_tokens, capacity, max_padding):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
                )
                start += length

    sequences = enumerate(
        pack_harmonic(iter_pieces(), capacity), first_batch["worker"][0].as_py() << 32
    )
    for sequence_batch in batched(sequences, _SEQUENCE_BATCH_SIZE):
        rows = [
            row
            for sequence_id, sequence in sequence_batch
            for row in _assign_piece_offsets(sequence_id, sequence)
        ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_SCHEMA)


def _tokenize_batches(
    tokenizer: Broadcast, end_id: int, batches: Batches
) -> Iterator[tuple[int | None, bytes]]:
    end_id_bytes = end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for ids, offsets in map(flat_lists, tokenizer.value.encode(batch["text"])):
            for start, stop, doc_id in zip(offsets[:-1], offsets[1:], doc_ids):
                yield doc_id, ids[start:stop].astype("<u4").tobytes() + end_id_bytes


def _assign_piece_offsets(sequence_id: int, sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
        offset += piece.length

"""Test SentencePiece encoding, decoding and sequence packing against the tokenizer libraries."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotstar.llm.chunks import ChunkEncoder, read_vocabulary
from lotstar.llm.packing import Piece, pack_harmonic, pack_documents, iter_piece_lengths
from lotstar.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from lotstar.llm.tokens import TextTokenizer
from tests.llm.corpus import create_documents_df, generate_edge_case_rows, generate_text
from tests.support import create_df, sort_rows, collect_dicts, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\0▁,.!?'s1é́Σİ日🍪\xa0 �",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def pieces():
    content = read_vocabulary("piece_bpe_32k.model")
    return SentencePieceModel(content), SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    content = read_vocabulary(request.param)
    return TextTokenizer(content), Tokenizer.from_buffer(content)


def test_encode_and_decode_match_sentencepiece(spark, pieces):
    model, reference = pieces
    rng = Random(1)
    rows = [
        *enumerate(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(2000)
        ),
        *generate_edge_case_rows(rng),
    ]
    rows.append((-9, "ab" * 40_000))
    docs_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, ids := reference.encode(text or ""), reference.decode(ids), "r")
        for doc_id, text in rows
    ]
    for decoded_df in (
        decode_pieces(encode_pieces(docs_df, model), model),
        encode_pieces(docs_df, model, and_decode=True),
    ):
        assert collect_sorted_tuples(
            decoded_df.select("doc_id", "ids", "decoded", "row")
        ) == sort_rows(expected)
    assert encode_pieces(create_documents_df(spark, []), model).collect() == []


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.integers(0, 300)
            | st.sampled_from([1, 2, 198, 172, 28705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(pieces, id_lists):
    model, reference = pieces
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(reference.decode, id_lists)
    )


def test_null_ids_are_skipped(spark, pieces):
    df = create_df(
        spark, "ids array<int>, decoded int", [(None, 1), ([], 2), ([None, 272], 3)]
    )
    assert collect_sorted_tuples(decode_pieces(df, pieces[0]).select("decoded")) == [
        ("",),
        ("",),
        ("the",),
    ]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(SentencePieceModel, "merge", lambda model, chunk: [272])
    with pytest.raises(ValueError, match="encodes a word differently"):
        list(
            SentencePieceModel(read_vocabulary("piece_bpe_32k.model")).encode(
                pa.array([" the", " the cat"])
            )
        )


@deterministic_settings
@given(edge_case_texts)
def test_chunked_tokenization_matches_full_text_tokenization(tokenizers, texts):
    tokenizer, reference = tokenizers
    actual = [
        ids for batch in tokenizer.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_keeps_existing_entries_and_encodes_uncached_chunks():
    cache_misses = []

    def tokenize(chunks):
        cache_misses.extend(chunks)
        return pa.array([[ord(chunk)] for chunk in chunks], pa.list_(pa.int32()))

    encoder = ChunkEncoder(np.ones((256, 256), bool), memory_bytes=20)
    for text in ("abab", "bcc", "ca"):
        assert next(encoder.encode(pa.array([text]), tokenize)).to_pylist() == [
            list(text.encode())
        ]
    assert cache_misses == ["a", "b", "c", "c"]


@deterministic_settings
@given(
    st.integers(1, 10_000),
    st.sampled_from([1, 100, 2048]),
    st.sampled_from([0, 0.02, 1]),
)
def test_piece_lengths_cover_document_within_padding_limit(
    num_tokens, capacity, max_padding
):
    lengths = list(iter_piece_lengths(num_tokens, capacity, max_padding))
    assert sum(lengths) == num_tokens and 0 < min(lengths) <= max(lengths) <= capacity
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= max_padding * num_tokens
    )


def test_harmonic_packing_uses_fixed_piece_count_per_size_class():
    lengths = [30, 60, 45, 26, 33, 50, 40, 10]
    sequences = pack_harmonic(
        (Piece(0, 0, length, length, b"") for length in lengths), 100
    )
    assert [[piece.length for piece in sequence] for sequence in sequences] == [
        [60],
        [30, 26, 33],
        [45, 50],
        [40, 10],
    ]


def test_packs_each_token_exactly_once_into_nearly_full_sequences(spark, tokenizers):
    tokenizer, reference = tokenizers
    rng = Random(2)
    rows = [
        *enumerate(generate_text(rng, rng.randrange(500)) for _ in range(300)),
        *generate_edge_case_rows(rng),
    ]
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    for piece in collect_dicts(
        pack_documents(create_documents_df(spark, rows), tokenizer, end_id=1).coalesce(
            1
        )
    ):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert (piece["offset"], piece["length"]) == (
            len(sequences[piece["sequence_id"]]),
            len(ids),
        )
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *entry)
            for entry in enumerate(ids, piece["start"])
        )
        sequences[piece["sequence_id"]] += ids
    assert actual == expected
    assert max(map(len, sequences.values())) == 2048
    assert actual.total() > 0.97 * 2048 * len(sequences)
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer, end_id=1).collect()
        == []
    )

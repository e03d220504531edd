"""Tests for the columns that the queries derive from operator output, run on the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotstar.llm import queries
from lotstar.llm.chunks import read_vocabulary
from tests.llm.corpus import compute_component_ids
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_simhash import find_close_pairs, compute_reference_simhash
from tests.support import connect_duckdb, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(small_folder):
    return (
        connect_duckdb(small_folder)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


def test_counts_removed_bytes_and_hashes_remaining_bytes(spark, small_folder, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (_, kept_bytes, spans) in zip(
            rows, remove_repeats_brute_force(rows, 50)
        )
    ]
    assert (
        collect_sorted_tuples(queries.remove_repeated_bytes(spark, small_folder))
        == expected
    )


def test_token_id_and_decoded_text_hashes_match_sentencepiece(
    spark, small_folder, rows
):
    tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary("piece_bpe_32k.model")
    )

    def summarize_tokens(ids):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        )

    expected = [
        (doc_id, *summarize_tokens(tokenizer.encode(text))) for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(queries.encode_and_decode_pieces(spark, small_folder))
        == expected
    )


def test_fingerprints_are_sixteen_hex_digits(spark, small_folder, rows):
    ids, simhashes = zip(
        *((doc_id, compute_reference_simhash(text)) for doc_id, text in rows)
    )
    expected = zip(
        ids,
        (f"{simhash % 2**64:016x}" for simhash in simhashes),
        compute_component_ids(ids, find_close_pairs(simhashes, 4)),
    )
    assert collect_sorted_tuples(
        queries.group_near_documents(spark, small_folder)
    ) == list(expected)


def test_packed_segments_include_token_id_checksum(spark, small_folder, rows):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in rows
    }
    for doc_id, start, length, checksum, num_tokens, *_ in collect_sorted_tuples(
        queries.pack_sequences(spark, small_folder)
    ):
        assert (checksum, num_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )


def test_detects_sample_licenses_without_false_positives(spark, sample_folder):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU Gen",
        "mit": "MIT Lic",
        "proprietary": "rights res",
    }
    texts = (
        connect_duckdb(sample_folder)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    expected = [
        (doc_id, [family for family, keyword in keywords.items() if keyword in text])
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_tuples(
            queries.scan_document_licenses(spark, sample_folder).select(
                "doc_id", "families"
            )
        )
        == expected
    )

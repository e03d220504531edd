"""Test SimHash fingerprints and grouping against reference implementations."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lotstar.llm import simhash
from lotstar.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_similar_fingerprints,
    group_by_simhash,
)
from tests.llm.corpus import (
    spy_on_input_row_counts,
    create_documents_df,
    generate_edge_case_rows,
    generate_text,
    compute_component_ids,
)
from tests.support import create_df, sort_rows, collect_sorted_tuples


def compute_reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def find_close_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \r\n",
        "One",
        "a B\vc",
        "a b c d",
        "a b c d e",
        "Ä\xa0b \x1cc d\fe f",
        "x " * 9,
    ],
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert fingerprint(text.encode()) == compute_reference_simhash(text)


@pytest.mark.parametrize(
    "max_distance, routing_bytes", [(4, None), (4, 1), (4, 4), (0, None), (7, None)]
)
def test_index_components_match_brute_force(spark, max_distance, routing_bytes):
    rng = Random(max_distance)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    seeds = [rng.getrandbits(64) for _ in range(400)]
    values = {
        *seeds,
        *(
            flip_random_bits(seed, rng.randint(1, 9))
            for seed in seeds
            for _ in range(2)
        ),
    }
    values |= {flip_random_bits(seeds[0], 7, bit_width=24) for _ in range(900)}
    nodes = sorted(value - 2**63 for value in values)
    edges_df = link_similar_fingerprints(
        create_df(spark, "node bigint", [(node,) for node in nodes]),
        max_distance,
        routing_bytes,
    )
    actual = compute_component_ids(
        nodes,
        np.searchsorted(
            nodes, np.array(collect_sorted_tuples(edges_df), np.int64)
        ).tolist(),
    )
    assert actual == compute_component_ids(nodes, find_close_pairs(nodes, max_distance))


def test_dense_cluster_is_compared_only_with_non_members_in_its_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_BLOCK_ROWS", 32)
    input_row_counts = spy_on_input_row_counts(monkeypatch, simhash, "map_batches")
    cluster = range(2**11)
    # The first three are each within Hamming distance 4 of exactly one cluster member; the last matches none.
    outliers = [
        0b1111 << 16 | 5,
        0b1111 << 28 | 2000,
        0b1111 << 56 | 777,
        0b11111 << 40,
    ]
    nodes = sorted([*cluster, *outliers])
    edges_df = link_similar_fingerprints(
        create_df(spark, "node bigint", [(node,) for node in nodes]), 4
    )
    actual = compute_component_ids(
        nodes,
        np.searchsorted(
            nodes, np.array(collect_sorted_tuples(edges_df), np.int64)
        ).tolist(),
    )
    assert actual == [node if node == outliers[-1] else 0 for node in nodes]
    index_entry_count, core_pass_row_count = input_row_counts
    assert core_pass_row_count < 1.2 * index_entry_count


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    originals = [generate_text(rng, 300) for _ in range(12)]
    texts = [
        text[: rng.randrange(len(text) - 40, len(text))]
        for text in originals
        for _ in range(6)
    ]
    return [
        *enumerate([*texts, originals[0].upper()], 10),
        *generate_edge_case_rows(rng),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    ids, fingerprints = zip(
        *(
            (doc_id, compute_reference_simhash(text))
            for doc_id, text in rows
            if doc_id is not None
        )
    )
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(ids, find_close_pairs(fingerprints, 4)),
        )
    )


def test_groups_documents_by_connected_component(spark, rows, expected):
    null_id_rows = [
        (None, compute_reference_simhash(text), None)
        for doc_id, text in rows
        if doc_id is None
    ]
    assert collect_sorted_tuples(
        group_by_simhash(create_documents_df(spark, rows)).drop("variant")
    ) == sort_rows(expected + null_id_rows)
    assert (
        len({component for *_, component in expected})
        < len({value for _, value, _ in expected}) / 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    spark, rows, expected
):
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representative_ids = [
        (doc_id,) for doc_id, _, component in set(expected) if doc_id == component
    ]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(
        [*representative_ids, (None,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []

"""Test near-duplicate embedding detection and nearest-neighbour search against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from lotstar.llm import near_vectors
from lotstar.llm.forest import LshForest, ForestSettings, nearest_neighbours
from lotstar.llm.near_vectors import PStableLsh, group_similar_vectors
from tests.llm.corpus import (
    spy_on_input_row_counts,
    create_embeddings_df,
    compute_component_ids,
)
from tests.support import sort_rows, collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15 + [None],
    [1.0] * 15 + [np.nan],
    [1.0] * 15 + [-np.inf],
]


def compute_cosine_matrix(vectors):
    matrix = np.array(vectors, np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)


def test_link_counts_and_groups_match_brute_force_within_label(spark):
    rng = np.random.default_rng(1)
    seeds = rng.normal(size=(150, 16))
    near_duplicates = np.repeat(seeds, 3, axis=0) + rng.normal(0, 0.13, (450, 16))
    cluster = seeds[0] + rng.normal(0, 0.1, (200, 16))
    duplicates = np.repeat(seeds[1:2], 100, axis=0)
    vectors = np.concatenate(
        [seeds, near_duplicates, cluster, seeds[:20] * 8, duplicates]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (
        (compute_cosine_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected = list(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            compute_component_ids(ids, np.argwhere(adjacency).tolist()),
        )
    )

    first_vector = vectors[0].tolist()
    isolated_rows = [(-i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2, 1)]
    isolated_rows += [(-50, first_vector, None), (-51, first_vector, None)]
    rows = [
        *zip(ids, vectors.tolist(), labels.tolist()),
        *isolated_rows,
        (None, first_vector, 0),
        *[(-60, first_vector[:8], 0)] * 2,
    ]
    expected += [
        *((vec_id, 0, vec_id) for vec_id, *_ in isolated_rows),
        (None, 0, None),
        *[(-60, 1, -60)] * 2,
    ]
    assert collect_sorted_tuples(
        group_similar_vectors(
            create_embeddings_df(spark, rows), within="label", block_rows=16
        )
    ) == sort_rows(expected)


def test_near_duplicates_are_routed_to_only_one_shared_bucket(spark, monkeypatch):
    input_row_counts = spy_on_input_row_counts(monkeypatch, near_vectors, "in_tiles")
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(200, 64)), 2, axis=0) + rng.normal(
        0, 0.05, (400, 64)
    )
    rows = [
        (vec_id, vector, vec_id // 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    groups_df = group_similar_vectors(create_embeddings_df(spark, rows), within="label")
    assert collect_sorted_tuples(groups_df) == [
        (vec_id, 1, vec_id - vec_id % 2) for vec_id in range(400)
    ]
    assert input_row_counts == [400]


@pytest.mark.parametrize("vectors", [1_000, 10**9])
def test_lsh_meets_target_miss_rate_at_similarity_threshold(vectors):
    lsh = PStableLsh.plan(vectors, 0.98, miss_rate=0.02)
    base, orthogonal = np.moveaxis(
        np.linalg.qr(np.random.default_rng(2).normal(size=(4000, 64, 2)))[0], 2, 0
    )
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    assert 0.965 < (lsh.buckets(base) == lsh.buckets(similar)).any(axis=1).mean() < 1
    assert (lsh.buckets(base) == lsh.buckets(orthogonal)).mean() < 1e-3


def test_recall_against_brute_force_over_several_shards_and_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(5000, 64)).astype(np.float32)
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    settings = ForestSettings(shard_rows=500, block_queries=60)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), 5, settings
    )
    query_ids, ranks, neighbour_ids, scores = map(
        np.array, zip(*collect_sorted_tuples(neighbours_df))
    )
    cosines = compute_cosine_matrix(vectors) - 9 * np.eye(5000)
    assert list(ranks) == [1, 2, 3, 4, 5] * 100
    assert scores == pytest.approx(cosines[query_ids, neighbour_ids], abs=1e-14)
    assert (np.diff(scores.reshape(100, 5)) <= 0).all()
    assert (scores >= np.sort(cosines[query_ids], axis=1)[:, -5] - 1e-12).mean() >= 0.93


def test_query_with_close_neighbours_scores_few_candidates():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(400, 64)), 10, axis=0) + rng.normal(
        0, 0.3, (4000, 64)
    )
    batch = pa.record_batch(
        {"vec_id": range(4000), "embedding": vectors.tolist(), "known": [-1.0] * 4000}
    )
    candidate_counts = np.isfinite(
        LshForest(batch, ForestSettings()).candidates(batch[:50], 5)
    ).sum(axis=1)
    assert 5 <= candidate_counts.min() and candidate_counts.max() < 40


def test_breaks_ties_by_smaller_id_and_ignores_invalid_rows(spark):
    positive, negative = [1.0] * 16, [-1.0] * 16
    rows = [
        *((vec_id, positive, 0) for vec_id in (9, 4, 4, 7, 0)),
        (2, negative, None),
        (None, positive, 0),
        (3, [1.0], 0),
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [*rows, *((-i, vector, 0) for i, vector in enumerate(INVALID_VECTORS, 1))],
    )
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IS NULL OR vec_id < 0 OR vec_id IN (3, 7)"),
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (7, 1, 0, 1.0),
        (7, 2, 4, 1.0),
        (7, 3, 9, 1.0),
        (7, 4, 2, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert (
        group_similar_vectors(empty_df).collect()
        == nearest_neighbours(empty_df, empty_df).collect()
        == []
    )

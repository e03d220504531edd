"""Tests for the quality classifier on held-out documents, plus unit tests for its components."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lotstar.llm.quality import NgramHasher, FtrlOptimizer, train_quality_model
from lotstar.llm.queries import read_corpus_table, score_quality
from tests.llm.corpus import create_documents_df, generate_edge_case_rows, generate_text
from tests.support import create_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_rejects_low_quality_and_accepts_clean_held_out_documents(spark, large_folder):
    labels_df = read_corpus_table(spark, large_folder, "labels")
    scored_df = (
        score_quality(spark, large_folder).filter("held_out").join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        collect_sorted_tuples(scored_df.groupBy("quality").avg("predicted"))
    )
    assert acceptance_rates[0] < 0.05
    assert acceptance_rates[1] > 0.99


def test_features_depend_only_on_tokens_of_same_document():
    def extract_features(texts, row_index):
        row_indices, features, values = map(
            np.concatenate, zip(*NgramHasher().of(pa.array(texts)))
        )
        return sorted(
            zip(features[row_indices == row_index], values[row_indices == row_index])
        )

    baseline = extract_features(["to be, to be"], 0)
    assert (
        extract_features(["x " * 99_999, "or", "TO  be ,\nto Be", "not"], 2) == baseline
    )
    assert [value for _, value in baseline[-4:]] == pytest.approx([1, 2 / 5, 1 / 4, 0])
    assert len(baseline) == 3 + 3 + 3 + 4


def test_ftrl_update_matches_published_formula_and_weak_features_stay_zero():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=1)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1, 0.1]), label=1)
    assert optimizer.weights(*state) == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1), 0, 0]
    )


def test_training_is_independent_of_partitioning_and_handles_edge_case_rows(spark):
    rng = Random(1)
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 40)
                if doc_id % 2
                else f"{generate_text(rng, 1)} !! " * 30
            ),
        )
        for doc_id in range(200)
    ]
    docs_df = create_documents_df(spark, [*rows, *generate_edge_case_rows(rng)])
    edge_case_labels = [
        (1, 1),
        (3, None),
        (None, 0),
        (-1, 1),
        (900_001, 1),
        (900_001, 0),
        (777, 0),
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in range(100)), *edge_case_labels],
    )
    model = train_quality_model(docs_df, labels_df, max_examples=80)
    retrained_model = train_quality_model(
        docs_df.repartition(7), labels_df.repartition(2), max_examples=80
    )
    assert np.array_equal(retrained_model.weights, model.weights)
    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns
    scores = collect_sorted_tuples(scored_df.select("doc_id", "score"))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(100, 200)
    )
    assert dict(scores)[-1] == dict(scores)[-2]


def test_model_trained_without_labels_scores_one_half(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_tuples(
        model.score(create_documents_df(spark, [(1, "some words")])).select("score")
    ) == [(0.5,)]
    assert model.score(create_documents_df(spark, [])).collect() == []

"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training runs
on shards of the examples in parallel, and the optimizer states are averaged after each epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from lotstar.llm.arrays import iter_bounded_slices, flatten_bytes, find_run_offsets
from lotstar.llm.documents import key_documents, restore_with_results
from lotstar.llm.hashing import BASE, PrefixHashes, mix64
from lotstar.llm.steps import Batches, map_batches, make_arrow_udf, materialize_step
from lotstar.operators.sizing import repartition_small_input
from lotstar.sources.scratch import scratch_scope

_EXAMPLES_PER_SHARD = 2_500
_SLICE_BYTES = 120_000
# Byte classes: 0 for whitespace, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
_BYTE_CLASS_TABLE = np.array(
    [
        0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class NgramHasher:
    """Hash n-grams of up to `longest` words into sparse vectors with `bits`-bit feature indices.

    Runs of punctuation count as words. An n-gram's value is the square root of its relative frequency in the text.
    The hashed features are followed by a bias term and, for each n, the fraction of n-grams that duplicate an earlier
    one, which lets a model reject repetitive text even if its words were not seen in training.
    """

    bits: int = 18
    longest: int = 3

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1 + self.longest

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (row index, feature index, value) arrays in chunks, without splitting a text across chunks."""
        data, offsets = flatten_bytes(texts)
        for start, stop in iter_bounded_slices(offsets, _SLICE_BYTES):
            slice_offsets = offsets[start : stop + 1] - offsets[start]
            word_rows, word_hashes = _words(
                data[offsets[start] : offsets[stop]], slice_offsets
            )
            row_idx, feature_idx, values = map(
                np.concatenate,
                zip(*self._entries(word_rows, word_hashes, stop - start)),
            )
            yield start + row_idx, feature_idx, values

    def _entries(
        self, word_rows: np.ndarray, word_hashes: np.ndarray, texts: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        all_rows = np.arange(texts)
        bias_idx = 1 << self.bits
        yield all_rows, np.full(texts, bias_idx), np.ones(texts)
        ngram_hashes = word_hashes
        for n in range(1, self.longest + 1):
            ngram_rows = word_rows[n - 1 :]
            keys = ngram_rows << self.bits | (
                ngram_hashes >> np.uint64(64 - self.bits)
            ).view(np.int64)
            keys = np.sort(keys[ngram_rows == word_rows[: len(ngram_rows)]])
            offsets = find_run_offsets(keys)
            keys = keys[offsets[:-1]]
            counts = np.diff(offsets)
            row_idx = keys >> self.bits
            totals = np.maximum(np.bincount(row_idx, counts, texts), 1)
            yield row_idx, keys & (bias_idx - 1), np.sqrt(counts / totals[row_idx])
            yield all_rows, np.full(texts, bias_idx + n), np.bincount(
                row_idx, counts - 1, texts
            ) / totals
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(BASE) + word_hashes[n:]
            ) * np.uint64(BASE)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with L1 and L2 penalties and per-feature learning rates `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly zero where `abs(z) <= l1`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` (each feature's `z` accumulator and sum of squared gradients) in place with one example."""
        z = state[0, features]
        grad_sq_sum = state[1, features]
        weights = self.weights(z, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, features] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[1, features] = new_grad_sq_sum


@dataclass(frozen=True, eq=False)
class QualityModel:
    features: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, using only each row's full text and no shuffle.

        Null or empty text is scored on the bias term alone. An existing `score` column is replaced.
        """
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        score_udf = make_arrow_udf(
            docs.sparkSession,
            partial(_score_texts, self.features, weights_bc),
            "double",
        )
        return restore_with_results(
            key_documents(repartition_small_input(docs)), score=score_udf("text")
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    epochs: int = 3,
    features: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a binary text classifier on at most `max_examples` labelled documents, sampled by a hash of `doc_id`.

    Labels with a null id, a null value or no matching document are ignored. Multiple labels for a document are
    averaged, and if an id has multiple texts the lexicographically smallest is used. With no training examples, every
    score is 0.5. The model is independent of the input partitioning.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("double").alias("label")
    ).dropna()
    avg_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .withColumn("turn", xxhash64("doc_id"))
    )
    state = np.zeros((2, features.size), np.float32)
    with scratch_scope():
        sampled_labels = materialize_step(
            avg_labels.orderBy("turn").limit(max_examples)
        )
        num_shards = max(1, -(-sampled_labels.count() // _EXAMPLES_PER_SHARD))
        examples = materialize_step(
            key_documents(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("turn", "label")
            .agg(
                F.min("text").alias("text"),
                expr(f"int(pmod(turn, {num_shards})) AS shard"),
            )
            .repartitionById(num_shards, col("shard"))
            .sortWithinPartitions("turn")
        )
        for _ in range(epochs):
            state_bc = docs.sparkSession.sparkContext.broadcast(state)
            train_fn = partial(_train_shards, features, optimizer, state_bc)
            states_df = map_batches(examples, train_fn, "shard int, state binary")
            shard_states = [
                np.frombuffer(row.state, np.float32).reshape(2, -1)
                for row in sorted(states_df.collect())
            ]
            state = np.mean(shard_states or [state], axis=0)
            state_bc.unpersist()
    return QualityModel(features, optimizer.weights(*state))


def _train_shards(
    features: NgramHasher, optimizer: FtrlOptimizer, start: Broadcast, batches: Batches
) -> Batches:
    for shard, examples in groupby(_iter_examples(features, batches), itemgetter(0)):
        state = start.value.astype(np.float64)
        for _, *example in examples:
            optimizer.learn(state, *example)
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "state": [state.astype(np.float32).tobytes()],
            }
        )


def _iter_examples(
    features: NgramHasher, batches: Batches
) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """Yield (shard, distinct feature indices, feature values, label) for each example."""
    for batch in batches:
        shards = batch["shard"].to_pylist()
        labels = batch["label"].to_pylist()
        for row_idx, feature_idx, values in features.of(batch["text"]):
            keys, inverse = np.unique(
                row_idx * features.size + feature_idx, return_inverse=True
            )
            (row_idx, feature_idx), values = np.divmod(
                keys, features.size
            ), np.bincount(inverse, values)
            for start, stop in pairwise(find_run_offsets(row_idx)):
                yield shards[row_idx[start]], feature_idx[start:stop], values[
                    start:stop
                ], labels[row_idx[start]]


def _score_texts(
    features: NgramHasher, weights: Broadcast, texts: pa.Array
) -> pa.Array:
    logits = [
        np.bincount(row_idx - row_idx[0], weights.value[feature_idx] * values)
        for row_idx, feature_idx, values in features.of(texts)
    ]
    return pa.array(_sigmoid(np.concatenate([[], *logits])))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the row index and hash of each lowercased word."""
    byte_classes = _BYTE_CLASS_TABLE.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    hashes = np.empty(len(boundaries) - 1, np.uint64)
    for start, stop in iter_bounded_slices(boundaries, _SLICE_BYTES):
        bounds = boundaries[start : stop + 1]
        hashes[start:stop] = PrefixHashes(
            _LOWERCASE_TABLE.take(data[bounds[0] : bounds[-1]])
        ).of(bounds[:-1] - bounds[0], np.diff(bounds))
    is_word = byte_classes[boundaries[:-1]] > 0
    words_per_text = np.diff(np.searchsorted(boundaries[:-1][is_word], offsets))
    return np.repeat(np.arange(len(words_per_text)), words_per_text), mix64(
        hashes[is_word]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

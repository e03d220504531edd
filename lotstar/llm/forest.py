"""Approximate nearest neighbour search by cosine similarity (Bawa et al., "LSH Forest", 2005).

Each tree is a sorted array of random-hyperplane hashes, one per vector. A query descends each tree to its longest
matching prefix. All trees then ascend in lockstep, shortening the prefix one bit at a time, and new candidates are
scored exactly. The search stops once any vector closer than the current k-th best would have collided with the query
with the target probability, so the recall guarantee holds for any data distribution.

The forest is sharded by row and searched in two passes. The first pass collects a few candidates from each shard. Their
global k-th best score is a lower bound that lets every shard stop as early as an unsharded forest would.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lotstar.llm.arrays import (
    iter_bounded_slices,
    expand_runs,
    sizes_to_offsets,
    find_run_offsets,
)
from lotstar.llm.steps import Batches, map_batches, materialize_step
from lotstar.llm.vectors import IS_VALID_VECTOR, split_by_dimension, rescale_vectors

_BITS = 32
_QUERY_BATCH_SIZE = 64
_ENTRY_BATCH_SIZE = 2**20
_MIN_SHARD_ROWS = 256


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest configuration.

    `recall` is the minimum probability of finding each true neighbour. Each task holds one shard and one query block.
    """

    trees: int = 128
    recall: float = 0.95
    shard_rows: int = 32_768
    block_queries: int = 32_768
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours per query, excluding the embedding with the query's own id.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact
    cosine similarity in double precision. Ties are broken by ascending id.

    Rows are dropped if the id is null, or the vector is null, empty or zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector. Queries are only compared with vectors of the same
    dimension. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    index_df = materialize_step(_deduplicate_vectors(embeddings))
    query_df = materialize_step(_deduplicate_vectors(queries))
    num_rows = index_df.count()
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        -(-num_rows // settings.shard_rows),
        min(parallelism, num_rows // _MIN_SHARD_ROWS),
    )
    num_blocks = max(1, -(-query_df.count() // settings.block_queries))

    def search(bounded_queries: DataFrame) -> DataFrame:
        bucket_sql = "pmod(xxhash64(vec_id), {})".format
        replicate_sql = "explode(sequence(0, {} - 1))".format
        cells = index_df.selectExpr(
            "*",
            f"{bucket_sql(num_shards)} AS shard",
            f"{replicate_sql(num_blocks)} AS block",
        ).unionByName(
            bounded_queries.selectExpr(
                "*",
                f"{replicate_sql(num_shards)} AS shard",
                f"{bucket_sql(num_blocks)} AS block",
            ),
            allowMissingColumns=True,
        )
        cells = cells.repartitionById(
            num_shards * num_blocks, expr(f"int(shard * {num_blocks} + block)")
        )
        candidates = map_batches(
            cells,
            partial(_search_cell, k, settings),
            "query_id long, vec_id long, score double",
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
            f"rank <= {k}"
        )

    first_pass = search(query_df.withColumn("known", lit(1.0)))
    lower_bounds = materialize_step(
        first_pass.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS known"
        )
    )
    return search(query_df.join(lower_bounds, "vec_id", "left").fillna(-1.0, ["known"]))


class LshForest:
    """LSH index for one shard, stored as a single sorted array of keys: the tree index followed by the hash bits."""

    def __init__(self, rows: pa.RecordBatch, settings: ForestSettings):
        self._settings = settings
        self._ids = rows["vec_id"].to_numpy()
        self._vectors, self._norms = rescale_vectors(rows["embedding"])
        shape = (settings.trees, self._vectors.shape[1], _BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        keys = self._hash(self._vectors)
        self._rows = np.argsort(keys, axis=1).astype(np.int32)
        self._keys, self._rows = (
            np.take_along_axis(keys, self._rows, axis=1).ravel(),
            self._rows.ravel(),
        )

    def candidates(self, queries: pa.RecordBatch, k: int) -> np.ndarray:
        """Return a query-by-row matrix of cosine similarities, with -inf for rows that are not candidates.

        Each query gets at least `k` candidates, if available. Its `known` column is a lower bound on the k-th best
        similarity across all shards.
        """
        vectors, norms = rescale_vectors(queries["embedding"])
        keys = self._hash(vectors).T
        lower_bounds = queries["known"].to_numpy()
        depths = self._descend(keys)
        visited = queries["vec_id"].to_numpy()[:, None] == self._ids
        scores = np.full(visited.shape, -np.inf)
        top_scores = np.full((len(keys), k), -np.inf)
        is_active = np.ones(len(keys), bool)
        for depth in range(depths.max(), -1, -1):
            query_idx, row_idx = self._newly_met(
                keys, (depths >= depth) & is_active[:, None], depth, visited
            )
            offsets = find_run_offsets(query_idx)
            for query, rows in zip(
                query_idx[offsets[:-1]], np.split(row_idx, offsets[1:-1])
            ):
                cosines = (self._vectors[rows] * vectors[query]).sum(axis=1) / (
                    self._norms[rows] * norms[query]
                )
                scores[query, rows] = cosines
                top_scores[query] = np.partition(
                    np.concatenate([top_scores[query], cosines]), -k
                )[-k:]
            kth_scores = top_scores.min(axis=1)
            is_active &= np.isinf(kth_scores) | (
                self._meeting_chance(np.maximum(kth_scores, lower_bounds), depth)
                < self._settings.recall
            )
            if not is_active.any():
                break
        return scores

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top `k` candidates for each query."""
        scores = self.candidates(queries, k)
        cutoff_idx = max(len(self._ids) - k, 0)
        query_idx, row_idx = np.nonzero(
            np.isfinite(scores)
            & (scores >= np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None])
        )
        order = np.lexsort((self._ids[row_idx], -scores[query_idx, row_idx], query_idx))
        order = order[expand_runs(np.diff(find_run_offsets(query_idx)))[1] < k]
        query_idx = query_idx[order]
        row_idx = row_idx[order]
        columns = {
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": self._ids[row_idx],
            "score": scores[query_idx, row_idx],
        }
        return pa.record_batch(columns)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        hashes = np.stack(
            [np.packbits(vectors @ planes > 0).view(">u4") for planes in self._planes]
        )
        return np.arange(len(hashes))[:, None] << _BITS | hashes

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's longest prefix match length. The best match is always adjacent to its insertion point."""
        insert_idx = np.searchsorted(self._keys, keys)
        differing_bits = np.minimum(
            *(
                self._keys.take(insert_idx - offset, mode="clip") ^ keys
                for offset in (0, 1)
            )
        )
        return _BITS - np.frexp(differing_bits)[1]

    def _newly_met(
        self, keys: np.ndarray, active: np.ndarray, depth: int, visited: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query and row indices of unvisited pairs that share a `depth`-bit prefix in an active tree.

        Updates `visited` in place.
        """
        query_idx, tree_idx = np.nonzero(active)
        min_keys = keys[query_idx, tree_idx] >> _BITS - depth << _BITS - depth
        starts = np.searchsorted(self._keys, min_keys)
        sizes = np.searchsorted(self._keys, min_keys + (1 << _BITS - depth)) - starts
        previously_visited = visited.copy()
        for start, stop in iter_bounded_slices(
            sizes_to_offsets(sizes), _ENTRY_BATCH_SIZE
        ):
            range_idx, offset = expand_runs(sizes[start:stop])
            visited[
                query_idx[start + range_idx],
                self._rows[starts[start + range_idx] + offset],
            ] = True
        return np.divmod(
            np.flatnonzero(visited != previously_visited), visited.shape[1]
        )

    def _meeting_chance(self, cosines: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability of a `depth`-bit prefix collision in at least one tree, for each cosine similarity."""
        bit_collision_prob = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._settings.trees


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    valid_df = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        IS_VALID_VECTOR
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _search_cell(k: int, settings: ForestSettings, batches: Batches) -> Batches:
    batches = list(batches)
    for rows in split_by_dimension(pa.concat_batches(batches)) if batches else ():
        index_rows = rows.filter(rows["known"].is_null())
        queries = rows.filter(rows["known"].is_valid())
        if len(index_rows) and len(queries):
            forest = LshForest(index_rows, settings)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                yield forest.nearest(queries[start : start + _QUERY_BATCH_SIZE], k)

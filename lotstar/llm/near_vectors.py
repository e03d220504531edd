"""Near-duplicate embedding detection using Euclidean p-stable LSH, verified with exact cosine similarity.

Unit vectors with high cosine similarity are close in Euclidean distance, so quantized Gaussian projections usually hash
them to the same bucket (Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004). Only
bucket ids are shuffled for every table; full vectors are shuffled only to buckets that may yield new candidate pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lotstar.llm.arrays import flat_lists, to_list_array, find_run_offsets
from lotstar.llm.hashing import hash_rows
from lotstar.llm.steps import Batches, map_batches, materialize_step
from lotstar.llm.tiles import (
    assign_component_ids,
    in_tiles,
    find_min_reachable_nodes,
    rebatch_by_tile,
)
from lotstar.llm.vectors import IS_VALID_VECTOR, split_by_dimension, rescale_vectors
from lotstar.operators.joins import lookup
from lotstar.sources.scratch import scratch_scope

# Bucket width as a multiple of the maximum match distance. Values near this minimize the number of tables.
_WIDTH_IN_DISTANCES = 6
# Target fraction of vectors that collide with an unrelated vector in a single table.
_RANDOM_COLLISION_TARGET = 0.05
_MAX_PROJECTIONS = 24
_HASH_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class PStableLsh:
    """LSH with `tables` hash tables, each using `projections` random projections quantized into bins of size `width`."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def plan(cls, num_vectors: int, min_cosine: float, miss_rate: float) -> PStableLsh:
        """Choose enough projections to limit random collisions, then enough tables to meet `miss_rate`."""
        distance = math.sqrt(max(2 - 2 * min_cosine, 1e-6))
        width = _WIDTH_IN_DISTANCES * distance
        required_projections = math.log(
            _RANDOM_COLLISION_TARGET / max(num_vectors, 1)
        ) / math.log(_collision_probability(math.sqrt(2), width))
        projections = min(math.ceil(required_projections), _MAX_PROJECTIONS)
        recall_per_table = _collision_probability(distance, width) ** projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-recall_per_table)),
            projections,
            width,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        projection_matrix = rng.standard_normal(
            (unit_vectors.shape[1], self.tables * self.projections)
        )
        bins = np.floor(
            unit_vectors @ projection_matrix / self.width
            + rng.random(projection_matrix.shape[1])
        ).astype(np.int64)
        return hash_rows(
            bins.view(np.uint64).reshape(len(unit_vectors), self.tables, -1)
        ).view(np.int64)


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-4,
    block_rows: int = 512,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `min_cosine` and, if given, equal values in column `within`.

    Returns each row's `vec_id`, `n_links` (the number of other rows linked to it) and `component_id` (the smallest id
    in its connected component). Pairs below the threshold are never linked. A pair exactly at the threshold is missed
    with probability `miss_rate`, and more similar pairs far less often. Identical vectors are searched once, and large
    buckets are processed in blocks of `block_rows`.

    A row has no links if its id or `within` value is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    Other columns are ignored.
    """
    scope = col(within) if within else lit(0)
    rows = embeddings.select(
        col("vec_id").cast("long"), "embedding", scope.alias("scope")
    )
    is_valid = expr(f"scope IS NOT NULL AND {IS_VALID_VECTOR}")
    with scratch_scope():
        distinct_vectors = rows.filter(is_valid).groupBy("scope", "embedding")
        distinct_vectors = distinct_vectors.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        nodes = materialize_step(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        hashing = PStableLsh.plan(nodes.count(), min_cosine, miss_rate)
        links = materialize_step(
            _find_similarity_links(nodes, hashing, min_cosine, block_rows)
        )
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = link_counts.join(
            assign_component_ids(nodes, links.select("node", "parent")), "node"
        )
        result_exprs = [
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        ]
        groups = (
            nodes.join(components, "node", "left")
            .selectExpr("scope", "embedding", *result_exprs)
            .filter("n_links > 0")
        )
        groups = materialize_step(groups, lasting=True)
    masked_rows = rows.select(
        "vec_id", "scope", when(is_valid, col("embedding")).alias("embedding")
    )
    result_exprs = [
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ]
    return lookup(masked_rows, groups, ["scope", "embedding"], "left").selectExpr(
        "vec_id", *result_exprs
    )


def _find_similarity_links(
    nodes: DataFrame, hashing: PStableLsh, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return (`node`, `parent`) edges with partial `partners` counts that sum to each node's number of linked rows."""
    vectors = nodes.drop("first_id")
    hashed_schema = StructType(
        [*vectors.schema, StructField("codes", ArrayType(LongType()))]
    )
    vectors = materialize_step(
        map_batches(vectors, partial(_hash, hashing), hashed_schema)
    )
    entries = vectors.selectExpr("node", "scope", "posexplode(codes) AS (table, code)")
    members = _filter_candidate_buckets(
        entries.selectExpr("node", "table", "xxhash64(scope, table, code) AS bucket")
    )
    members = members.join(vectors, "node").withColumn(
        "earlier_codes", expr("slice(codes, 1, table)")
    )
    tiles = in_tiles(members.drop("scope", "codes", "table"), block_rows)
    return map_batches(
        tiles, partial(_link_tiles, min_cosine), "node long, parent long, partners long"
    )


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries and `size` of multi-member buckets, skipping those that duplicate an earlier table's bucket.

    Near-duplicates collide in most tables, but each pair is counted only in the first.
    """
    bucket_sizes = materialize_step(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = materialize_step(lookup(entries, bucket_sizes, ["bucket"]))
    fingerprint = expr(
        "struct(count(*) AS size, min(node) AS lowest, bit_xor(xxhash64(node)) AS digest) AS company"
    )
    distinct_buckets = (
        members.groupBy("bucket", "table").agg(fingerprint).groupBy("company")
    )
    distinct_buckets = materialize_step(
        distinct_buckets.agg(min_by("bucket", "table").alias("bucket")).select("bucket")
    )
    return lookup(members, distinct_buckets, ["bucket"], "left_semi")


def _hash(hashing: PStableLsh, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _HASH_BATCH_SIZE):
            for rows in split_by_dimension(batch[start : start + _HASH_BATCH_SIZE]):
                vectors, norms = rescale_vectors(rows["embedding"])
                codes = hashing.buckets(vectors / norms[:, None])
                offsets = np.arange(len(rows) + 1) * hashing.tables
                yield rows.append_column("codes", to_list_array(codes.ravel(), offsets))


def _link_tiles(min_cosine: float, batches: Batches) -> Batches:
    for batch in rebatch_by_tile(batches):
        for tiles in split_by_dimension(batch):
            one, other = _keep_first_collisions(
                tiles, *_find_similar_pairs(tiles, min_cosine)
            )
            nodes = tiles["node"].to_numpy()
            copies = tiles["copies"].to_numpy()
            link_counts = np.zeros(len(nodes), np.int64)
            np.add.at(
                link_counts,
                np.concatenate([one, other]),
                copies[np.concatenate([other, one])],
            )
            links = {
                "node": nodes,
                "parent": find_min_reachable_nodes(nodes, one, other),
                "partners": link_counts,
            }
            yield pa.record_batch(links).filter(link_counts > 0)


def _find_similar_pairs(
    tiles: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs in each tile, using one batched matrix multiplication per tile size."""
    vectors, norms = rescale_vectors(tiles["embedding"])
    sides = tiles["side"].to_numpy()
    offsets = find_run_offsets(tiles["tile"].to_numpy())
    pairs = []
    for size in np.unique(np.diff(offsets)):
        row_indices = offsets[:-1][np.diff(offsets) == size, None] + np.arange(size)
        tile_vectors = vectors[row_indices]
        tile_norms = norms[row_indices]
        cosines = (
            tile_vectors
            @ tile_vectors.transpose(0, 2, 1)
            / (tile_norms[:, :, None] * tile_norms[:, None, :])
        )
        tile, one, other = np.nonzero(np.triu(cosines >= min_cosine, 1))
        pairs.append((row_indices[tile, one], row_indices[tile, other]))
    one, other = map(np.concatenate, zip(*pairs))
    belongs_to_tile = sides[one] + sides[other] == 0
    return one[belongs_to_tile], other[belongs_to_tile]


def _keep_first_collisions(
    tiles: pa.RecordBatch, one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first table where it collides, which deduplicates pairs without a shuffle."""
    codes, offsets = flat_lists(tiles["earlier_codes"])
    num_earlier_tables = np.minimum(np.diff(offsets)[one], np.diff(offsets)[other])
    is_first = np.ones(len(one), bool)
    pending = np.arange(len(one))
    for table in range(num_earlier_tables.max(initial=0)):
        pending = pending[num_earlier_tables[pending] > table]
        has_collided = (
            codes[offsets[one[pending]] + table]
            == codes[offsets[other[pending]] + table]
        )
        is_first[pending[has_collided]] = False
        pending = pending[~has_collided]
    return one[is_first], other[is_first]


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that a single projection maps two points `distance` apart to the same bin."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.expm1(-(ratio**2) / 2) * math.sqrt(2 / math.pi) / ratio
    )

"""Pairwise comparison within arbitrarily large buckets using bounded-size tasks, and grouping of the matches.

A large bucket is hash-partitioned into blocks. Each pair of blocks forms a tile, so each pair of rows is compared once.
A task returns a spanning forest of its matches rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from lotstar.llm.arrays import iter_bounded_slices, sizes_to_offsets, find_run_offsets
from lotstar.llm.steps import Batches, materialize_step
from lotstar.operators.components import connected_components
from lotstar.operators.joins import lookup
from lotstar.session import shuffle_partitions

# Tiles are batched until the sum of their squared sizes reaches this limit.
_MAX_BATCH_COST = 250_000


def in_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Partition rows into tiles. Expects columns `node`, `bucket` and `size` (the bucket size, null if small).

    Two rows in a `tile` should be compared if their `side` values sum to zero.
    """
    num_blocks = f"ceil(coalesce(size, 1) / {block_size})"
    return _replicate_to_tiles(
        members,
        f"pmod(xxhash64(node), {num_blocks})",
        f"sequence(0L, {num_blocks} - 1)",
    )


def find_connecting_links(
    members: DataFrame, block_size: int, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return edges that give the same connected components as an all-pairs comparison within each `bucket`.

    `find_edges` returns the edges of a tiled DataFrame. The first pass compares rows only within each block. Each
    bucket is hashed differently, so this merges most of a large group of near-duplicates into the bucket's largest
    component. More edges within it would be redundant, so the second pass compares only the rows outside it with all
    other rows.
    """
    large_buckets = materialize_step(
        members.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(f"size > {block_size}")
    )
    block = f"pmod(xxhash64(bucket, node), ceil(coalesce(size, 1) / {block_size}))"
    edges = find_edges(
        _replicate_to_tiles(
            lookup(members, large_buckets, ["bucket"], "left"), block, "array(own)"
        )
    )
    if large_buckets.isEmpty():
        return edges
    components = connected_components(edges)
    large_bucket_rows = lookup(members, large_buckets, ["bucket"]).join(
        components, "node", "left"
    )
    large_bucket_rows = materialize_step(
        large_bucket_rows.withColumn("component", coalesce("component", "node"))
    )
    return find_edges(
        _tile_around_largest_component(large_bucket_rows, block_size)
    ).union(components)


def _tile_around_largest_component(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair of rows in a bucket, except pairs within its largest `component`."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest = materialize_step(
        component_sizes.groupBy("bucket").agg(
            F.max(struct("count", "component")).alias("core")
        )
    )
    blocks_inside = f"ceil(core.count / {block_size})"
    blocks_outside = f"ceil((size - core.count) / {block_size})"
    own_block = f"if(component = core.component, {blocks_outside} + pmod(xxhash64(node), {blocks_inside}), pmod(xxhash64(node), {blocks_outside}))"
    other_blocks = f"sequence(0L, {blocks_outside} + if(component = core.component, 0, {blocks_inside}) - 1)"
    return _replicate_to_tiles(
        lookup(members, largest, ["bucket"]).filter("size > core.count"),
        own_block,
        other_blocks,
    ).drop("component", "core")


def _replicate_to_tiles(
    members: DataFrame, own_block: str, other_blocks: str
) -> DataFrame:
    """Replicate each row to every tile that pairs `own_block` with a block in the `other_blocks` array."""
    replicated = members.selectExpr("*", f"{own_block} AS own").selectExpr(
        "*", f"explode({other_blocks}) AS other"
    )
    tile = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    tiled = replicated.selectExpr("*", tile, "tinyint(sign(own - other)) AS side").drop(
        "bucket", "size", "own", "other"
    )
    return tiled.repartition(
        shuffle_partitions(members.sparkSession), "tile"
    ).sortWithinPartitions("tile")


def rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch a task's input so that each batch contains complete tiles and has a bounded cost."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(batch["tile"].to_numpy())[:-1]
        for first, stop in iter_bounded_slices(
            sizes_to_offsets(np.diff(offsets) ** 2), _MAX_BATCH_COST
        ):
            yield batch[offsets[first] : offsets[stop]]
        pending = [batch[start:] for start in offsets[-1:]]
    yield from pending


def find_min_reachable_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each entry of `nodes`. Edge endpoints `src` and `dst` index into it."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    root = np.arange(len(unique_nodes))
    src, dst = inverse[src], inverse[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        src, dst = root[src], root[dst]
    return unique_nodes[root[inverse]]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component_id`, the minimum `first_id` in its connected component."""
    members = materialize_step(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = materialize_step(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return lookup(members, component_ids, ["component"]).select("node", "component_id")

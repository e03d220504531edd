"""SimHash near-duplicate detection with an inverted index on byte positions and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. Each (position, byte) has a
posting list. Pairs that share at least 8 - d lists become candidates and are verified by their exact Hamming distance.

Global posting lists would each hold 1/256 of the corpus, so the index is partitioned by a pair's first few matching
bytes (more for a larger corpus), and each partition counts matches at the later positions. This does not reduce recall.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from lotstar.llm.arrays import expand_runs, pairs_in_runs, find_run_offsets
from lotstar.llm.documents import DOCUMENT_KEY, key_documents
from lotstar.llm.steps import Batches, map_batches, make_arrow_udf, materialize_step
from lotstar.llm.tiles import (
    assign_component_ids,
    find_connecting_links,
    find_min_reachable_nodes,
    rebatch_by_tile,
)
from lotstar.operators.joins import lookup
from lotstar.operators.sizing import repartition_small_input
from lotstar.sources.scratch import scratch_scope

_SEED = 42
_FINGERPRINT_BYTES = 8
_BLOCK_ROWS = 256
_SLICE_BYTES = 2**18
_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of a text: a bit is 1 if it is set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. A text
    with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 8 * _FINGERPRINT_BYTES)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance` (0 to 7).

    Returns `doc_id`, `variant` (a hash of the text), `fingerprint` and `component_id` (the smallest id in the group)
    for every input row, including duplicates. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Long texts are processed in chunks. Rows with a null id are not linked and get a null `component_id`. Other
    columns are ignored. Fingerprints are deduplicated before the search.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 1}."
        )
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    with scratch_scope():
        texts = key_documents(repartition_small_input(docs))
        fingerprints = materialize_step(
            texts.select(
                *DOCUMENT_KEY, fingerprint_udf(expr("binary(text)")).alias("node")
            ),
            lasting=True,
        )
        nodes = materialize_step(
            fingerprints.filter("doc_id IS NOT NULL")
            .groupBy("node")
            .agg(F.min("doc_id").alias("first_id"))
        )
        components = nodes.join(
            assign_component_ids(nodes, link_similar_fingerprints(nodes, max_distance)),
            "node",
            "left",
        )
        components = materialize_step(
            components.selectExpr(
                "node", "coalesce(component_id, first_id) AS smallest"
            ),
            lasting=True,
        )
    output_exprs = [
        "node AS fingerprint",
        "if(doc_id IS NULL, NULL, smallest) AS component_id",
    ]
    return lookup(fingerprints, components, ["node"], "left").selectExpr(
        *DOCUMENT_KEY, *output_exprs
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest id from each `group_by_simhash` component, plus all rows with a null id."""
    min_id_docs = group_by_simhash(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    canonical_keys = materialize_step(
        min_id_docs.groupBy("doc_id", "fingerprint").agg(
            F.min("variant").alias("variant")
        )
    )
    canonical_docs = lookup(
        key_documents(docs).drop("text"),
        canonical_keys.drop("fingerprint"),
        DOCUMENT_KEY,
        "left_semi",
    )
    return (
        canonical_docs.dropDuplicates(list(DOCUMENT_KEY))
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, num_key_bytes: int | None = None
) -> DataFrame:
    """Return edges that produce the same connected components as linking all pairs within `max_distance`.

    The `node` column holds distinct fingerprints. `num_key_bytes` is the number of fingerprint bytes in the index's
    partition key. The default is large enough that posting lists average less than one entry.
    """
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance
    num_key_bytes = min(
        min_matching_bytes,
        num_key_bytes or max(2, int(math.log(max(nodes.count(), 1), 256))),
    )
    bucket_keys_sql = ", ".join(
        f"struct(xxhash64({i}, node & {_byte_mask(positions)}L), tinyint({positions[-1]}))"
        for i, positions in enumerate(
            combinations(range(max_distance + num_key_bytes), num_key_bytes)
        )
    )
    index_entries = nodes.selectExpr(
        "node", f"inline(array({bucket_keys_sql})) AS (bucket, last_position)"
    )
    link_fn = partial(_link_tiles, max_distance, min_matching_bytes - num_key_bytes)
    return find_connecting_links(
        index_entries,
        _BLOCK_ROWS,
        lambda tiles: map_batches(tiles, link_fn, "node long, parent long"),
    )


def _link_tiles(max_distance: int, needed: int, batches: Batches) -> Batches:
    for batch in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        sides = batch["side"].to_numpy()
        left, right = _count_filter(batch, needed)
        hamming_distance = np.bitwise_count(
            (nodes[left] ^ nodes[right]).view(np.uint64)
        )
        is_edge = (hamming_distance <= max_distance) & (sides[left] + sides[right] == 0)
        parents = find_min_reachable_nodes(nodes, left[is_edge], right[is_edge])
        yield pa.record_batch(
            {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
        )


def _count_filter(batch: pa.RecordBatch, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices that share at least `needed` posting lists within their tile."""
    offsets = find_run_offsets(batch["tile"].to_numpy())
    if not needed:
        return pairs_in_runs(offsets)
    tile_sizes = np.diff(offsets)
    tile_idx, _ = expand_runs(tile_sizes)
    last_positions = batch["last_position"].to_numpy()
    row_idx, byte_offset = expand_runs(
        (_FINGERPRINT_BYTES - 1 - last_positions) * (tile_sizes[tile_idx] > 1)
    )
    position = last_positions[row_idx] + 1 + byte_offset
    posting_keys = (tile_idx[row_idx] * _FINGERPRINT_BYTES + position) << 8 | (
        batch["node"].to_numpy()[row_idx] >> 8 * position
    ) & 0xFF
    order = np.argsort(posting_keys, kind="stable")
    left, right = pairs_in_runs(find_run_offsets(posting_keys[order]))
    pair_keys = np.sort(row_idx[order][left] * len(tile_idx) + row_idx[order][right])
    pair_offsets = find_run_offsets(pair_keys)
    return np.divmod(
        pair_keys[pair_offsets[:-1][np.diff(pair_offsets) >= needed]], len(tile_idx)
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)),
        "little",
        signed=True,
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _SLICE_BYTES)
        stop = separator.end() if separator else len(text)
        words, start = words + text[start:stop].lower().split(), stop
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])

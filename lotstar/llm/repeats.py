"""Exact substring deduplication with suffix arrays: remove long byte strings that also occur in an earlier document.

A suffix array of the whole corpus would be many times its size, so only candidate duplicate suffixes are shuffled:

1. Emit the anchors of each text's windows (see `fragments`) and find those shared with other documents.
2. Partition the fragments with a shared anchor into buckets by anchor, and sort their suffixes (see `suffix_sort`).
3. Join the duplicate windows back to their documents as spans, then merge and remove them.

Each task deduplicates locally before the shuffle, so even a passage found in a third of all documents sends only one
record per block of text to its bucket. To avoid skew, a hot anchor (one with many distinct fragments) has its fragments
split into single windows, which are distributed across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, length, sort_array

from lotstar.llm.arrays import (
    iter_bounded_slices,
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
)
from lotstar.llm.documents import (
    DOCUMENT_KEY,
    key_documents,
    join_findings,
    restore_with_results,
)
from lotstar.llm.fragments import (
    SPAN_DTYPE,
    Fragmenter,
    find_first_occurrences,
    anchor_signatures,
)
from lotstar.llm.hashing import mix64
from lotstar.llm.parcels import (
    PARCEL_SCHEMA,
    partition_by_bucket,
    serialize_by_bucket,
    deserialize_records,
)
from lotstar.llm.steps import Batches, map_batches, materialize_step
from lotstar.operators.sizing import repartition_small_input
from lotstar.session import shuffle_partitions
from lotstar.sources.scratch import scratch_scope

_REPORT_DTYPE = np.dtype(
    [("signature", "i4"), ("doc_id", "i8"), ("fragments", "i4"), ("shared", "?")]
)
_MATCH_DTYPE = np.dtype([("signature", "i4"), ("doc_id", "i8")])
_HOT_SIGNATURE_DTYPE = np.dtype([("signature", "i4")])
# Bytes a task buffers before deduplicating locally and emitting the remaining records.
_BLOCK_BYTES = 16 * 2**20
# An anchor is hot if it has over 1/8 of its bucket's fragments, so a bucket has at most seven hot anchors.
_HOT_SIGNATURE_SHARE = 1 / 8
_HOT_SIGNATURE_MIN_COUNT = 256

_MERGED_SPANS_SQL = """zip_with(
    filter(starts, (start, i) -> i = 0 OR start > get(stops, i - 1)),
    filter(stops, (stop, i) -> i = size(stops) - 1 OR stop < get(starts, i + 1)),
    (start, stop) -> named_struct('start', start, 'stop', stop))"""
_RETAINED_BYTES_SQL = """binary(array_join(zip_with(
    array_prepend(spans.stop, 0), array_append(spans.start, length(bytes)),
    (start, stop) -> string(substring(bytes, start + 1, stop - start))), ''))"""


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    bucket_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns every row with `spans`, the maximal removed byte ranges (zero-based `start`, exclusive `stop`), and `kept`,
    the remaining bytes. With `whole_characters`, partially covered characters are also removed, so `kept` is valid
    UTF-8. One sort task runs per `bucket_bytes` of the corpus and needs up to ten times that much memory.

    Substrings are matched against the original input and never cross document boundaries. Duplicates within a document,
    or between rows with the same id, are retained. Null text is treated as empty. Rows with a null id are excluded from
    matching. Texts are hashed in chunks, so any length is supported. Existing `spans` and `kept` columns are replaced.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    df = key_documents(repartition_small_input(docs)).selectExpr(
        *DOCUMENT_KEY, "binary(text) AS bytes", "row"
    )
    texts = df.filter(f"doc_id IS NOT NULL AND length(bytes) >= {min_bytes}").drop(
        "row"
    )
    with scratch_scope():
        duplicate_spans = materialize_step(
            _merge_spans(
                _find_repeated_spans(texts, Fragmenter(min_bytes), bucket_bytes)
            ),
            lasting=True,
        )
    df = join_findings(df, duplicate_spans).selectExpr(
        "row", "binary(text) AS bytes", "coalesce(spans, array()) AS spans"
    )
    if whole_characters:
        starts_sql = _align_to_char_boundaries("spans.start", -1)
        stops_sql = _align_to_char_boundaries("spans.stop", 1)
        df = _merge_spans(
            df.selectExpr(
                "row", "bytes", f"{starts_sql} AS starts", f"{stops_sql} AS stops"
            )
        )
    return restore_with_results(df, spans=col("spans"), kept=expr(_RETAINED_BYTES_SQL))


def _find_repeated_spans(
    texts: DataFrame, fragmenter: Fragmenter, bucket_bytes: int
) -> DataFrame:
    """Return independently sorted span `starts` and `stops` for each document with duplicates. Spans may overlap."""
    spark = texts.sparkSession
    corpus_bytes = texts.agg(F.sum(length("bytes"))).first()[0] or 0
    buckets = max(shuffle_partitions(spark), -(-corpus_bytes // bucket_bytes))

    reports = map_batches(
        _sort_texts(texts), partial(_report_anchors, fragmenter, buckets), PARCEL_SCHEMA
    )
    matches = map_batches(
        partition_by_bucket(reports, buckets),
        partial(_emit_signature_matches, buckets),
        PARCEL_SCHEMA,
    )
    shared_signatures = materialize_step(
        map_batches(
            partition_by_bucket(matches, buckets),
            _group_signature_matches,
            "doc_id long, shared array<int>",
        )
    )
    hot_signatures = [
        signature
        for row in shared_signatures.filter("doc_id IS NULL").collect()
        for signature in row.shared
    ]

    emit_fn = partial(
        _emit_fragments,
        fragmenter,
        buckets,
        spark.sparkContext.broadcast(np.array(hot_signatures, np.int32)),
    )
    fragments = map_batches(
        _sort_texts(texts.join(shared_signatures, "doc_id")), emit_fn, PARCEL_SCHEMA
    )
    schema = "doc_id long, variant int, start int, stop int"
    spans = map_batches(
        partition_by_bucket(fragments, buckets),
        partial(_find_spans, fragmenter),
        schema,
    )
    agg_exprs = [
        sort_array(collect_list(col_name)).alias(f"{col_name}s")
        for col_name in ("start", "stop")
    ]
    return spans.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(*agg_exprs)


def _sort_texts(texts: DataFrame) -> DataFrame:
    """Sort within partitions to keep retries deterministic, since a duplicate's target bucket depends on row order."""
    return texts.sortWithinPartitions(*DOCUMENT_KEY)


def _merge_spans(df: DataFrame) -> DataFrame:
    return df.withColumn("spans", expr(_MERGED_SPANS_SQL)).drop("starts", "stops")


def _align_to_char_boundaries(positions_sql: str, direction: int) -> str:
    """Build SQL that moves byte positions off UTF-8 continuation bytes (at most three per character)."""
    step_sql = f"(p, turn) -> if(p > 0 AND substring(bytes, p + 1, 1) BETWEEN X'80' AND X'BF', p + {direction}, p)"
    return f"transform({positions_sql}, position -> aggregate(array(1, 2, 3), position, {step_sql}))"


def _report_anchors(fragmenter: Fragmenter, buckets: int, batches: Batches) -> Batches:
    """Emit one report per block to each anchor's bucket. Its other documents are known matches, routed by `doc_id`."""
    anchor_chunks = (
        (runs.anchor, batch["doc_id"].to_numpy()[runs.row], runs.content_hash)
        for batch in batches
        for runs in fragmenter.runs(batch["bytes"])
    )
    for anchors, doc_ids, content_hashes in _concat_into_blocks(anchor_chunks):
        is_distinct = np.zeros(len(anchors), np.int32)
        content_order = np.argsort(content_hashes)
        is_distinct[
            content_order[find_run_offsets(content_hashes[content_order])[:-1]]
        ] = 1
        order = np.argsort(anchors)
        offsets = find_run_offsets(anchors[order])
        first_idx = order[offsets[:-1]]
        is_other_doc = doc_ids[order] != np.repeat(doc_ids[first_idx], np.diff(offsets))

        reports = np.zeros(len(anchors), _REPORT_DTYPE)
        reports["signature"], reports["doc_id"] = anchor_signatures(anchors), doc_ids
        reports["fragments"][first_idx] = np.add.reduceat(
            is_distinct[order], offsets[:-1]
        )
        reports["shared"][order] = is_other_doc
        should_emit = reports["shared"].copy()
        partition_keys = mix64(doc_ids.view(np.uint64))
        reports["shared"][first_idx] = np.logical_or.reduceat(
            is_other_doc, offsets[:-1]
        )
        should_emit[first_idx], partition_keys[first_idx] = True, anchors[first_idx]
        yield serialize_by_bucket(
            reports[should_emit], _assign_buckets(partition_keys[should_emit], buckets)
        )


def _emit_signature_matches(buckets: int, batches: Batches) -> Batches:
    """Emit the hot signatures, then the shared signatures bucketed by `doc_id`."""
    reports = deserialize_records(list(batches), _REPORT_DTYPE)
    if not len(reports):
        return
    order = np.argsort(reports["signature"])
    offsets = find_run_offsets(reports["signature"][order])
    fragment_counts = np.add.reduceat(
        reports["fragments"][order], offsets[:-1], dtype=np.int64
    )
    hot_idx = order[
        offsets[:-1][
            fragment_counts
            > max(
                _HOT_SIGNATURE_MIN_COUNT, _HOT_SIGNATURE_SHARE * fragment_counts.sum()
            )
        ]
    ]
    yield serialize_by_bucket(
        reports["signature"][hot_idx].view(_HOT_SIGNATURE_DTYPE),
        reports["signature"][hot_idx] % buckets,
    )
    group_sizes = np.diff(offsets)
    reports["shared"][order[np.repeat(group_sizes > 1, group_sizes)]] = True
    matches = reports[list(_MATCH_DTYPE.names)][reports["shared"]].astype(_MATCH_DTYPE)
    yield serialize_by_bucket(
        matches, _assign_buckets(mix64(matches["doc_id"].view(np.uint64)), buckets)
    )


def _group_signature_matches(batches: Batches) -> Batches:
    """Yield one row of shared signatures per document, plus a row with a null `doc_id` for any hot signatures."""
    serialized = list(batches)
    matches = deserialize_records(serialized, _MATCH_DTYPE)
    hot_signatures = deserialize_records(serialized, _HOT_SIGNATURE_DTYPE)["signature"]
    matches = matches[np.argsort(matches["doc_id"])]
    offsets = find_run_offsets(matches["doc_id"])
    shared_signatures = to_list_array(matches["signature"], offsets)
    yield pa.record_batch(
        {"doc_id": matches["doc_id"][offsets[:-1]], "shared": shared_signatures}
    )
    if len(hot_signatures):
        yield pa.record_batch(
            {
                "doc_id": pa.nulls(1, pa.int64()),
                "shared": pa.array([hot_signatures], shared_signatures.type),
            }
        )


def _emit_fragments(
    fragmenter: Fragmenter, buckets: int, crowded: Broadcast, batches: Batches
) -> Batches:
    def emit_block(
        fragments: np.ndarray, anchors: np.ndarray, is_hot: np.ndarray
    ) -> Batches:
        is_duplicate = (
            fragments["doc_id"] > fragments["doc_id"][find_first_occurrences(fragments)]
        )
        duplicate_spans = _merge_adjacent_spans(
            fragmenter.spans(
                fragments[is_duplicate], 0, fragments["windows"][is_duplicate]
            )
        )
        yield serialize_by_bucket(
            duplicate_spans,
            _assign_buckets(mix64(duplicate_spans["doc_id"].view(np.uint64)), buckets),
        )
        is_unsplit = ~is_duplicate & ~is_hot
        yield serialize_by_bucket(
            fragments[is_unsplit], _assign_buckets(anchors[is_unsplit], buckets)
        )
        hot_fragments = fragments[~is_duplicate & is_hot]
        for start, stop in iter_bounded_slices(
            sizes_to_offsets(hot_fragments["windows"]),
            _BLOCK_BYTES // hot_fragments.itemsize,
        ):
            windows, hashes = fragmenter.single_windows(hot_fragments[start:stop])
            yield from emit_block(windows, hashes, np.zeros(len(windows), bool))

    for fragments, anchors in _concat_into_blocks(
        _iter_shared_fragments(fragmenter, batches)
    ):
        yield from emit_block(
            fragments, anchors, np.isin(fragments["signature"], crowded.value)
        )


def _iter_shared_fragments(
    fragmenter: Fragmenter, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        shared_signatures = np.sort(batch["shared"].flatten().to_numpy())
        for runs in fragmenter.runs(batch["bytes"]):
            signatures = anchor_signatures(runs.anchor)
            shared_idx = np.flatnonzero(
                shared_signatures.take(
                    np.searchsorted(shared_signatures, signatures), mode="clip"
                )
                == signatures
            )
            yield fragmenter.cut(runs, shared_idx, doc_ids, variants), runs.anchor[
                shared_idx
            ]


def _find_spans(fragmenter: Fragmenter, batches: Batches) -> Batches:
    serialized = list(batches)
    for spans in (
        deserialize_records(serialized, SPAN_DTYPE),
        *fragmenter.repeated_spans(deserialize_records(serialized, fragmenter.dtype)),
    ):
        yield pa.record_batch({name: spans[name] for name in SPAN_DTYPE.names})


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge spans that extend the previous span, such as consecutive fragments of a duplicated passage."""
    prev, curr = spans[:-1], spans[1:]
    extends_prev = (curr["doc_id"] == prev["doc_id"]) & (
        curr["variant"] == prev["variant"]
    )
    extends_prev &= (prev["start"] <= curr["start"]) & (curr["start"] <= prev["stop"])
    extends_prev &= prev["stop"] <= curr["stop"]
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = ~extends_prev
    merged = spans[is_boundary[:-1]]
    merged["stop"] = spans["stop"][is_boundary[1:]]
    return merged


def _concat_into_blocks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of parallel arrays into blocks of about `_BLOCK_BYTES`."""
    buffer, buffer_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffer_bytes += sum(array.nbytes for array in chunk)
        if buffer_bytes >= _BLOCK_BYTES:
            block, buffer, buffer_bytes = (
                [np.concatenate(arrays) for arrays in zip(*buffer)],
                [],
                0,
            )
            yield block
    if buffer_bytes:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )

"""Split texts into fragments so that identical windows always fall in fragments with the same anchor.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer: the smallest hash among its
substrings of half that length, which depends only on the window's content. Adjacent windows usually share an anchor,
and each run of such windows forms one fragment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lotstar.llm.arrays import (
    iter_bounded_slices,
    expand_runs,
    flatten_bytes,
    find_run_offsets,
)
from lotstar.llm.hashing import PrefixHashes, hash_rows, mix64
from lotstar.llm.suffix_sort import sort_suffixes

SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("stop", "i4")]
)

# Hash texts and sort suffixes in chunks that fit in the CPU cache.
_HASH_SLICE_BYTES = 60_000
_SORT_BATCH_SIZE = 4_000


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor, within one chunk (`data`) of a batch of texts."""

    data: np.ndarray
    position: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content_hash: np.ndarray


class Fragmenter:
    """Builds and compares fragments for a fixed window size."""

    def __init__(self, window_bytes: int):
        self.window_bytes = window_bytes
        self.anchor_bytes = (window_bytes + 1) // 2
        self.most_windows = window_bytes - self.anchor_bytes + 1
        self.width = -(-(window_bytes + self.most_windows - 1) // 8) * 8
        location_fields = [("doc_id", "i8"), ("variant", "i4"), ("start", "i4")]
        self.dtype = np.dtype(
            [
                ("signature", "i4"),
                *location_fields,
                ("windows", "i4"),
                ("text", "u1", self.width),
            ]
        )

    def runs(self, texts: pa.Array) -> Iterator[AnchorRuns]:
        """Yield anchor runs that cover every window of every text exactly once."""
        data, offsets = flatten_bytes(texts)
        for chunk_start in range(
            0, len(data) - self.window_bytes + 1, _HASH_SLICE_BYTES
        ):
            chunk = data[
                chunk_start : chunk_start + _HASH_SLICE_BYTES + self.window_bytes - 1
            ]
            hashes = PrefixHashes(chunk)
            anchors = _sliding_minimum(
                hashes.windows(self.anchor_bytes), self.most_windows
            )
            text_starts = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start, chunk_start + len(anchors)]
                        )
                    )
                ]
                - chunk_start
            )
            boundaries = np.sort(
                np.concatenate([find_run_offsets(anchors), text_starts]), kind="stable"
            )
            rows = np.searchsorted(offsets, chunk_start + boundaries[:-1], "right") - 1
            stops = np.minimum(
                boundaries[1:], offsets[rows + 1] - chunk_start - self.window_bytes + 1
            )
            run_idx, split_idx = expand_runs(
                -(-np.maximum(stops - boundaries[:-1], 0) // self.most_windows)
            )
            position = boundaries[run_idx] + split_idx * self.most_windows
            window_counts = np.minimum(stops[run_idx] - position, self.most_windows)
            content_hash = hashes.of(position, window_counts + self.window_bytes - 1)
            start = chunk_start + position - offsets[rows[run_idx]]
            yield AnchorRuns(
                chunk,
                position,
                rows[run_idx],
                start,
                window_counts,
                mix64(anchors[position]),
                content_hash,
            )

    def cut(
        self,
        runs: AnchorRuns,
        run_idx: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
    ) -> np.ndarray:
        """Build fragment records, including the text bytes, for the runs selected by `run_idx`."""
        fragments = np.empty(len(run_idx), self.dtype)
        fragments["signature"] = anchor_signatures(runs.anchor[run_idx])
        fragments["doc_id"], fragments["variant"] = (
            doc_ids[runs.row[run_idx]],
            variants[runs.row[run_idx]],
        )
        fragments["start"], fragments["windows"] = (
            runs.start[run_idx],
            runs.windows[run_idx],
        )
        padded = sliding_window_view(
            np.concatenate([runs.data, np.zeros(self.width, np.uint8)]), self.width
        )
        content_mask = (
            np.arange(self.width)
            < (runs.windows[run_idx] + self.window_bytes - 1)[:, None]
        )
        fragments["text"] = padded[runs.position[run_idx]] * content_mask
        return fragments

    def single_windows(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode into one fragment per window. Returns the fragments and their anchors, which hash the full window."""
        fragment_idx, window_idx = expand_runs(fragments["windows"])
        exploded = fragments[fragment_idx]
        exploded["start"] += window_idx
        exploded["windows"], exploded["text"] = 1, 0
        windows = sliding_window_view(fragments["text"], self.window_bytes, axis=1)
        exploded["text"][:, : self.window_bytes] = windows[fragment_idx, window_idx]
        anchors = hash_rows(_words(exploded))
        exploded["signature"] = anchor_signatures(anchors)
        return exploded, anchors

    def spans(
        self, fragments: np.ndarray, start: np.ndarray | int, stop: np.ndarray
    ) -> np.ndarray:
        """Return the byte span covered by windows [`start`, `stop`) of each fragment."""
        spans = np.empty(len(fragments), SPAN_DTYPE)
        spans["doc_id"], spans["variant"] = fragments["doc_id"], fragments["variant"]
        spans["start"] = fragments["start"] + start
        spans["stop"] = fragments["start"] + stop + self.window_bytes - 1
        return spans

    def repeated_spans(self, fragments: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the spans of duplicate windows: those that also occur in `fragments` under a smaller document id."""
        order = np.argsort(fragments["signature"])
        offsets = find_run_offsets(fragments["signature"][order])
        for start, stop in iter_bounded_slices(offsets, _SORT_BATCH_SIZE):
            chunk = fragments[order[offsets[start] : offsets[stop]]]
            first_idx = find_first_occurrences(chunk)
            unique_idx, inverse_idx = np.unique(first_idx, return_inverse=True)
            duplicate_mask = self._repeated_windows(chunk[unique_idx])[inverse_idx]
            is_copy = chunk["doc_id"] > chunk["doc_id"][first_idx]
            duplicate_mask[is_copy] = (
                np.arange(self.most_windows) < chunk["windows"][is_copy, None]
            )
            fragment_idx, boundaries = np.nonzero(
                np.diff(duplicate_mask, prepend=False, append=False)
            )
            yield self.spans(
                chunk[fragment_idx[::2]], boundaries[::2], boundaries[1::2]
            )

    def _repeated_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Return a fragment-by-window mask of duplicate windows.

        Identical windows are adjacent in the suffix array. In each group, all but those with the smallest document id
        are duplicates.
        """
        data = fragments["text"].ravel()
        fragment_idx, window_idx = expand_runs(fragments["windows"])
        starts = fragment_idx * self.width + window_idx
        buckets = fragments["signature"][fragment_idx].astype(np.int64)
        for position in range(min(4, self.window_bytes)):
            buckets = buckets << 8 | data[starts + position]
        suffixes, lcp = sort_suffixes(data, starts, buckets, self.window_bytes)
        fragment_idx, window_idx = np.divmod(suffixes, self.width)
        doc_ids = fragments["doc_id"][fragment_idx]
        is_group_start = lcp < self.window_bytes
        duplicate_mask = np.zeros((len(fragments), self.most_windows), bool)
        duplicate_mask[fragment_idx, window_idx] = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        return duplicate_mask


def anchor_signatures(anchors: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each anchor, which are sent through the shuffle. The high 32 bits select the bucket."""
    return anchors.astype(np.uint32).view(np.int32)


def find_first_occurrences(fragments: np.ndarray) -> np.ndarray:
    """Return, for each fragment, the index of the byte-identical fragment with the smallest document id."""
    words = _words(fragments)
    order = np.lexsort((fragments["doc_id"], hash_rows(words)))
    offsets = find_run_offsets(words[order], fragments["windows"][order])
    first_idx = np.empty(len(fragments), np.int64)
    first_idx[order] = np.repeat(order[offsets[:-1]], np.diff(offsets))
    return first_idx


def _words(fragments: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fragments["text"]).view(np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

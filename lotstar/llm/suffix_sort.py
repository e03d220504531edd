"""Suffix sorting using mergesort with logarithmic-time comparisons.

Two suffixes are compared by finding their longest common prefix (LCP) with a binary search over prefix hashes, then
comparing the next byte. The order is verified against the raw bytes, so hash collisions only affect running time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotstar.llm.arrays import expand_runs, find_run_offsets
from lotstar.llm.hashing import BASE, PrefixHashes

type Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_ids: np.ndarray,
    depth: int,
    hash_base: int = BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of at least `depth` bytes by bucket, then by their first `depth` bytes.

    Returns the suffix array and each entry's LCP length with the previous entry in its bucket, capped at `depth`.
    """
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.diff(find_run_offsets(bucket_ids[order]))
    bucket_idx, pos_in_bucket = expand_runs(bucket_sizes)
    non_first_idx = np.flatnonzero(pos_in_bucket)
    exact_lcp_fn = partial(_common_prefix_by_comparison, data, depth)
    for lcp_fn in (
        partial(_common_prefix_by_hash, PrefixHashes(data, hash_base), depth),
        exact_lcp_fn,
    ):
        suffixes = _mergesort(
            data, starts[order], pos_in_bucket, bucket_sizes[bucket_idx], depth, lcp_fn
        )
        prev = suffixes[non_first_idx - 1]
        curr = suffixes[non_first_idx]
        lcp = exact_lcp_fn(prev, curr)
        if not _precedes(data, curr, prev, lcp, depth).any():
            break
    lcp_array = np.zeros(len(starts), np.int64)
    lcp_array[non_first_idx] = lcp
    return suffixes, lcp_array


def _mergesort(
    data: np.ndarray,
    suffixes: np.ndarray,
    pos_in_bucket: np.ndarray,
    bucket_size: np.ndarray,
    depth: int,
    lcp_fn: Extension,
) -> np.ndarray:
    """Sort all buckets with a vectorized bottom-up mergesort. `pos_in_bucket` and `bucket_size` are given per entry.

    Each merge places the right run's entries by binary search in the left run, which then fills the remaining slots.
    """
    width = 1
    while width < bucket_size.max(initial=0):
        in_right_run = (pos_in_bucket & width) > 0
        right_idx = np.flatnonzero(in_right_run)
        run_start = right_idx - pos_in_bucket[right_idx] % width
        low, high = run_start - width, run_start.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            targets = suffixes[right_idx[active]]
            pivots = suffixes[mid]
            is_less = _precedes(data, targets, pivots, lcp_fn(targets, pivots), depth)
            high[active[is_less]] = mid[is_less]
            low[active[~is_less]] = mid[~is_less] + 1
        is_right_slot = np.zeros(len(suffixes), bool)
        is_right_slot[low + right_idx - run_start] = True
        # Hash collisions can make comparisons inconsistent and assign a slot twice. Verification then rejects the order.
        if is_right_slot.sum() != len(right_idx):
            break
        merged = np.empty_like(suffixes)
        merged[is_right_slot], merged[~is_right_slot] = (
            suffixes[in_right_run],
            suffixes[~in_right_run],
        )
        suffixes, width = merged, 2 * width
    return suffixes


def _precedes(
    data: np.ndarray, one: np.ndarray, other: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    compare_offset = np.minimum(lcp, depth - 1)
    return data[one + compare_offset] < data[other + compare_offset]


def _common_prefix_by_hash(
    hashes: PrefixHashes, depth: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    lcp = np.full(len(one), depth)
    mismatch_idx = np.flatnonzero(hashes.of(one, depth) != hashes.of(other, depth))
    one = one[mismatch_idx]
    other = other[mismatch_idx]
    matched_len = np.zeros(len(mismatch_idx), np.int64)
    for bit in reversed(range(depth.bit_length())):
        candidate_len = np.minimum(matched_len + (1 << bit), depth)
        matched_len = np.where(
            hashes.of(one, candidate_len) == hashes.of(other, candidate_len),
            candidate_len,
            matched_len,
        )
    lcp[mismatch_idx] = matched_len
    return lcp


def _common_prefix_by_comparison(
    data: np.ndarray, depth: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(data, depth)
    is_mismatch = windows[one] != windows[other]
    return np.where(is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), depth)

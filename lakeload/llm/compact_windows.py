"""Compact windows: a space-efficient representation of the min-hashes of all subsequences.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (2023). In the Cartesian tree of a text's token hashes, a node is the
minimum of every subsequence that contains it and lies within its subtree. One window per node
therefore represents all of them, and only about ``2 n / width`` subtrees reach ``width`` tokens.
"""

import numpy as np

from lakeload.llm.arrays import (
    interval_coverage,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_offsets,
    sliding_minimum,
)

_POSITION_BITS = 32
_PAIR_BITS = 16
_PAIR_MASK = (1 << _PAIR_BITS) - 1
_BATCH_ROWS = 1 << 13


def compact_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``centre`` and exclusive ``right`` per subtree of at least ``width`` tokens.

    ``hashes`` holds concatenated texts of ``counts`` tokens, each with its own tree. When hashes
    tie, the leftmost is the ancestor. Each subtree is clipped to ``width - 1`` tokens on either
    side of its centre, leaving the union of the ``width``-token windows whose minimum is the
    centre. This finds the top of the tree without building the rest.
    """
    sort_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima = sliding_minimum(sort_keys, width)
    runs = run_offsets(minima)
    offsets = counts_to_offsets(counts)
    centre = minima[runs[:-1]].astype(np.uint32).astype(np.int64)
    text_ids = offsets.searchsorted(centre, "right") - 1
    left = np.maximum(runs[:-1], offsets[text_ids])
    right = np.minimum(runs[1:] - 1 + width, offsets[text_ids + 1])
    is_wide = right - left >= width
    return left[is_wide], centre[is_wide], right[is_wide]


def jaccard_similarities(
    left_tokens: np.ndarray,
    left_starts: np.ndarray,
    right_tokens: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the token sets of each pair of ``width``-token windows.

    Consecutive pairs usually differ by only a token or two, so counts are updated incrementally.
    """
    similarities = np.ones(len(left_starts))
    for offset in range(0, len(similarities), _BATCH_ROWS):
        a, b = (
            starts[offset : offset + _BATCH_ROWS]
            for starts in (left_starts, right_starts)
        )
        is_equal = left_tokens[a] == right_tokens[b]
        is_equal[is_equal.nonzero()] = _windows_equal(
            left_tokens, a[is_equal], right_tokens, b[is_equal], width
        )
        if not len(unequal := np.flatnonzero(~is_equal)):
            continue
        a, b = _token_intervals(left_tokens, a[unequal], width), _token_intervals(
            right_tokens, b[unequal], width
        )
        merged = np.sort(np.append(a, b), kind="stable")
        left_size, right_size, union = (
            _count_distinct_tokens(intervals, len(unequal))
            for intervals in (a, b, merged)
        )
        similarities[offset + unequal] = (left_size + right_size - union) / union
    return similarities


def _windows_equal(
    left_tokens: np.ndarray,
    left_starts: np.ndarray,
    right_tokens: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Check whether each pair of ``width``-token windows matches at every position."""
    pair_ids = np.arange(len(left_starts))
    runs = run_offsets(left_starts - pair_ids, right_starts - pair_ids)
    run_starts = runs[:-1]
    lengths = np.diff(runs) + width - 1
    a = left_tokens[concat_ranges(left_starts[run_starts], lengths)]
    b = right_tokens[concat_ranges(right_starts[run_starts], lengths)]
    cum_mismatches = counts_to_offsets(a != b)
    starts = pair_ids + counts_to_run_ids(np.diff(runs)) * (width - 1)
    return cum_mismatches[starts + width] == cum_mismatches[starts]


def _token_intervals(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return sorted keys that pack each token with the half-open range of windows containing it."""
    steps = np.diff(starts, prepend=starts[0] - width)
    steps[(steps < 0) | (steps > width)] = width
    interval_starts = counts_to_run_ids(steps)
    interval_ends = np.append(interval_starts[width:], np.full(width, len(starts)))
    added_tokens = tokens[concat_ranges(starts + width - steps, steps)].astype(np.int64)
    return np.sort(
        (added_tokens << _PAIR_BITS | interval_starts) << _PAIR_BITS | interval_ends
    )


def _count_distinct_tokens(intervals: np.ndarray, num_windows: int) -> np.ndarray:
    """Count the distinct tokens in each window, given sorted token ``intervals``."""
    starts = intervals >> _PAIR_BITS
    ends = np.maximum.accumulate(starts & ~_PAIR_MASK | intervals & _PAIR_MASK)
    # Clip overlapping intervals of the same token to avoid double counting.
    np.maximum(starts[1:], ends[:-1], out=starts[1:])
    return interval_coverage(starts & _PAIR_MASK, ends & _PAIR_MASK, num_windows)

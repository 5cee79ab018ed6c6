"""A run-length Burrows-Wheeler transform (BWT) index for matching statistics on byte strings.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space" (2020). Repetitive text has few BWT runs, and the suffix array is sampled
only at the start and end of each run.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeload.llm.arrays import run_offsets

_TERMINATOR = 0
_SYMBOL_BITS = 9
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class RunLengthIndex:
    """The run-length encoded BWT of a collection of strings, each with its own terminator.

    ``text`` holds every byte plus one, and zero for a terminator. Run ``i`` repeats ``symbols[i]``
    ``lengths[i]`` times, and its first and last suffixes start at ``firsts[i]`` and ``lasts[i]``.
    """

    text: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> Self:
        """Index the strings between ``offsets``. String ``i`` then starts at ``offsets[i] + i``."""
        text = np.insert(data.astype(np.uint16) + 1, offsets[1:], _TERMINATOR)
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        run_bounds = run_offsets(np.where(bwt == _TERMINATOR, -suffixes, bwt))
        run_starts = run_bounds[:-1]
        return cls(
            text,
            bwt[run_starts],
            np.diff(run_bounds),
            suffixes[run_starts],
            suffixes[run_bounds[1:] - 1],
        )

    def matching_statistics(self, min_length: int = 1) -> np.ndarray:
        """Return, for each position, the length of the longest match starting at another position.

        The longest match is with a neighbour in suffix order. Neighbours within a run are preceded
        by the same symbol, so their match continues the one at the previous position. Only samples
        on either side of a run boundary can start a match, and a single pass over the text
        propagates each match to its end. Lengths below ``min_length`` may be underestimated.
        """
        left, right = self.lasts[:-1], self.firsts[1:]
        padded = np.append(self.text, np.zeros(min_length + 64, np.uint16))
        for probe in (
            min_length - 1,
            min_length // 2,
            min_length // 4,
            min_length // 8,
        ):
            symbol = padded[left + probe]
            is_candidate = (symbol == padded[right + probe]) & (symbol != _TERMINATOR)
            left = left[is_candidate]
            right = right[is_candidate]
        match_lengths = _common_prefix_lengths(padded, left, right)
        positions = np.arange(len(self.text))
        ends = positions.copy()
        ends[left] += match_lengths
        ends[right] = np.maximum(ends[right], right + match_lengths)
        return np.maximum.accumulate(ends) - positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling. Terminators sort by position."""
    size = len(text)
    position_bits = len(text).bit_length()
    terminators = np.flatnonzero(text == _TERMINATOR)
    ranks = text.astype(np.int64) + len(terminators)
    ranks[terminators] = np.arange(len(terminators))
    rank_bits = max(
        position_bits, _SYMBOL_BITS + 1, int(ranks.max(initial=0)).bit_length()
    )
    ranks = ranks.astype(np.int32)
    suffixes = np.arange(size)
    # Track the suffix array rows that still tie with a neighbour, and the suffixes in them.
    rows = np.arange(size, dtype=np.int32)
    tied = suffixes.copy()
    prefix_length = 1
    while len(rows):
        keys = ranks[tied].astype(np.int64) << rank_bits
        keys |= ranks.take(tied + prefix_length, mode="clip")
        keys, tied = _sort_by_key(keys, tied, 2 * rank_bits, position_bits)
        is_group_start = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        ranks[tied] = np.maximum.accumulate(rows * is_group_start[:-1])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[unresolved]
        tied = tied[unresolved]
        prefix_length = 2 * prefix_length
    suffixes[ranks] = np.arange(size)
    return suffixes


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, key_bits: int, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in an int64 are packed for a much faster sort."""
    if key_bits + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    keys <<= value_bits
    keys |= values
    keys.sort()
    return keys >> value_bits, keys & ((1 << value_bits) - 1)


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix pair. Terminators never match."""
    windows = sliding_window_view(padded, 64)
    match_lengths = np.zeros(len(left), np.int64)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        active = np.arange(start, min(start + _PAIR_BATCH_SIZE, len(left)))
        while len(active):
            left_windows, right_windows = (
                windows[side[active] + match_lengths[active]] for side in (left, right)
            )
            mismatches = (left_windows != right_windows) | (left_windows == _TERMINATOR)
            has_mismatch = mismatches.any(axis=1)
            match_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), windows.shape[1]
            )
            active = active[~has_mismatch]
    return match_lengths

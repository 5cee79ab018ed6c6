"""Search compact windows for subsequences similar to a query subsequence.

Most windows with the same MinHash share only a phrase. Their token overlap with the query gives an
upper bound on similarity, which prunes them without false negatives. An inverted index from tokens
to windows skips directly to the next window that may have enough overlap.

Throughout this module, ``ours`` holds the query windows and ``theirs`` the target windows.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeload.llm import arrays
from lakeload.llm.compact_windows import jaccard_similarities

_WINDOW_PAIR_BATCH_SIZE = 1 << 12
_RUN_PAIR_BATCH_SIZE = 1 << 16
_ROUNDING_MARGIN = 1e-9
_NEAR_SLOTS = 2
_LOW_32_BITS_MASK = 0xFFFFFFFF


class Windows:
    """Windows stored as concatenated 32-bit ``tokens``, delimited by the offsets in ``bounds``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, width: int) -> None:
        self.tokens = tokens
        self.bounds = bounds
        self.width = width
        self.lengths = np.diff(bounds)
        self.owner = arrays.counts_to_run_ids(self.lengths)
        self.keys = np.sort(_keys(tokens, np.arange(len(tokens))))
        self.order = self.keys & _LOW_32_BITS_MASK
        # A token is only counted in subsequences that start after its previous occurrence.
        slots = np.flatnonzero(np.diff(self.keys).view(np.uint64) < width)
        previous = self.order[slots]
        repeats = self.order[slots + 1]
        is_same_window = self.owner[previous] == self.owner[repeats]
        self.reach = np.full(len(tokens), width, np.int32)
        self.reach[repeats[is_same_window]] = (repeats - previous)[is_same_window]
        self.sizes = _distinct(np.ones(len(tokens), bool), self.reach, width)
        subsequence_counts = self.lengths - width + 1
        set_sizes = self.sizes[arrays.concat_ranges(bounds[:-1], subsequence_counts)]
        self.smallest = np.minimum.reduceat(
            set_sizes, arrays.counts_to_offsets(subsequence_counts)[:-1]
        )

    def keys_with(self, window_values: np.ndarray) -> np.ndarray:
        """Return :attr:`keys` with each token's position replaced by the value for its window."""
        return self.keys - self.order + window_values[self.owner[self.order]]


class _PostingCursors:
    """One cursor per query token into the posting list of target windows that contain it.

    ``holders`` has each cursor's current window, or the number of target windows once its list is
    exhausted. Cursors only advance, usually by a slot or two, so few need another binary search.
    ``places`` has, for each slot, the position of the token's first occurrence in that window.
    """

    def __init__(self, ours: Windows, theirs: Windows, low: np.ndarray) -> None:
        self._tokens = ours.tokens
        self._count = len(theirs.lengths)
        target_keys = theirs.keys_with(np.arange(self._count))
        run_starts = arrays.run_offsets(target_keys)[:-1]
        self._index = np.append(target_keys[run_starts], np.iinfo(np.int64).max)
        self.places = np.append(theirs.order[run_starts], -1)

        query_keys = ours.keys_with(low)
        is_first = np.append(True, query_keys[1:] != query_keys[:-1])
        query_keys = query_keys.compress(is_first)
        inverse = np.empty_like(ours.order)
        inverse[ours.order] = np.cumsum(is_first) - 1
        slots = self._index.searchsorted(query_keys)
        self._slots, self.holders = (
            slots[inverse],
            self._holders(slots, query_keys)[inverse],
        )

    def visit(
        self, at: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursor of query token ``at[i]`` through target windows ``[low[i], high[i])``.

        Return the start and exclusive end of the slots passed, one slot per window with the token.
        """
        keys = _keys(self._tokens[at], 0)
        first = self._forward(self._slots[at], keys + low)
        self._slots[at] = stop = self._forward(first, keys + high)
        self.holders[at] = self._holders(stop, keys)
        return first, stop

    def _forward(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        for _ in range(_NEAR_SLOTS):
            slots = slots + (self._index[slots] < keys)
        remaining = np.flatnonzero(self._index[slots] < keys)
        slots[remaining] = self._index.searchsorted(keys[remaining])
        return slots

    def _holders(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        # XOR with another token's key leaves high bits set, so it exceeds every window index.
        windows = (self._index[slots] ^ (keys & ~_LOW_32_BITS_MASK)).view(np.uint64)
        return np.minimum(windows, self._count).astype(np.int32)


def find_first_matches(
    ours: Windows,
    starts: np.ndarray,
    theirs: Windows,
    low: np.ndarray,
    high: np.ndarray,
    get_max_start: Callable[[np.ndarray, np.ndarray], np.ndarray],
    threshold: float,
) -> np.ndarray:
    """Return the first matching target window for the subsequence at each query position, or -1.

    Only the subsequences at ``starts``, which must be ascending, are searched for. Those in query
    window ``i`` are compared with target windows ``[low[i], high[i])``. Given query starts and
    target windows, ``get_max_start`` returns the largest offset at which a match may start in each.
    """
    matches = np.full(len(ours.tokens), -1)
    is_pending = np.zeros(len(ours.tokens), bool)

    def may_match(
        overlap: np.ndarray, query_size: np.ndarray, min_target_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap / (query_size + np.maximum(min_target_size - overlap, 0))
            >= threshold
        )

    cursors = _PostingCursors(ours, theirs, low)
    width = ours.width
    max_overlap = _distinct(
        cursors.holders < np.repeat(high, ours.lengths), ours.reach, width
    )
    starts = starts[max_overlap[starts] / ours.sizes[starts] >= threshold]
    low, num_scanned = low.copy(), 0
    while len(starts):
        is_pending[starts] = False
        starts, earliest = _find_earliest_candidates(
            ours, starts, theirs, cursors.holders, high, threshold
        )
        if not len(starts):
            break
        is_pending[starts] = True
        offsets = arrays.run_offsets(ours.owner[starts])
        query_ids = ours.owner[starts[offsets[:-1]]]
        low[query_ids] = np.minimum.reduceat(earliest, offsets[:-1])
        step = max(1, min(num_scanned, _WINDOW_PAIR_BATCH_SIZE // len(query_ids)))
        counts = np.minimum((high - low)[query_ids], step)
        lengths = starts[offsets[1:] - 1] + width - ours.bounds[query_ids]
        query_pos, target_ids, target_pos = _build_candidate_pairs(
            ours, query_ids, lengths, theirs, low[query_ids], counts, cursors
        )
        overlap = _distinct(target_pos >= 0, ours.reach[query_pos], width)
        candidates = np.flatnonzero(is_pending[query_pos])
        candidates = candidates[
            may_match(
                overlap[candidates],
                ours.sizes[query_pos[candidates]],
                theirs.smallest[target_ids[candidates]],
            )
        ]
        query_pos = query_pos[candidates]
        target_ids = target_ids[candidates]
        target_pos_view = sliding_window_view(target_pos, width)
        runs = (get_max_start(query_pos, target_ids) + 1).clip(
            0, theirs.lengths[target_ids] - width + 1
        )
        for chunk in arrays.batch_slices(runs, _RUN_PAIR_BATCH_SIZE):
            pair_ids = chunk.start + np.flatnonzero(
                runs[chunk] * is_pending[query_pos[chunk]]
            )
            target_args = (
                target_ids[pair_ids],
                runs[pair_ids],
                target_pos_view[candidates[pair_ids]],
            )
            pair_ids = pair_ids[
                _is_similar(ours, query_pos[pair_ids], theirs, *target_args, threshold)
            ]
            matched, first = np.unique(query_pos[pair_ids], return_index=True)
            matches[matched], is_pending[matched] = target_ids[pair_ids[first]], False
        starts = starts[is_pending[starts]]
        low[query_ids] += counts
        num_scanned += step
    return matches


def _build_candidate_pairs(
    ours: Windows,
    query_ids: np.ndarray,
    lengths: np.ndarray,
    theirs: Windows,
    low: np.ndarray,
    counts: np.ndarray,
    cursors: _PostingCursors,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each query window's first ``lengths`` tokens with ``counts`` targets from ``low`` on.

    Return each pair's query position, target window and the position of the same token in the
    target, or -1 if that window does not contain it.
    """
    query_pos = arrays.concat_ranges(ours.bounds[query_ids], lengths)
    target_ids = np.repeat(low, lengths)
    first, stop = cursors.visit(query_pos, target_ids, np.repeat(low + counts, lengths))
    if counts.max() == 1:
        return query_pos, target_ids, np.where(first < stop, cursors.places[first], -1)
    hit_indices = arrays.counts_to_run_ids(stop - first)
    hit_pos = cursors.places[arrays.concat_ranges(first, stop - first)]
    bounds = arrays.counts_to_offsets(lengths * counts)
    row = arrays.counts_to_run_ids(lengths)[hit_indices]
    base = bounds[:-1] - ours.bounds[query_ids] - low * lengths
    target_pos = np.full(bounds[-1], -1, np.int32)
    target_pos[
        base[row] + theirs.owner[hit_pos] * lengths[row] + query_pos[hit_indices]
    ] = hit_pos
    pair_lengths = np.repeat(lengths, counts)
    query_pos = arrays.concat_ranges(
        np.repeat(ours.bounds[query_ids], counts), pair_lengths
    )
    return (
        query_pos,
        np.repeat(arrays.concat_ranges(low, counts), pair_lengths),
        target_pos,
    )


def _find_earliest_candidates(
    ours: Windows,
    starts: np.ndarray,
    theirs: Windows,
    holders: np.ndarray,
    high: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts that may still match, and a lower bound on the target window for each.

    A subsequence that needs an overlap of ``k`` tokens cannot match before the ``k``-th smallest
    window that the cursors of its distinct tokens point to.
    """
    width = ours.width
    num_targets = len(theirs.lengths)
    next_windows = sliding_window_view(holders, width)[starts]
    set_sizes = ours.sizes[starts]
    with_repeats = np.flatnonzero(set_sizes < width)
    is_first = sliding_window_view(ours.reach, width)[starts[with_repeats]] > np.arange(
        width
    )
    next_windows[with_repeats] = np.where(
        is_first, next_windows[with_repeats], num_targets
    )
    next_windows.sort(axis=1)

    def get_lower_bound(min_overlap: np.ndarray) -> np.ndarray:
        column = np.ceil(min_overlap - _ROUNDING_MARGIN).clip(1, width).astype(int) - 1
        return next_windows[np.arange(len(starts)), column]

    # Windows with repeated tokens have smaller token sets, so they may match with less overlap.
    small_set_windows = np.append(np.flatnonzero(theirs.smallest < width), num_targets)
    earliest = np.minimum(
        get_lower_bound(threshold * (set_sizes + width) / (1 + threshold)),
        small_set_windows[
            small_set_windows.searchsorted(get_lower_bound(threshold * set_sizes))
        ],
    )
    has_candidate = earliest < high[ours.owner[starts]]
    return starts[has_candidate], earliest[has_candidate]


def _is_similar(
    ours: Windows,
    starts: np.ndarray,
    theirs: Windows,
    windows: np.ndarray,
    runs: np.ndarray,
    target_pos: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return whether each query matches any of its target window's first ``runs`` subsequences.

    ``target_pos`` has the positions of the query's tokens in that window. Most matches are with the
    subsequence aligned on the first shared token, so the others are only checked if that one fails.
    """
    column = (target_pos >= 0).argmax(axis=1)
    window_starts = theirs.bounds[windows]
    aligned = (target_pos[np.arange(len(starts)), column] - column).clip(
        window_starts, window_starts + runs - 1
    )
    is_match = (
        jaccard_similarities(ours.tokens, starts, theirs.tokens, aligned, ours.width)
        >= threshold
    )
    if len(unmatched := np.flatnonzero(~is_match)):
        is_match[unmatched] = (
            _best(ours, starts[unmatched], theirs, windows[unmatched], runs[unmatched])
            >= threshold
        )
    return is_match


def _best(
    ours: Windows,
    starts: np.ndarray,
    theirs: Windows,
    windows: np.ndarray,
    runs: np.ndarray,
) -> np.ndarray:
    """Return each query's max Jaccard similarity over its target's first ``runs`` subsequences."""
    query_tokens = np.sort(sliding_window_view(ours.tokens, ours.width)[starts], axis=1)
    query_keys = (np.arange(len(starts))[:, None] << 32 | query_tokens).ravel()
    lengths = runs + ours.width - 1
    pair_ids = arrays.counts_to_run_ids(lengths)
    target_pos = arrays.concat_ranges(theirs.bounds[windows], lengths)
    target_keys = pair_ids << 32 | theirs.tokens[target_pos]
    is_shared = (
        query_keys[
            np.minimum(query_keys.searchsorted(target_keys), len(query_keys) - 1)
        ]
        == target_keys
    )
    overlap = _distinct(is_shared, theirs.reach[target_pos], ours.width)
    is_start = target_pos < (theirs.bounds[windows] + runs)[pair_ids]
    pair_ids = pair_ids[is_start]
    target_pos = target_pos[is_start]
    overlap = overlap[is_start]
    similarity = overlap / (
        ours.sizes[starts[pair_ids]] + theirs.sizes[target_pos] - overlap
    )
    return np.maximum.reduceat(similarity, arrays.counts_to_offsets(runs)[:-1])


def _distinct(is_counted: np.ndarray, reach: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens flagged by ``is_counted`` in the subsequence at each position."""
    deltas = np.zeros(len(is_counted) + width, np.int32)
    deltas[:-width] = is_counted
    deltas[width:] -= is_counted
    # A repeated token is only counted once its previous occurrence has left the subsequence.
    repeats = np.flatnonzero(is_counted & (reach < width))
    deltas[repeats] -= 1
    deltas[repeats - reach[repeats] + width] += 1
    return np.cumsum(deltas, dtype=np.int32)[width - 1 : -1]


def _keys(tokens: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Pack 64-bit keys with a token in the high 32 bits and a value in the low 32 bits."""
    return tokens.astype(np.int64) << 32 | values

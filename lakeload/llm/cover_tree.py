"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Distances are
Euclidean between unit vectors, so cosine similarity ``c`` corresponds to distance ``sqrt(2 - 2 c)``.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from lakeload.llm.arrays import concat_ranges, run_offsets
from lakeload.llm.vectors import cosine_similarities, l2_normalize

# Well above the rounding error of a distance, so borderline pairs are never decided by a bound.
TOLERANCE = 1e-6

_LEVELS_BELOW_THRESHOLD = 3
_BATCH_CENTRES = 128
_BATCH_CELLS = 1 << 19


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def level_radii(threshold: float) -> list[float]:
    """Return per-level radii, halving from the whole sphere to a fraction of the match distance."""
    max_distance = max(float(cosine_to_distance(threshold)), 1e-3)
    return [
        max_distance * 2.0**n
        for n in range(
            int(math.log2(2 / max_distance)), -_LEVELS_BELOW_THRESHOLD - 1, -1
        )
    ]


def assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``.

    Centres are more than ``radius`` apart, and point 0 is the first centre.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    unassigned = np.arange(len(points))
    while len(unassigned):
        candidates = unassigned[:_BATCH_CENTRES]
        is_near = points[candidates] @ points[unassigned].T >= min_cosine
        np.fill_diagonal(is_near, True)
        conflicts = np.tril(is_near[:, : len(candidates)], -1)
        is_centre = np.ones(len(candidates), bool)
        for i in np.flatnonzero(conflicts.any(axis=1)):
            is_centre[i] = not (conflicts[i] & is_centre).any()
        is_near = is_near[is_centre]
        is_covered = is_near.any(axis=0)
        assignments[unassigned[is_covered]] = candidates[is_centre][
            is_near[:, is_covered].argmax(axis=0)
        ]
        unassigned = unassigned[~is_covered]
    return assignments


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored in depth-first order: each node is a row range centred on its first row.

    Node ``i`` of level ``n`` spans ``offsets[n][i]`` to ``offsets[n][i + 1]``, and ``radii[n][i]``
    is the distance to its farthest row. Level 0 is the root, and the last level has one node per
    row. ``weights`` holds the number of identical vectors that each row represents.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    offsets: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, threshold: float
    ) -> Self:
        """Build the tree top-down, splitting nodes with half the covering radius at each level."""
        points = l2_normalize(vectors)
        order = np.argsort(ids)
        levels = [np.array([0, len(ids)])]
        for radius in level_radii(threshold):
            centres = np.arange(len(ids))
            for start, end in pairwise(levels[-1].tolist()):
                if end - start > 1:
                    centres[start:end] = start + assign_centres(
                        points[order[start:end]], radius
                    )
            centre_order = np.argsort(centres, kind="stable")
            order = order[centre_order]
            levels.append(run_offsets(centres[centre_order]))
        levels.append(np.arange(len(ids) + 1))
        points, radii = points[order], []
        for offsets in levels:
            centres = np.repeat(offsets[:-1], np.diff(offsets))
            distances = np.linalg.norm(points - points[centres], axis=1)
            radii.append(np.maximum.reduceat(distances, offsets[:-1]))
        return cls(ids[order], weights[order], vectors[order], levels, radii)

    @cached_property
    def points(self) -> np.ndarray:
        """The L2-normalized vectors."""
        return l2_normalize(self.vectors)

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes`` in the next level."""
        start, stop = self.offsets[level + 1].searchsorted(
            self.offsets[level][[nodes, nodes + 1],]
        )
        return concat_ranges(start, stop - start)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary DataFrame column."""
        buffer = io.BytesIO()
        np.savez(
            buffer, self.ids, self.weights, self.vectors, *self.offsets, *self.radii
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a tree written by :meth:`to_bytes`."""
        ids, weights, vectors, *rest = np.load(io.BytesIO(data)).values()
        return cls(
            ids, weights, vectors, rest[: len(rest) // 2], rest[len(rest) // 2 :]
        )


def find_linked_nodes(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield levels and node pairs that cover each row pair meeting ``threshold`` exactly once.

    Nodes further apart than the match distance plus both radii contain no matches and are pruned.
    Nodes closer than the match distance minus both radii match on every row pair and are yielded
    whole. Only the remaining node pairs are expanded.
    """
    max_distance = float(cosine_to_distance(threshold))
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        left_offsets = left_tree.offsets[level]
        right_offsets = right_tree.offsets[level]
        for a, b, cosine in _prune_node_pairs(
            left_tree,
            left_nodes,
            right_tree,
            right_nodes,
            level,
            max_distance + TOLERANCE,
        ):
            left_rows = left_offsets[a]
            right_rows = right_offsets[b]
            if len(
                borderline := np.flatnonzero(np.abs(cosine - threshold) < TOLERANCE)
            ):
                pair = (
                    left_tree.vectors[left_rows[borderline]],
                    right_tree.vectors[right_rows[borderline]],
                )
                cosine[borderline] = cosine_similarities(*pair)
            are_singletons = (left_offsets[a + 1] - left_rows) * (
                right_offsets[b + 1] - right_rows
            ) == 1
            upper_bound = (
                cosine_to_distance(cosine)
                + left_tree.radii[level][a]
                + right_tree.radii[level][b]
            )
            is_linked = np.where(
                are_singletons,
                cosine >= threshold,
                upper_bound <= max_distance - TOLERANCE,
            )
            if is_linked.any():
                yield level, a[is_linked], b[is_linked]
            a, b = (nodes[~is_linked & ~are_singletons] for nodes in (a, b))
            for start, end in pairwise(run_offsets(a)):
                node = a[start : start + 1]
                candidates = b[start:end]
                children = left_tree.children(level, node), right_tree.children(
                    level, candidates
                )
                stack.append((level + 1, *children))


def _prune_node_pairs(
    left_tree: CoverTree,
    a: np.ndarray,
    right_tree: CoverTree,
    b: np.ndarray,
    level: int,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node pairs that pass the radius bound, with their centres' cosine similarity."""
    ra = left_tree.radii[level][a] + max_distance
    rb = right_tree.radii[level][b]
    # 2 - 2 cos <= (ra + rb)^2, rearranged so that one matrix product evaluates it for all pairs.
    left = np.column_stack(
        [left_tree.points[left_tree.offsets[level][a]], ra, ra**2 / 2, np.ones(len(a))]
    )
    right = np.vstack(
        [
            right_tree.points[right_tree.offsets[level][b]].T,
            rb,
            np.ones(len(b)),
            rb**2 / 2,
        ]
    )
    step = max(_BATCH_CELLS // len(b), 1)
    for start in range(0, len(a), step):
        bounds = (left[start : start + step] @ right).ravel()
        if len(candidates := np.flatnonzero(bounds >= 1 - 1e-12)):
            i, j = np.divmod(candidates, len(b))
            yield a[start + i], b[j], bounds[candidates] - (
                ra[start + i] + rb[j]
            ) ** 2 / 2

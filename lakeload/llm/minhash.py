"""Shingling, b-bit MinHash signatures and exact Jaccard verification."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakeload.llm.arrays import mix64, counts_to_offsets, counts_to_run_ids, run_offsets
from lakeload.llm.words import TokenizedTexts, shingle_columns, shingle_hashes

_BATCH_COLUMNS = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. A signature stores ``bits`` bits (at most 16) for each of
    ``permutations`` min-hashes. A pair exactly at the threshold falls outside :attr:`radius` with
    probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 96
    bits: int = 12
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 16 and self.shingle_words >= 1
        ):
            raise ValueError(f"Unusable similarity settings: {self}")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, allowed between near-duplicate signatures."""
        mismatch_prob = (1 - self.threshold) * (1 - 2**-self.bits)
        n = self.permutations
        binomial_pmf = (
            math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(n)
        )
        return sum(cdf < 1 - self.miss_rate for cdf in accumulate(binomial_pmf))

    def sketch(self, texts: pa.Array) -> tuple[list[int], list[bytes], list[bytes]]:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        shingles, counts = shingle_hashes(
            words.hashes(), words.counts, self.shingle_words
        )
        offsets = counts_to_offsets(counts)
        sizes, digests = [], []
        for start, end in pairwise(offsets):
            ordered = np.sort(shingles[start:end])
            distinct = np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            sizes.append(len(distinct))
            digests.append(xxhash.xxh3_128_digest(distinct))

        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        hashes32 = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][counts > 0]
        min_hashes = np.zeros((len(texts), self.permutations), np.uint64)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[counts > 0, i] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        symbols = (mix64(min_hashes) >> (64 - self.bits)).astype(np.uint16)
        return sizes, digests, [row.tobytes() for row in symbols]

    def linked_pairs(self, texts: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
        """Return a boolean match matrix for each group of non-empty texts between ``offsets``.

        The result is exact: shingles are compared word by word, and the Jaccard threshold is
        checked with integer arithmetic.
        """
        ratio = Fraction(str(self.threshold))
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        columns, counts = shingle_columns(
            words.codes + 1, words.counts, self.shingle_words
        )
        text_ids = counts_to_run_ids(counts)
        # Codes are assigned in order of first appearance, so each group's codes are consecutive.
        codes = counts_to_run_ids(np.diff(offsets))[text_ids]
        for column in columns:
            prefix_keys = pa.array(codes * (len(words.vocabulary) + 1) + column)
            codes = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        postings = np.sort(codes * len(texts) + text_ids)
        codes, text_ids = np.divmod(postings[run_offsets(postings)[:-1]], len(texts))
        sizes = np.bincount(text_ids, minlength=len(texts))
        bounds = counts_to_offsets(sizes)[offsets]

        match_matrices = []
        for (first, last), (start, end) in zip(
            pairwise(offsets), pairwise(bounds), strict=True
        ):
            intersection = _count_intersections(
                codes[start:end], text_ids[start:end] - first, last - first
            )
            union = sizes[first:last, None] + sizes[first:last] - intersection
            match_matrices.append(
                intersection * ratio.denominator >= union * ratio.numerator
            )
        return match_matrices


def _count_intersections(
    items: np.ndarray, set_ids: np.ndarray, set_count: int
) -> np.ndarray:
    """Return the intersection size of each pair of distinct sets, given memberships sorted by item."""
    item_counts = np.diff(run_offsets(items))
    set_ids = set_ids[np.repeat(item_counts > 1, item_counts)]
    item_counts = item_counts[item_counts > 1]
    offsets = counts_to_offsets(item_counts)
    intersections = np.zeros((set_count, set_count), np.int64)
    for start in range(0, len(item_counts), _BATCH_COLUMNS):
        batch_counts = item_counts[start : start + _BATCH_COLUMNS]
        incidence = np.zeros((set_count, len(batch_counts)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(batch_counts)]],
            counts_to_run_ids(batch_counts),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

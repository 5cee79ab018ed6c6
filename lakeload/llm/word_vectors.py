"""Word and character n-gram embeddings used as inputs to the toxicity network."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lakeload.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_offsets,
)
from lakeload.llm.steps import iter_text_slices
from lakeload.llm.words import TokenizedTexts, hash_strings, raw_bytes

_NGRAM_BYTES = (4, 5, 6)
_CHUNK_BYTES = 1 << 17
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…"
_MIN_DOCUMENTS = 3
_CONFIDENCE_SIGMAS = 3.0
_EVIDENCE_SCALE = 4.0


@dataclass(frozen=True)
class EmbeddingIndices:
    """Embedding indices: one per word in ``words``, one per n-gram size and byte in ``grams``."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, positions: np.ndarray) -> Self:
        """Return the embedding indices of the words at ``positions``."""
        lengths = self.offsets[positions + 1] - self.offsets[positions]
        ngram_ids = self.grams[:, concat_ranges(self.offsets[positions], lengths)]
        return type(self)(self.words[positions], ngram_ids, counts_to_offsets(lengths))


@dataclass(frozen=True)
class WordVectors:
    """Word and character n-gram embeddings, with one ``table`` column per entry in ``keys``.

    A word's vector concatenates its own embedding with its max-pooled n-gram embeddings, so unseen
    forms of a known stem are recognized. The last column is the out-of-vocabulary embedding. Keys
    are looked up exactly: with hashed buckets, rare benign words would collide with toxic ones.
    """

    keys: pd.Index
    table: np.ndarray

    @classmethod
    def from_evidence(
        cls,
        words: TokenizedTexts,
        labels: np.ndarray,
        num_dims: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize embeddings for words and n-grams that meet the minimum document frequency.

        The first dimension scores the confidence that a key raises the probability of label 1.
        Labels apply to whole texts in which few words matter, so this initialization points the
        network to the informative ones.
        """
        normalized = _normalize_words(words.vocabulary)
        ngram_keys = (pd.unique(ngrams.ravel()) for ngrams in _iter_ngrams(normalized))
        keys = np.sort(np.concatenate([hash_strings(normalized), *ngram_keys]))
        keys = pd.Index(keys[run_offsets(keys)[:-1]])
        indices = cls(keys, np.empty(0)).spell(words.vocabulary)
        doc_freq = np.zeros((2, len(keys)), np.int32)
        for label, (start, end) in zip(labels, pairwise(words.offsets), strict=True):
            doc_indices = indices.take(words.codes[start:end])
            doc_freq[label][np.append(doc_indices.words, doc_indices.grams)] += 1
        frequent = doc_freq.sum(axis=0) >= _MIN_DOCUMENTS
        lower_bound = _wilson_lower_bound(
            doc_freq[1, frequent], doc_freq[:, frequent].sum(axis=0)
        )
        table = rng.normal(0, 0.01, (num_dims, frequent.sum() + 1)).astype(np.float32)
        evidence = np.maximum(lower_bound - labels.mean(), 0) / (1 - labels.mean())
        table[0, :-1] = _EVIDENCE_SCALE * evidence
        table[:, -1] = 0
        return cls(keys[frequent], table)

    def spell(self, vocabulary: pa.Array) -> EmbeddingIndices:
        """Look up each word and its n-grams, ignoring case and surrounding punctuation."""
        normalized = _normalize_words(vocabulary)
        ngram_ids = [
            self.keys.get_indexer(ngrams.ravel()).astype(np.int32).reshape(ngrams.shape)
            for ngrams in _iter_ngrams(normalized)
        ]
        word_ids = self.keys.get_indexer(hash_strings(normalized))
        return EmbeddingIndices(
            word_ids, np.hstack(ngram_ids), raw_bytes(normalized)[1]
        )

    def embed(self, indices: EmbeddingIndices) -> np.ndarray:
        """Return each word's embedding concatenated with its max-pooled n-gram embeddings."""
        num_dims = len(self.table)
        vectors = np.empty((len(indices.words), 2 * num_dims), self.table.dtype)
        for dim, weights in enumerate(self.table):
            max_per_byte = reduce(
                np.maximum, (weights[ngram_ids] for ngram_ids in indices.grams)
            )
            vectors[:, dim] = weights[indices.words]
            vectors[:, num_dims + dim] = np.maximum.reduceat(
                max_per_byte, indices.offsets[:-1]
            )
        return vectors

    def descend(self, indices: EmbeddingIndices, updates: np.ndarray) -> None:
        """Subtract ``updates`` from the word weights and the n-gram weights max pooling chose."""
        num_dims = len(self.table)
        byte_to_word = counts_to_run_ids(np.diff(indices.offsets))
        for dim, weights in enumerate(self.table):
            values = weights[indices.grams]
            pooled = np.maximum.reduceat(values.max(axis=0), indices.offsets[:-1])
            size_idx, byte_idx = np.nonzero(values == pooled[byte_to_word])
            argmax_ids = np.empty(len(pooled), np.int64)
            argmax_ids[byte_to_word[byte_idx]] = indices.grams[size_idx, byte_idx]
            np.subtract.at(weights, argmax_ids, updates[:, num_dims + dim])
            np.subtract.at(weights, indices.words, updates[:, dim])
        self.table[:, -1] = 0


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase each word, strip surrounding punctuation and pad with a space on each side."""
    return pc.binary_join_element_wise(
        " ",
        pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION),
        " ",
        "",
    )


def _iter_ngrams(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield integer-packed byte n-grams for each chunk of words, indexed by size and position.

    N-grams are truncated at the end of their word.
    """
    for chunk in iter_text_slices(words, _CHUNK_BYTES):
        data, offsets = raw_bytes(words[chunk])
        windows = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        yield windows << (64 - 8 * np.minimum.outer(_NGRAM_BYTES, bytes_left)).astype(
            np.uint8
        )


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _CONFIDENCE_SIGMAS
    margin = z * np.sqrt(successes * (1 - successes / trials) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)

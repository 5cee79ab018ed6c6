"""Word tokenization and shingling for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakeload.llm.arrays import mix64, counts_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts`` on ASCII whitespace. Null texts produce no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        offsets = counts_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, in order. Unlike codes, these are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def shingle_columns(
    tokens: np.ndarray, counts: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one token array per position within a shingle, and the shingle count per text.

    A text with fewer than ``size`` tokens yields one zero-padded shingle. Empty texts yield none.
    """
    offsets = counts_to_offsets(np.maximum(counts, size))
    padded = np.zeros(offsets[-1], tokens.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = tokens
    shingle_counts = np.maximum(counts - size + 1, counts > 0)
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    return [
        padded[position:][shingle_starts] for position in range(size)
    ], shingle_counts


def shingle_hashes(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle of ``size`` words, and the shingle count per text."""
    columns, shingle_counts = shingle_columns(hashes, counts, size)
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += column
    return mix64(combined), shingle_counts

"""Vectorized XXH3 hashing of the words in a batch, computed directly from the raw text bytes.

The overhead of calling ``xxhash`` per word is several times the cost of the hash itself. Words of
up to 16 bytes (nearly all) therefore use NumPy versions of the spec's three short-input routines.
"""

import numpy as np
import xxhash

_LOW_32_BITS_MASK = 0xFFFFFFFF


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end in the texts delimited by ``offsets``."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    # Split at text boundaries so that a word never spans two texts.
    split_points = np.unique(
        offsets[is_word_byte[offsets] & is_word_byte[offsets + 1]]
    ).repeat(2)
    bounds = np.insert(bounds, bounds.searchsorted(split_points), split_points)
    return bounds[::2].copy(), bounds[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word's bytes."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    for min_len, max_len, hash_fn in (
        (1, 3, _hash_tiny),
        (4, 8, _hash_short),
        (9, 16, _hash_medium),
    ):
        indices = np.flatnonzero((lengths >= min_len) & (lengths <= max_len))
        if len(indices):
            hashes[indices] = hash_fn(data, starts.take(indices), lengths.take(indices))
    long_idx = np.flatnonzero(lengths > 16)
    buffer = data.tobytes()
    words = map(
        buffer.__getitem__,
        map(slice, starts[long_idx].tolist(), ends[long_idx].tolist()),
    )
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(long_idx)
    )
    return hashes


def _hash_tiny(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    parts = (
        data[starts + lengths - 1],
        lengths,
        data[starts],
        data[starts + (lengths >> 1)],
    )
    packed = (
        np.stack(parts, axis=1, dtype=np.uint8, casting="unsafe").view("<u4").ravel()
    )
    state = (packed ^ 0x87275A9B).astype(np.uint64) * 0xC2B2AE3D27D4EB4F
    state = (state ^ state >> 29) * 0x165667B19E3779F9
    return state ^ state >> 32


def _hash_short(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head, tail = (
        _read_integers(data, pos, "<u4") for pos in (starts, starts + lengths - 4)
    )
    state = (head.astype(np.uint64) << 32 | tail) ^ 0xC73AB174C5ECD5A2
    state ^= (state << 49 | state >> 15) ^ (state << 24 | state >> 40)
    state *= 0x9FB21C651E98DF25
    state ^= (state >> 35) + lengths.view(np.uint64)
    state *= 0x9FB21C651E98DF25
    return state ^ state >> 28


def _hash_medium(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head = _read_integers(data, starts, "<u8") ^ 0x6782737BEA4239B9
    tail = _read_integers(data, starts + lengths - 8, "<u8") ^ 0xAF56BC3B0996523A
    folded = head * tail ^ _multiply_high_64(head, tail)
    state = lengths.view(np.uint64) + head.byteswap() + tail + folded
    state = (state ^ state >> 37) * 0x165667919E3779F9
    return state ^ state >> 32


def _read_integers(data: np.ndarray, offsets: np.ndarray, dtype: str) -> np.ndarray:
    """Read one integer of type ``dtype`` at each byte offset."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray(count, dtype, data, strides=1)[offsets]


def _multiply_high_64(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    a_low = a & _LOW_32_BITS_MASK
    a_high = a >> 32
    b_low = b & _LOW_32_BITS_MASK
    b_high = b >> 32
    middle = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high
        + (middle >> 32)
        + (a_low * b_high + (middle & _LOW_32_BITS_MASK) >> 32)
    )

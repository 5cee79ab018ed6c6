"""Features that measure how closely a text resembles prose, in any language with word separators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeload.llm.arrays import counts_to_run_ids, run_offsets
from lakeload.llm.words import TokenizedTexts, raw_bytes

# Word shape patterns. Each gives one feature: the fraction of a text's words that match it.
_WORD_SHAPES = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}+",
    r"^\p{Lu}{2,}\PL*$",
    r"\pL[.!?]$",
    r"\pL[,;:]$",
    r"^[^\pL\pN]+$",
    r"[^\pL\pN]{2}",
    r"[#$%&*+<=>@\\^_`{|}~]",
    r"\pN",
    r"^\PL+$",
    r"://|^www\.|</|/>|&\w+;",
    r"[\pC\x{FFFD}]",
)
_WORD_LENGTHS = ((1, 2), (3, 4), (5, 8), (9, 16), (17, np.inf))

FEATURE_COUNT = len(_WORD_SHAPES) + len(_WORD_LENGTHS) + 7


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of :data:`FEATURE_COUNT` features per full text, all zero if it has no words."""
    words = TokenizedTexts.split(texts)
    features = np.zeros((len(texts), FEATURE_COUNT), np.float32)
    has_words = words.counts > 0
    if not has_words.any():
        return features
    counts = words.counts[has_words]
    starts = words.offsets[:-1][has_words]
    codes = words.codes
    text_ids = counts_to_run_ids(counts)

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    masks = [
        (lengths >= min_len) & (lengths <= max_len)
        for min_len, max_len in _WORD_LENGTHS
    ]
    for pattern in _WORD_SHAPES:
        masks.append(np.asarray(pc.match_substring_regex(words.vocabulary, pattern)))
    totals = [np.add.reduceat(mask[codes], starts, dtype=np.int64) for mask in masks]

    for lag in (1, 2):
        is_same_text = text_ids[lag:] == text_ids[:-lag]
        is_repeat = (codes[lag:] == codes[:-lag]) & is_same_text
        totals.append(np.bincount(text_ids[lag:][is_repeat], minlength=len(counts)))

    runs = run_offsets(np.sort(text_ids * len(lengths) + codes))
    first_runs = runs.searchsorted(starts)
    totals.append(np.maximum.reduceat(np.diff(runs), first_runs) - 1)
    totals.append(counts - np.diff(first_runs, append=len(runs) - 1))

    bigrams = (text_ids[1:] * len(lengths) + codes[1:]) * len(lengths) + codes[:-1]
    bigrams = np.sort(bigrams[text_ids[1:] == text_ids[:-1]])
    duplicate_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]]
    totals.append(
        np.bincount(duplicate_bigrams // len(lengths) ** 2, minlength=len(counts))
    )

    data, offsets = raw_bytes(texts)
    totals.append(
        np.diff(np.flatnonzero(data == ord("\n")).searchsorted(offsets))[has_words]
    )
    features[has_words] = np.column_stack(
        [*(total / counts for total in totals), counts**-0.5]
    )
    return features

"""Encode texts as SentencePiece token ids and decode them, without a shuffle.

Each task deduplicates the words in a large batch of texts, segments each word once (see
:mod:`.viterbi`) and reassembles the results per text. The ids match the ``sentencepiece`` library.
"""

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import counts_to_offsets, concat_ranges, batch_slices
from lakeload.llm.piece_model import SPACE_SYMBOL, SentencePieceModel
from lakeload.llm.steps import iter_text_slices
from lakeload.llm.viterbi import Segmenter
from lakeload.llm.words import raw_bytes

_TRIE_BYTES = 10 << 20
_BATCH_IDS = 1 << 19
_SPACE = ord(" ")


def encode(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize the full ``text``, adding ``token_ids`` and the round-trip flag ``restores_text``.

    Null text yields null ids and empty text an empty list. No BOS or EOS ids are added. With byte
    fallback the round trip is lossless, with two exceptions: U+2581, SentencePiece's space symbol,
    decodes to a space, and invalid UTF-8 bytes decode to U+FFFD.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(model)
        for batch in batches:
            for texts in (
                batch[chunk] for chunk in iter_text_slices(batch, _TRIE_BYTES)
            ):
                ids = encode_texts(texts, model, segmenter)
                for chunk in iter_text_slices(texts):
                    is_restored = pc.equal(
                        decode_ids(ids[chunk], model), texts[chunk]
                    ).fill_null(True)
                    yield pa.StructArray.from_arrays(
                        [ids[chunk], is_restored], ["ids", "restored"]
                    )

    encoded = F.arrow_udf(encode_batches, "ids array<int>, restored boolean")(
        F.make_valid_utf8("text")
    )
    restores_text = encoded["restored"] & F.coalesce(
        F.is_valid_utf8("text"), F.lit(True)
    )
    return docs.withColumns(
        {"token_ids": encoded["ids"], "restores_text": restores_text}
    )


def decode(encoded_docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null list yields null text. Control ids are skipped, null or out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, model)

    return encoded_docs.withColumn(
        "text", F.arrow_udf(decode_batch, "string")("token_ids")
    )


def encode_texts(
    texts: pa.Array, model: SentencePieceModel, segmenter: Segmenter
) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    words, word_offsets = _pretokenize(texts, model.adds_prefix)
    order = pc.sort_indices(words.dictionary).to_numpy()
    escaped_words = pc.replace_substring(
        words.dictionary.take(order), " ", SPACE_SYMBOL
    )
    ids, id_offsets = array("i"), array("i", [0])
    for piece_ids in segmenter.segment(escaped_words.to_numpy(zero_copy_only=False)):
        ids.extend(piece_ids)
        id_offsets.append(len(ids))
    ids_by_word = pa.ListArray.from_arrays(np.asarray(id_offsets), np.asarray(ids))
    ordered_ids = ids_by_word.take(
        np.argsort(order).astype(np.int32)[words.indices.to_numpy()]
    )
    values = ordered_ids.values.to_numpy()
    offsets = ordered_ids.offsets.to_numpy()[word_offsets]
    if not model.byte_ids:
        values, offsets = _collapse_unknown_runs(values, offsets, model.unknown_id)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values, mask=texts.is_null()
    )


def decode_ids(ids: pa.ListArray, model: SentencePieceModel) -> pa.Array:
    """Decode each list of token ids to text."""
    surfaces, surface_offsets = raw_bytes(pa.array(model.surfaces, pa.binary()))
    lengths = np.diff(surface_offsets)
    has_prefix = np.zeros(len(lengths), bool)
    prefixed_ids = [
        piece_id
        for piece, piece_id in model.ids.items()
        if piece.startswith(SPACE_SYMBOL)
    ]
    has_prefix[prefixed_ids] = model.adds_prefix
    counts = ids.value_lengths().fill_null(0).to_numpy()
    texts = []
    for chunk in batch_slices(counts, _BATCH_IDS):
        flat_ids = ids[chunk].flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(lengths)), flat_ids, model.unknown_id
        )
        sizes = lengths[flat_ids]
        data = surfaces[concat_ranges(surface_offsets[flat_ids], sizes)].tobytes()
        starts = counts_to_offsets(sizes)
        for start, end in pairwise(starts[counts_to_offsets(counts[chunk])].tolist()):
            if start < end:
                start += has_prefix[flat_ids[starts.searchsorted(start, "right") - 1]]
            texts.append(data[start:end].decode(errors="replace"))
    return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))


def _pretokenize(
    texts: pa.Array, adds_prefix: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's word offsets."""
    data, offsets = raw_bytes(pc.replace_substring(texts, SPACE_SYMBOL, " "))
    is_nonempty = np.diff(offsets) > 0
    if adds_prefix:
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + counts_to_offsets(is_nonempty)
    is_start = np.append(data == _SPACE, True)
    is_start[1:] &= ~is_start[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return words.dictionary_encode(), starts.searchsorted(offsets)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into one."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], counts_to_offsets(keep_mask)[offsets]

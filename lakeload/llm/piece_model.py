"""Load and validate SentencePiece model files."""

import os
import re
from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2 as schema

SPACE_SYMBOL = "▁"

_Piece = schema.ModelProto.SentencePiece
_Trainer = schema.TrainerSpec


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """Return the path of the model file ``name`` under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary and its tokenization settings.

    ``ids`` and ``scores`` cover the pieces that can match text, with :data:`SPACE_SYMBOL`
    representing a space. ``surfaces`` holds the bytes that each id decodes to. ``byte_ids`` is
    empty if the model has no byte fallback.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool


def read_model(path: str) -> SentencePieceModel:
    """Read a unigram or BPE model, raising ``ValueError`` if its ids cannot be reproduced."""
    with open(path, "rb") as file:
        model = schema.ModelProto.FromString(file.read())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    ids_by_type = {piece_type: {} for piece_type in _Piece.Type.values()}
    for piece_id, entry in enumerate(model.pieces):
        ids_by_type[entry.type][entry.piece] = piece_id
    ids = ids_by_type[_Piece.NORMAL]
    unsupported = {
        "a model type other than unigram or BPE": trainer.model_type > _Trainer.BPE,
        "character normalization": normalizer.precompiled_charsmap,
        "removal of extra white space": normalizer.remove_extra_whitespaces,
        "unescaped white space": not normalizer.escape_whitespaces,
        "white space as a suffix": trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": ids_by_type[_Piece.USER_DEFINED]
        or ids_by_type[_Piece.UNUSED],
        "pieces that span words": any(
            re.search(f"[^{SPACE_SYMBOL}]{SPACE_SYMBOL}", piece) for piece in ids
        ),
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"{path} uses {' and '.join(found)}, which is not supported")

    def decode_piece(entry: _Piece) -> bytes:
        if entry.type == _Piece.BYTE:
            return bytes([int(entry.piece[1:-1], 16)])
        special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: trainer.unk_surface}
        return special_surfaces.get(
            entry.type, entry.piece.replace(SPACE_SYMBOL, " ")
        ).encode()

    return SentencePieceModel(
        ids=ids,
        scores={piece: model.pieces[piece_id].score for piece, piece_id in ids.items()},
        surfaces=[decode_piece(entry) for entry in model.pieces],
        byte_ids=[piece_id for _, piece_id in sorted(ids_by_type[_Piece.BYTE].items())],
        unknown_id=next(iter(ids_by_type[_Piece.UNKNOWN].values())),
        is_bpe=trainer.model_type == _Trainer.BPE,
        adds_prefix=normalizer.add_dummy_prefix,
    )

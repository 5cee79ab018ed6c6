"""Tests that encoding matches the sentencepiece library and that decoding restores the input."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as schema

from lakeload.llm import pieces
from lakeload.llm.piece_model import default_model_path, read_model
from lakeload.llm.viterbi import Segmenter
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import to_multiset

TEXTS = st.lists(
    st.text() | st.text(" ▁\n.-=aehnt", max_size=60), min_size=1, max_size=20
)


def write_toy_model(path, model_type, byte_fallback):
    """Write a SentencePiece model with synthetic pieces and scores, and return its path."""
    model, rng = schema.ModelProto(), random.Random(0)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")
    multi_char_pieces = {
        rng.choice("▁aeht") + "".join(rng.choices("aehnt", k=n % 3 + 1))
        for n in range(150)
    }
    for piece in [*"▁aehnt", *sorted(multi_char_pieces)]:
        model.pieces.add(piece=piece, score=-rng.randint(1, 40) / 4)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(
    scope="module", params=[None, ("BPE", True), ("UNIGRAM", True), ("UNIGRAM", False)]
)
def tokenizer(request, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    path = (
        write_toy_model(model_dir / "toy", *request.param)
        if request.param
        else default_model_path()
    )
    model = read_model(path)
    return (
        model,
        Segmenter(model),
        sentencepiece.SentencePieceProcessor(model_file=path),
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(tokenizer, texts):
    model, segmenter, reference = tokenizer
    ids = pieces.encode_texts(pa.array(texts), model, segmenter)
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    decoded = pieces.decode_ids(ids, model).to_pylist()
    assert decoded == [
        reference.decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]


def test_documents_round_trip_losslessly(spark):
    model = read_model(default_model_path())
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "tab\tand\r\nline",
        "<s> 日本語 𝔸",
        "x" * 50_000,
    ]
    rows = [*enumerate([*texts, prose(1, 50_000)]), (None, "same"), (None, "same")]
    encoded_df = pieces.encode(
        with_clashing_columns(documents(spark, rows), "token_ids"), model
    )
    decoded_df = pieces.decode(encoded_df.drop("text"), model)
    assert to_multiset(
        decoded_df.select("doc_id", "text", "restores_text")
    ) == to_multiset((*r, True) for r in rows)


def test_flags_text_that_cannot_round_trip(spark):
    docs_df = spark.sql("SELECT explode(array('a▁b', string(X'61FF'))) AS text")
    encoded_df = pieces.encode(docs_df, read_model(default_model_path()))
    assert to_multiset(encoded_df.select("restores_text")) == to_multiset(
        [(False,), (False,)]
    )


def test_decodes_control_and_unknown_ids():
    ids = pa.array(
        [[1, 272, 2], [272, None], [99_999], [258], []], pa.list_(pa.int32())
    )
    decoded = pieces.decode_ids(ids, read_model(default_model_path()))
    assert decoded.to_pylist() == ["the", "the ⁇ ", " ⁇ ", "�", ""]


def test_rejects_model_that_normalizes_input(tmp_path):
    (tmp_path / "bare.model").write_bytes(schema.ModelProto().SerializeToString())
    with pytest.raises(ValueError, match="extra white space"):
        read_model(str(tmp_path / "bare.model"))


def test_handles_empty_input(spark):
    assert (
        pieces.encode(documents(spark, []), read_model(default_model_path())).collect()
        == []
    )

"""Tests for the built-in corpus queries and the pipeline, using tables in a corpus directory."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from lakeload.llm import queries
from lakeload.llm.piece_model import default_model_path
from lakeload.registry import get_equivalent_sql
from lakeload.runtime.frames import create_local_df
from tests.llm.support import cosine_matrix, replace_random_words, prose, split
from tests.llm.test_classifiers import insulting
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_secret_scan import ACCESS_KEY, find_high_confidence_secrets
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(scope="module")
def tokenizer():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def write_corpus(spark, corpus_dir, documents, labels):
    create_local_df(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["minhash_near_duplicates", "embedding_near_duplicates"]
)
def test_near_duplicate_groups_match_equivalent_sql(spark, data_dir, name):
    query = getattr(queries, name)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_equivalent_sql(query))
        actual_df = query(spark, data_dir)
        assert (actual_df.columns, to_multiset(actual_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifiers_predict_both_classes_on_holdout_set(
    spark, data_root, query, label, fold, folds
):
    predictions = {
        row.doc_id: row for row in query(spark, str(data_root / "sf0.1")).collect()
    }
    for doc_id, held_out, score, predicted in predictions.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    confusion_matrix = Counter(
        (row[label], predictions[row["doc_id"]].predicted)
        for row in pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
        if predictions[row["doc_id"]].held_out
    )
    assert (
        confusion_matrix[0, 1] + confusion_matrix[1, 0]
        < 0.03 * confusion_matrix.total()
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 6 * confusion_matrix[0, 1]
    )


def test_repeated_bytes(spark, data_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert to_multiset(queries.repeated_bytes(spark, data_dir)) == to_multiset(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in brute_force_remove_repeats(texts.items(), 200)
    )


def test_piece_ids(spark, data_dir, texts, tokenizer):
    ids_by_doc = {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert to_multiset(queries.piece_ids(spark, data_dir)) == to_multiset(expected)


def test_repeated_passages_cover_all_exact_duplicates(spark, data_dir, texts):
    first_doc_by_span = {}
    for row in sorted(queries.repeated_passages(spark, data_dir).collect()):
        words = split(texts[row.doc_id])
        assert len(split(row.kept_text)) == len(words) - row.n_removed
        for i in range(len(words) - 49):
            if (
                first_doc_by_span.setdefault(tuple(words[i : i + 50]), row.doc_id)
                < row.doc_id
            ):
                assert any(
                    passage.start <= i and i + 50 <= passage.end
                    for passage in row.passages
                )


def test_secrets_by_ownership(spark, data_dir, texts):
    for row in queries.secrets_by_ownership(spark, data_dir).collect():
        expected = find_high_confidence_secrets(texts[row.doc_id])
        spans = [":".join(map(str, secret)) for secret in expected]
        kinds = [kind for kind, *_ in expected]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))


def test_source_mix(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split(text)) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for row in rows:
        assert (
            row.taken <= 3 * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )


def test_nearest_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    ids = np.array(table["vec_id"])
    similarities = cosine_matrix(np.array(table["embedding"]))
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[i], neighbor_id)
        for i in query_indices
        for neighbor_id in ids[similarities[i].argsort()[-6:-1]]
    }
    actual = to_multiset(
        queries.nearest_embeddings(spark, data_dir).select("query_id", "vec_id")
    )
    assert actual.total() == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    texts = [(prose if doc_id % 5 else insulting)(doc_id, 100) for doc_id in range(200)]
    texts += [
        texts[1],
        replace_random_words(texts[2], 1, 0),
        f"{prose(900, 20)} {ACCESS_KEY}",
        None,
        "",
    ]
    sources = ["a" if doc_id < 20 else "b" for doc_id in range(200)] + [None] * 5
    documents = [
        (doc_id, text, None, sources[doc_id], None) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    corpus_dir = write_corpus(spark, tmp_path, [*documents, documents[3]], labels)

    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert not [doc_id for doc_id in copy_counts if doc_id % 5 == 0 or doc_id == 201]
    assert {copy_counts[doc_id] for doc_id in (1, 2, 3, 202, 203, 204)} == {3}
    assert 90 < sum(copy_counts[doc_id] for doc_id in range(20, 200)) < 135
    expected = dict(enumerate(texts)) | {202: f"{prose(900, 20)} [SECRET]"}
    for row in rows:
        text = expected[row.doc_id]
        assert row.token_ids == (None if text is None else tokenizer.encode(text))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

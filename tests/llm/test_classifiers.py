"""Test gradients against finite differences, and both classifiers on synthetic held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm import quality, recurrent, toxicity
from lakeload.llm.learning import sigmoid
from lakeload.llm.words import TokenizedTexts
from lakeload.runtime.frames import create_local_df
from tests.llm.support import documents, prose, with_clashing_columns, words
from tests.support import to_multiset


def insulting(seed, count):
    """Generate text with two synthetic toxic words that share a stem and have random suffixes."""
    tokens = words(seed, count)
    rng = random.Random(seed)
    for suffix in words(-seed, 2):
        tokens.insert(rng.randrange(count), f"zorg{suffix}")
    return " ".join(tokens)


def make_corrupted_text(seed):
    """Generate synthetic low-quality text by adding symbols or repeating words."""
    corruptions = [
        lambda word: f"{word} |",
        lambda word: f"{word}###",
        lambda word: f"{word} " * 5,
    ]
    return " ".join(map(corruptions[seed % 3], words(seed, 20 + seed % 100)))


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        (prose if doc_id % 5 else insulting)(doc_id, 20 + doc_id % 150)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (1, None),
        (None, 1),
        (2, 1),
    ]
    return toxicity.fit_toxicity(
        documents(spark, [*texts, None, ""]), make_labels_df(spark, labels * 2)
    )


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    word_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = recurrent.ForwardPass(
        weights, inputs, word_mask
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for step in (1, -2, 1):
            values += step * perturbation
            losses.append(
                recurrent.ForwardPass(weights, inputs, word_mask).logits @ logit_grads
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_windows_overlap_and_cover_every_word():
    tokenized = TokenizedTexts.split(
        pa.array([" ".join(f"{n}.{k}" for k in range(n)) for n in range(40)])
    )
    codes, word_mask = toxicity.Windows.over(tokenized, width=8, stride=6).codes(
        slice(None)
    )
    assert set(np.bincount(codes[word_mask], minlength=len(tokenized.codes))) == {1, 2}


def test_detects_toxicity_in_unseen_texts(toxicity_model):
    toxic_scores, clean_scores = (
        toxicity_model.score(
            pa.array([make_text(seed, seed % 300 + 1) for seed in range(1000, 1200)])
        )
        for make_text in (insulting, prose)
    )
    assert (toxic_scores >= 0.3).mean() > 0.97 and (clean_scores >= 0.3).mean() < 0.02


def test_detects_toxic_word_at_end_of_long_text(spark, toxicity_model):
    long_text = prose(5000, 60_000)
    rows = [
        (1, f"{long_text} ZORGumi!"),
        (2, long_text),
        (3, None),
        (4, " "),
        (None, "lo"),
        (None, "lo"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "score")
    clean_df = toxicity.drop_toxic(docs_df, toxicity_model).select("doc_id", "score")
    assert to_multiset(clean_df) == to_multiset(
        (doc_id, "other") for doc_id, _ in rows[1:]
    )
    scores = dict(
        toxicity.score_toxicity(docs_df, toxicity_model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[3] == scores[4] == 0 and 0.3 < scores[1] <= 1


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_non_negative_pu_risk_gradient_matches_finite_differences(prior):
    logits = np.random.default_rng(0).normal(size=40) + np.repeat([2, 0], 20)

    def objective(values):
        positive_mean = sigmoid(values[:20]).mean()
        unlabelled_mean = sigmoid(values[20:]).mean()
        negative_risk = unlabelled_mean - prior * positive_mean
        assert (negative_risk < 0) == (prior > 0.5)
        return (
            -negative_risk
            if negative_risk < 0
            else prior * (1 - positive_mean) + negative_risk
        )

    numerical_grads = [
        (objective(logits + 1e-6 * step) - objective(logits)) / 1e-6
        for step in np.eye(40)
    ]
    assert quality.risk_gradient(*np.split(logits, 2), prior) == pytest.approx(
        numerical_grads, abs=1e-7
    )


@pytest.mark.parametrize("good", [500, 850])
def test_learns_quality_and_class_prior_without_negative_labels(spark, good):
    texts = [
        prose(i, 20 + i % 200) if i < good else make_corrupted_text(i)
        for i in range(1000)
    ]
    rows = [*enumerate([*texts, None, ""]), (None, prose(1, 50_000))]
    docs_df = with_clashing_columns(documents(spark, rows), "score", "features")
    model = quality.fit_quality_model(docs_df, spark.range(0, good, 2).toDF("doc_id"))
    scores = dict(
        quality.score_quality(docs_df, model).select("doc_id", "score").collect()
    )
    assert model.prior == pytest.approx(good / 1000, abs=0.05)
    assert np.mean([(scores[i] >= 0.3) == (i < good) for i in range(1, 1000, 2)]) > 0.97
    assert scores[1000] == scores[1001] == 0 and 0 <= scores[None] <= 1


def test_feature_scaling_and_risk_include_unsampled_documents(spark):
    docs_df = documents(
        spark, [prose(i, 60) if i < 80 else make_corrupted_text(i) for i in range(120)]
    )
    trusted_df = spark.range(0, 80, 2).toDF("doc_id")
    sampled_model, full_model = (
        quality.fit_quality_model(
            docs_df, trusted_df, quality.TrainingConfig(max_unlabelled=limit, steps=0)
        )
        for limit in (5, 120)
    )
    assert sampled_model.prior == pytest.approx(full_model.prior)
    for name, weight in full_model.weights.items():
        assert sampled_model.weights[name] == pytest.approx(weight, abs=1e-5)
    scores = dict(
        quality.score_quality(docs_df, sampled_model)
        .select("doc_id", "score")
        .collect()
    )
    clean_scores, corrupted_scores = np.split(
        np.array([scores[i] for i in range(120)]), [80]
    )
    assert clean_scores.mean() > corrupted_scores.mean() + 0.1


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_scores_are_constant_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    labels_df = make_labels_df(spark, [])
    toxicity_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df)
    )
    quality_df = quality.score_quality(
        docs_df, quality.fit_quality_model(docs_df, labels_df)
    )
    assert to_multiset(toxicity_df.select("text", "score")) == to_multiset(
        (text, 0.0) for text in texts
    )
    assert to_multiset(quality_df.select("text", "score")) == to_multiset(
        (text, 0.5 * bool(text)) for text in texts
    )

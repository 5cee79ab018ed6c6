"""Score text quality using positive-unlabelled (PU) learning on trusted and unlabelled documents.

A crawl has no negative labels and is mostly good text, so it cannot serve as the negative class.
It is a mixture of both classes, however, so the negative risk equals the risk on the crawl minus
the positive class's contribution. This estimate is unbiased, and is kept non-negative as in
Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017). The class prior
(the fraction of good text) is the best-bin estimate of Garg et al. (2021) over the full corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.learning import Adam, Weights, sigmoid
from lakeload.llm.samples import draw
from lakeload.llm.steps import Columns, map_slices, materialize, iter_text_slices
from lakeload.llm.text_features import FEATURE_COUNT, extract_text_features

_BATCH_ROWS = 1024
_SCORE_BINS = 1000
_BIN_RISK = 0.1
_PRIOR_RANGE = (0.02, 0.98)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Training runs ``steps`` mini-batch steps on uniform samples of at most ``max_positives`` trusted
    and ``max_unlabelled`` unlabelled documents, then ``corpus_steps`` steps with the unlabelled
    risk computed on the full corpus. Feature scaling, the class prior and scoring also cover the
    full corpus.
    """

    hidden_units: int = 16
    max_positives: int = 40_000
    max_unlabelled: int = 60_000
    steps: int = 600
    seed: int = 0
    corpus_steps: int = 10


@dataclass(frozen=True)
class QualityModel:
    """A neural quality classifier over the output of :func:`.extract_text_features`.

    If ``weights`` is ``None``, any text containing words scores ``prior``.
    """

    prior: float
    weights: Weights | None = None

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's probability of being good text, or 0 if it has no words."""
        has_words = features.any(axis=1)
        if self.weights is None:
            return self.prior * has_words
        return sigmoid(_forward(self.weights, features)[1]) * has_words


@dataclass(frozen=True)
class UnlabelledDataset:
    """The materialized features of ``count`` documents, plus an in-memory ``sample``."""

    described: DataFrame
    count: int
    sample: np.ndarray

    def mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Average a vector over all documents. ``sum_fn`` returns its sum for a feature batch."""
        if len(self.sample) == self.count:
            return sum_fn(self.sample.astype(np.float64)) / self.count

        def sum_batch(batch: pa.RecordBatch) -> Columns:
            sums = sum_fn(_to_feature_matrix(batch["features"]).astype(np.float64))
            return np.arange(len(sums)), sums

        partial_sums = map_slices(
            self.described.select("features"), sum_batch, "place int, part double"
        )
        totals = sorted(partial_sums.groupBy("place").sum("part").collect())
        return np.array([total for _, total in totals]) / self.count


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model with the documents in ``trusted_ids`` as positives and all ``docs`` unlabelled.

    Texts without words are excluded, and rows with a null ``doc_id`` are only used as unlabelled
    data. With fewer than two trusted documents, return an untrained model with a prior of 0.5.
    """
    doc_features = materialize(_extract_features(docs))
    trusted_features = doc_features.join(
        trusted_ids.select("doc_id"), "doc_id", "left_semi"
    )
    positives = _sample_features(trusted_features, config.max_positives, config.seed)
    sample = _sample_features(doc_features, config.max_unlabelled, config.seed + 1)
    if len(positives) < 2 or not len(sample):
        return QualityModel(0.5)
    unlabelled = UnlabelledDataset(doc_features, doc_features.count(), sample)
    # The first model only needs to rank. Its held-out positives are used to estimate the prior.
    ranker = QualityModel(0.5, minimize_risk(positives[::2], unlabelled, 0.5, config))
    held_out_counts = np.bincount(
        _bin_scores(ranker.score(positives[1::2])), minlength=_SCORE_BINS
    )
    prior = estimate_best_bin_prior(
        held_out_counts, _score_histogram(doc_features, ranker)
    )
    return QualityModel(prior, minimize_risk(positives, unlabelled, prior, config))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed solely from the row's full ``text``.

    Null texts and texts without words score 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        feature_chunks = (
            extract_text_features(texts[chunk]) for chunk in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate([model.score(features) for features in feature_chunks])
        )

    return docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")(F.make_valid_utf8("text"))
    )


def estimate_best_bin_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from positive and unlabelled histograms in ascending score order.

    Above a threshold that few negatives reach, the unlabelled tail fraction is the prior times the
    positive tail fraction. The chosen threshold minimizes the upper confidence bound on that ratio.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    has_positives = positive_tail > 0
    positive_tail = positive_tail[has_positives]
    unlabelled_tail = unlabelled_tail[has_positives]
    sizes = np.array([positive_counts.sum(), unlabelled_counts.sum()])
    margin = np.sqrt(np.log(4 / _BIN_RISK) / (2 * sizes)).sum()
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *_PRIOR_RANGE)
    )


def risk_gradient(
    positive_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to the logits, positives first.

    Uses the sigmoid loss. A negative-class risk estimate below zero indicates overfitting, in which
    case the returned gradient pushes that estimate back towards zero instead.
    """
    positive_scores = sigmoid(positive_logits)
    unlabelled_scores = sigmoid(unlabelled_logits)
    grad_positive = (
        prior * positive_scores * (1 - positive_scores) / len(positive_scores)
    )
    grad_unlabelled = (
        unlabelled_scores * (1 - unlabelled_scores) / len(unlabelled_scores)
    )
    if unlabelled_scores.mean() - prior * positive_scores.mean() < 0:
        return np.append(grad_positive, -grad_unlabelled)
    return np.append(-2 * grad_positive, grad_unlabelled)


def minimize_risk(
    positives: np.ndarray,
    unlabelled: UnlabelledDataset,
    prior: float,
    config: TrainingConfig,
) -> Weights:
    """Fit a network with one hidden layer by gradient descent on the non-negative risk.

    Runs mini-batch steps on the sample, followed by full-batch steps on the whole corpus.
    """
    rng = np.random.default_rng(config.seed)
    units = config.hidden_units
    mean, mean_square = np.split(
        unlabelled.mean(lambda rows: np.hstack([rows, rows**2]).sum(0)), 2
    )
    scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + 0.05
    weights = {
        "hidden": rng.normal(0, 0.1, (positives.shape[1], units)),
        "hidden_bias": np.zeros(units),
        "output": rng.normal(0, 0.1, units),
        "output_bias": np.zeros(1),
    }
    optimizer = Adam(weights, rate=0.01, decay=0.1)
    for _ in range(config.steps):
        samples = [
            rng.choice(rows, _BATCH_ROWS) for rows in (positives, unlabelled.sample)
        ]
        batch = (np.concatenate(samples) - mean) / scale
        hidden, logits = _forward(weights, batch)
        grad_logits = risk_gradient(*np.split(logits, 2), prior)
        optimizer.step(_backward(weights, batch, hidden, grad_logits))

    def sum_scores_and_gradients(rows: np.ndarray) -> np.ndarray:
        scaled = (rows - mean) / scale
        hidden, logits = _forward(weights, scaled)
        scores = sigmoid(logits)
        gradients = _backward(weights, scaled, hidden, scores * (1 - scores))
        return np.concatenate(
            [[scores.sum()], *(gradients[name].ravel() for name in weights)]
        )

    ends = np.cumsum([weight.size for weight in weights.values()])
    for _ in range(config.corpus_steps):
        positive_term = prior * sum_scores_and_gradients(positives) / len(positives)
        negative_term = unlabelled.mean(sum_scores_and_gradients) - positive_term
        # As in the mini-batch steps, push the negative-class risk back up if it falls below zero.
        gradient = (
            -negative_term[1:]
            if negative_term[0] < 0
            else negative_term[1:] - positive_term[1:]
        )
        named_grads = zip(weights, np.split(gradient, ends[:-1]), strict=True)
        optimizer.step(
            {name: grad.reshape(weights[name].shape) for name, grad in named_grads}
        )
    weights["hidden"] /= scale[:, None]
    weights["hidden_bias"] -= mean @ weights["hidden"]
    return weights


def _forward(weights: Weights, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _backward(
    weights: Weights, features: np.ndarray, hidden: np.ndarray, grad_logits: np.ndarray
) -> Weights:
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    return {
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _extract_features(docs: DataFrame) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = extract_text_features(batch["text"])
        has_words = features.any(axis=1)
        rows = pa.FixedSizeListArray.from_arrays(
            features[has_words].ravel(), FEATURE_COUNT
        )
        return batch["doc_id"].filter(has_words), rows

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_slices(
        texts, featurize_batch, "doc_id long, features array<float>", "text"
    )


def _sample_features(doc_features: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    sample = draw(doc_features, doc_features.count(), max_rows, seed)
    return _to_feature_matrix(
        sample.select("features").toArrow()["features"].combine_chunks()
    )


def _score_histogram(doc_features: DataFrame, model: QualityModel) -> np.ndarray:
    def count_by_bin(batch: pa.RecordBatch) -> Columns:
        return np.unique(
            _bin_scores(model.score(_to_feature_matrix(batch["features"]))),
            return_counts=True,
        )

    partial_counts = map_slices(
        doc_features.select("features"), count_by_bin, "bin int, n long"
    )
    histogram = np.zeros(_SCORE_BINS, np.int64)
    for score_bin, doc_count in partial_counts.groupBy("bin").sum("n").collect():
        histogram[score_bin] = doc_count
    return histogram


def _bin_scores(scores: np.ndarray) -> np.ndarray:
    """Bin scores uniformly in log-odds space, because they cluster near 0 and 1."""
    log_odds = np.log(scores + 1e-13) - np.log(1 - scores + 1e-13)
    return np.interp(log_odds, (-30, 30), (0, _SCORE_BINS - 1)).astype(np.int64)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, FEATURE_COUNT)

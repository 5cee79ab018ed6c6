"""Scoring whole texts for toxicity with a recurrent network over overlapping windows.

A text is as toxic as its worst window, so one insult in a long document is not averaged away.
Labels cover whole documents, which makes training a multiple-instance problem: each epoch learns
from the currently worst window of every document, and from random windows of the clean ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import recurrent
from lakeload.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges
from lakeload.llm.learning import Adam, Weights, sigmoid
from lakeload.llm.samples import draw, get_ids_with_label
from lakeload.llm.steps import iter_text_slices
from lakeload.llm.word_vectors import EmbeddingIndices, WordVectors
from lakeload.llm.words import TokenizedTexts, shingle_hashes
from lakeload.runtime.frames import create_local_df

_WINDOWS_PER_CHUNK = 512
_BATCH_WINDOWS = 64
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the network and the bounds of its training.

    It is fitted on whole texts: at most ``max_toxic`` toxic and ``max_clean`` clean ones, thinned
    evenly to ``max_bytes`` in all. Scoring has no such bounds.
    """

    window_words: int = 32
    stride_words: int = 24
    embedding_width: int = 6
    hidden_units: int = 12
    max_toxic: int = 1500
    max_clean: int = 3000
    max_bytes: int = 12_000_000
    epochs: int = 3
    steps_per_epoch: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "The stride must be positive and leave no words between windows"
            )


@dataclass(frozen=True)
class Windows:
    """Overlapping windows over all words of some texts. Even an empty text has one."""

    words: TokenizedTexts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def over(cls, words: TokenizedTexts, width: int, stride: int) -> "Windows":
        """Windows of ``width`` words every ``stride`` words, up to the end of each text."""
        counts = 1 + -(-np.maximum(words.counts - width, 0) // stride)
        starts = np.repeat(words.offsets[:-1], counts) + stride * concat_ranges(
            0 * counts, counts
        )
        return cls(
            words,
            starts,
            np.repeat(words.offsets[1:], counts),
            counts_to_offsets(counts),
            width,
        )

    def codes(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The word codes of the ``chosen`` windows as (step, window), and which are not padding."""
        places = self.starts[chosen] + np.arange(self.width)[:, None]
        return self.words.codes.take(places, mode="clip"), places < self.ends[chosen]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """For each text, its window of highest score."""
        return np.lexsort((scores, counts_to_run_ids(np.diff(self.offsets))))[
            self.offsets[1:] - 1
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Without one, every text with words scores ``base_rate``."""

    training: TrainingConfig
    base_rate: float
    vectors: WordVectors | None = None
    weights: Weights | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic. A null text, or one without words, scores 0."""
        words = TokenizedTexts.split(texts)
        if self.weights is None or not len(words.codes):
            return self.base_rate * (words.counts > 0)
        windows = Windows.over(
            words, self.training.window_words, self.training.stride_words
        )
        logits = self.window_logits(windows, self.vectors.spell(words.vocabulary))
        worst = np.maximum.reduceat(logits, windows.offsets[:-1])
        return sigmoid(worst.astype(np.float64)) * (words.counts > 0)

    def window_logits(self, windows: Windows, spelling: EmbeddingIndices) -> np.ndarray:
        """The network's output for every window."""
        embedded = self.vectors.embed(spelling)
        logits = []
        for start in range(0, len(windows.starts), _WINDOWS_PER_CHUNK):
            codes, is_word = windows.codes(slice(start, start + _WINDOWS_PER_CHUNK))
            logits.append(self.evaluate(embedded, codes, is_word).logits)
        return np.concatenate(logits)

    def evaluate(
        self, embedded: np.ndarray, codes: np.ndarray, is_word: np.ndarray
    ) -> recurrent.ForwardPass:
        """Run the network over windows of ``codes``, which are rows of ``embedded``."""
        inputs = embedded.take(codes, axis=0).transpose(0, 2, 1)
        return recurrent.ForwardPass(self.weights, inputs, is_word)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` gives a ``label`` of 0 or 1.

    Null ids, null labels, ids with conflicting labels and texts without words are not learned from.
    Unless both labels remain, the model gives every text the share of toxic labels.
    """
    words, targets, base_rate = _sample_training_data(docs, labels, training)
    pa.default_memory_pool().release_unused()
    if len(set(targets)) < 2:
        return ToxicityModel(training, base_rate)
    return _train(words, targets, base_rate, training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, which depends on the whole ``text`` and on nothing else."""
    return docs.withColumn("score", _build_score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """The rows, unchanged, that score below ``threshold``. Null and empty texts stay."""
    return docs.filter(_build_score_column(model) < threshold)


def _build_score_column(model: ToxicityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.score(texts[part]) for part in iter_text_slices(texts)]
            )
        )

    return F.arrow_udf(score, "double")(F.make_valid_utf8("text"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[TokenizedTexts, np.ndarray, float]:
    """The texts to learn from, their labels, and the toxic share of all labels."""
    counts, drawn = [], []
    for label, most in enumerate((training.max_clean, training.max_toxic)):
        ids = get_ids_with_label(labels, label)
        counts.append(ids.count())
        drawn += [
            (key, label)
            for (key,) in draw(ids, counts[-1], most, training.seed).collect()
        ]
    wanted = create_local_df(docs.sparkSession, drawn, "doc_id long, label int")
    order = [F.xxhash64("doc_id"), "doc_id", "text"]
    sample = (
        docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        .join(F.broadcast(wanted), "doc_id")
        .filter(F.octet_length("text") <= training.max_bytes // 2)
        .distinct()
        .withColumn(
            "filled", F.sum(F.octet_length("text")).over(Window.orderBy(*order))
        )
        .filter(F.col("filled") <= training.max_bytes)
        .toArrow()
    )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    originals = _deduplicate_by_minhash(texts)
    return (
        TokenizedTexts.split(texts.take(originals)),
        targets[originals],
        counts[1] / max(sum(counts), 1),
    )


def _deduplicate_by_minhash(texts: pa.Array) -> np.ndarray:
    """One text for each least shingle hash. Copies would make their every word look telling."""
    originals = {}
    for part in iter_text_slices(texts):
        words = TokenizedTexts.split(texts[part])
        shingles, counts = shingle_hashes(words.hashes(), words.counts, 5)
        filled = np.flatnonzero(counts)
        least = np.minimum.reduceat(shingles, counts_to_offsets(counts)[filled])
        originals.update(zip(least, part.start + filled, strict=True))
    return np.fromiter(originals.values(), np.int64)


def _train(
    words: TokenizedTexts,
    labels: np.ndarray,
    base_rate: float,
    training: TrainingConfig,
) -> ToxicityModel:
    random = np.random.default_rng(training.seed)
    vectors = WordVectors.from_evidence(words, labels, training.embedding_width, random)
    weights = recurrent.init_weights(
        2 * training.embedding_width, training.hidden_units, random
    )
    model = ToxicityModel(training, base_rate, vectors, weights)
    optimizer = Adam(weights, _DENSE_LEARNING_RATE, decay=0.1)
    spelling = vectors.spell(words.vocabulary)
    windows = Windows.over(words, training.window_words, training.stride_words)
    clean = np.flatnonzero(np.repeat(labels == 0, np.diff(windows.offsets)))
    quarter = _BATCH_WINDOWS // 4
    targets = (np.arange(_BATCH_WINDOWS) < quarter).astype(np.float32)
    # Batches hold a fixed share of toxic windows, and these weights restore the true one.
    shares = np.where(targets, base_rate / quarter, (1 - base_rate) / (3 * quarter))

    evidence = vectors.embed(spelling)[:, :: training.embedding_width].sum(axis=1)
    codes, is_word = windows.codes(slice(None))
    suspicion = (evidence[codes] * is_word).max(axis=0)
    for epoch in range(training.epochs):
        worst = windows.worst(
            model.window_logits(windows, spelling) if epoch else suspicion
        )
        pools = [worst[labels == 1], worst[labels == 0], worst[labels == 0], clean]
        for _ in range(training.steps_per_epoch):
            chosen = np.concatenate([random.choice(pool, quarter) for pool in pools])
            codes, is_word = windows.codes(chosen)
            used, codes = np.unique(codes, return_inverse=True)
            spelled = spelling.take(used)
            embedded = vectors.embed(spelled)
            run = model.evaluate(embedded, codes, is_word)
            errors = (shares * (sigmoid(run.logits) - targets)).astype(np.float32)
            gradients, by_inputs = run.gradients(errors)
            optimizer.step(gradients)
            by_word = np.zeros_like(embedded)
            np.add.at(by_word, codes, by_inputs.transpose(0, 2, 1))
            vectors.descend(spelled, _EMBEDDING_LEARNING_RATE * by_word)
    return model

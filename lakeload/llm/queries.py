"""Queries that run each operator on a full table in a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    embedding_duplicates,
    mixing,
    near_duplicates,
    passages,
    permutation_index,
    pieces,
    quality,
    repeats,
    secret_scan,
    tables,
    toxicity,
)
from lakeload.llm.minhash import MinHashConfig
from lakeload.llm.piece_model import default_model_path, read_model
from lakeload.llm.samples import get_ids_with_label

_DECISION_THRESHOLD = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = tables.documents(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, tables.read_training_labels(spark, data_dir, "toxic")
    )
    return _to_predictions(toxicity.score_toxicity(docs, model), "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model that uses only the positive training labels."""
    docs = tables.documents(spark, data_dir)
    trusted_ids = get_ids_with_label(
        tables.read_training_labels(spark, data_dir, "quality"), 1
    )
    return _to_predictions(
        quality.score_quality(docs, quality.fit_quality_model(docs, trusted_ids)),
        "quality",
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 over three-word shingles."""
    config = MinHashConfig(shingle_words=3, threshold=0.85)
    return near_duplicates.cluster_near_duplicates(
        tables.documents(spark, data_dir), config
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and output checksums."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(
        tables.documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether its text round-trips."""
    model = read_model(model_path or default_model_path())
    return pieces.encode(tables.documents(spark, data_dir), model).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").alias("n_tokens"),
        "restores_text",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and remove passages of at least 50 words that are near-duplicates of earlier ones."""
    lengths = F.transform("passages", lambda passage: passage.end - passage.start)
    return passages.remove_repeated_passages(tables.documents(spark, data_dir)).select(
        "doc_id",
        F.size("passages").cast("long").alias("n_spans"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias(
            "n_removed"
        ),
        "passages",
        "kept_text",
    )


def secrets_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each source as an owner and each document as a repository."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        parts = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(parts, ",")

    def count_by_verdict(verdict: str) -> Column:
        return F.size(
            F.filter("secrets", lambda secret: secret.verdict == verdict)
        ).cast("long")

    high_confidence_kinds = secret_scan.HIGH_CONFIDENCE_KINDS
    return secret_scan.find_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            count_by_verdict(verdict).alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix the same size as the corpus."""
    docs = tables.documents(spark, data_dir)
    plan = mixing.plan_mix(
        mixing.with_round_robin_weights(mixing.compute_source_sizes(docs))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.sample_copy_counts(docs, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and cluster at a cosine similarity threshold of 0.9."""
    return embedding_duplicates.cluster_embeddings(
        tables.embeddings(spark, data_dir), threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = tables.embeddings(spark, data_dir)
    return permutation_index.nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def _to_predictions(scored_docs: DataFrame, label: str) -> DataFrame:
    predicted = (F.col("score") >= _DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", tables.is_held_out(label).alias("held_out"), "score", predicted
    )

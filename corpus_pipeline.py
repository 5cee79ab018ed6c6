"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import mixing, near_duplicates, pieces, secret_scan, tables, toxicity
from lakeload.llm.piece_model import default_model_path, read_model
from lakeload.llm.steps import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty text."""
    labels = tables.read_training_labels(spark, sf_dir, "toxic")
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(tables.documents(spark, sf_dir), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts without words are not grouped."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected credentials and update ``n_chars``. No documents are dropped."""
    return secret_scan.mask_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2, 3. Copies keep their id."""
    plan = mixing.plan_mix(
        mixing.with_round_robin_weights(mixing.compute_source_sizes(docs))
    )
    return mixing.mix(docs, plan)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Nulls are preserved."""
    encoded = pieces.encode(docs, read_model(default_model_path()))
    n_tokens = F.array_size("token_ids").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "restores_text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

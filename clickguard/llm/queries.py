"""Predefined queries over a corpus directory. Each applies one operator and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from clickguard.llm import corpus
from clickguard.llm.batches import sanitise_text
from clickguard.llm.bpe import with_round_trip
from clickguard.llm.corpus import read_documents
from clickguard.llm.language import UNDETERMINED, train_languages, with_language
from clickguard.llm.line_cleaning import clean_lines
from clickguard.llm.minhash import SimilarityConfig
from clickguard.llm.mixing import mix_sources
from clickguard.llm.near_duplicates import find_near_duplicate_clusters
from clickguard.llm.quality import with_quality
from clickguard.llm.token_counts import with_token_count
from clickguard.llm.toxicity import with_toxicity
from clickguard.llm.vocabulary import load_vocabulary

CONTEXT_TOKENS = 2048
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def _select_predictions(
    scored: DataFrame, score_col: str, prediction_col: str
) -> DataFrame:
    columns = (
        "doc_id",
        corpus.is_label_held_out(),
        score_col,
        col(prediction_col).cast("int"),
    )
    return scored.select(*columns).toDF("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        with_toxicity(docs, corpus.build_toxicity_model(docs, data_dir)),
        "toxicity",
        "is_toxic",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` documents or any negative labels."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        with_quality(docs, corpus.build_quality_model(docs, data_dir)),
        "quality",
        "is_good",
    )


def cleaning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failing lines per rule, keep flag and cleaned-text digest."""
    cleaned = clean_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("cleaned_sha256", sha2("cleaned_text", 256)).drop(
        "text", "cleaned_text"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language, flagging low-confidence predictions as ``rejected``."""
    docs = read_documents(spark, data_dir)
    held_out = corpus.is_language_held_out()
    predictions = with_language(docs, train_languages(docs.filter(~held_out)))
    columns = (
        "doc_id",
        held_out,
        "nearest_language",
        "language_score",
        col("language") == UNDETERMINED,
    )
    return predictions.select(*columns).toDF(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicate_clusters(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each document's token ids and decoded text, for validating training shards."""
    decoded = with_round_trip(
        read_documents(spark, data_dir), load_vocabulary(corpus.VOCABULARY_FILE)
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def compute_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    token_counts = with_token_count(
        read_documents(spark, data_dir), load_vocabulary(corpus.VOCABULARY_FILE)
    )
    n_bytes = octet_length(sanitise_text("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def compute_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the same size as the corpus."""
    return (
        mix_sources(read_documents(spark, data_dir), corpus.source_weights)
        .usage()
        .withColumnRenamed("id", "doc_id")
    )

"""Corpus table readers, plus the holdout splits and defaults shared by the built-in queries and the pipeline."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from clickguard.llm.quality import QualityModel, train_quality
from clickguard.llm.toxicity import ToxicityModel, train_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, and 0 or 1 for ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Return whether a document is in the 20% test split for labels. False for a null id."""
    return _in_fold(0, 5)


def is_language_held_out() -> Column:
    """Return whether a document is in the 25% test split for language identification. False for a null id."""
    return _in_fold(2, 4)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding held-out labels."""
    return train_toxicity(
        docs, read_labels(docs.sparkSession, data_dir).filter(~is_label_held_out())
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the training split of ``docs``. Only positive labels are used, as the trusted set."""
    positive_labels = read_labels(docs.sparkSession, data_dir).filter(
        ~is_label_held_out() & (col("quality") == 1)
    )
    return train_quality(docs.filter(~is_label_held_out()), positive_labels)


def source_weights(sources: list[str | None]) -> list[int]:
    """Assign weights to the sorted sources by cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

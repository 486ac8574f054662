"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalised TF-IDF vectors over hashed character n-grams. Each language's texts are
clustered, because a single mean vector is a poor fit for a language with multiple scripts or very different registers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from clickguard.llm.arrays import SparseMatrix, lengths_to_offsets
from clickguard.llm.batches import (
    count_keys,
    iter_slices,
    sanitise_text,
    with_computed_columns,
)
from clickguard.llm.ngrams import count_ngrams
from clickguard.llm.sampling import sample_texts

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 4)
_HASH_BITS = 16
_WIDTH = 1 << _HASH_BITS
_LETTER = r"\p{L}"

_CLUSTERING_ROUNDS = 10

# A language's radius covers this fraction of its examples. The minimum guards against small or low-variance samples.
_COVERAGE = 0.99
_MIN_RADIUS = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """N-gram IDF weights and unit-length ``centroids``, each with a language and a radius in cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, nearest language and cosine similarity to the nearest centroid."""
        undetermined = np.full(len(texts), UNDETERMINED)
        if not len(self.centroids):
            return undetermined, undetermined, np.zeros(len(texts))
        vectors = _tfidf_vectors(texts, self.idf)
        similarities = np.array([vectors.dot(centroid) for centroid in self.centroids])
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER))
        centroid_ids = similarities.argmax(axis=0)
        scores = has_letter * np.minimum(similarities.max(axis=0), 1.0)
        nearest = np.where(has_letter, self.languages[centroid_ids], undetermined)
        return (
            np.where(1 - scores <= self.radii[centroid_ids], nearest, undetermined),
            nearest,
            scores,
        )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> SparseMatrix:
    counts = count_ngrams(texts, NGRAM_LENGTHS, _HASH_BITS)
    return replace(counts, values=counts.values * idf[counts.columns]).normalised()


def _stack_rows(matrices: list[SparseMatrix]) -> SparseMatrix:
    *row_offsets, height = lengths_to_offsets([matrix.height for matrix in matrices])
    entries = [
        (matrix.rows + offset, matrix.columns, matrix.values)
        for matrix, offset in zip(matrices, row_offsets)
    ]
    return SparseMatrix(height, *map(np.concatenate, zip(*entries)))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = np.unique_counts(
            count_ngrams(texts, NGRAM_LENGTHS, _HASH_BITS).columns
        )
        # A sentinel key after the last n-gram bucket holds the document count.
        return np.append(ngrams, _WIDTH), np.append(counts, len(texts))

    table = count_keys(docs, count_document_frequencies, col("text")).toArrow()
    counts = np.zeros(_WIDTH + 1)
    counts[table["key"].to_numpy()] = table["count"].to_numpy()
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _spherical_k_means(
    vectors: SparseMatrix, k: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return up to ``k`` unit centroids, initialised from the first rows, and each row's highest cosine similarity."""
    assignments = np.arange(vectors.height)
    for _ in range(_CLUSTERING_ROUNDS):
        sums = [
            vectors.weighted_sum(assignments == cluster_id, _WIDTH)
            for cluster_id in np.unique(assignments)[:k]
        ]
        centroids = [total / (np.linalg.norm(total) or 1) for total in sums]
        similarities = np.array([vectors.dot(centroid) for centroid in centroids])
        assignments, previous_assignments = similarities.argmax(axis=0), assignments
        if np.array_equal(assignments, previous_assignments):
            break
    return centroids, similarities.max(axis=0)


def train_languages(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the documents that have a language label and contain at least one letter.

    Document frequencies are computed over all such documents. Each language is clustered in its own task, on a
    sample of up to ``max_examples_per_language`` distinct texts with a non-null id.
    """
    label = col(label_col).cast("string").alias("label")
    labelled_docs = docs.select(
        col(id_col).alias("id"), label, sanitise_text(text_col).alias("text")
    ).dropna(subset="label")
    training_docs = labelled_docs.filter(col("text").rlike(_LETTER))
    idf = _inverse_document_frequencies(training_docs)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        shuffled_texts = examples.sort_by("order")["text"].combine_chunks()
        vectors = _stack_rows(
            [_tfidf_vectors(batch, idf) for (batch,) in iter_slices([shuffled_texts])]
        )
        centroids, similarities = _spherical_k_means(vectors, centroids_per_language)
        radius = max(np.quantile(1 - similarities, _COVERAGE), _MIN_RADIUS)
        flat_centroids = np.concatenate(centroids, dtype=np.float32)
        return pa.table(
            {
                "label": examples["label"][:1],
                "radius": [radius],
                "centroids": [flat_centroids],
            }
        )

    sample = sample_texts(
        training_docs, labelled_docs.drop("text"), max_examples_per_language
    ).withColumn("order", xxhash64("text"))
    clustered = sample.groupBy("label").applyInArrow(
        fit_centroids, "label string, radius double, centroids array<float>"
    )
    table = clustered.toArrow().sort_by("label")
    counts = np.asarray(pc.list_value_length(table["centroids"])) // _WIDTH
    centroids = np.asarray(pc.list_flatten(table["centroids"])).reshape(-1, _WIDTH)
    return LanguageModel(
        idf,
        centroids,
        *(np.repeat(table[name].to_numpy(), counts) for name in ("label", "radius")),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``language``, ``nearest_language`` and ``language_score`` (cosine similarity) without a shuffle.

    ``language`` is ``und`` if the text is outside the nearest language's radius. Both language columns are ``und``,
    with score 0, if the text is null or has no letters, or if the model is empty. Ties go to the code that sorts first.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    schema = "language string, nearest_language string, language_score double"
    return with_computed_columns(docs, schema, model.classify, sanitise_text(text_col))

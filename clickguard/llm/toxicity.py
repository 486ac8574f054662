"""Toxicity classifier: a linear model over character n-grams scaled by their naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). Weights are non-negative, so adding harmless
text cannot lower a score. N-gram counts are capped at three per text, which distinguishes a repeated abusive stem
from a harmless word that happens to contain it, without letting counts grow with text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, shiftright, xxhash64

from clickguard.llm.arrays import (
    SparseMatrix,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    sigmoid,
)
from clickguard.llm.batches import (
    count_keys,
    sanitise_text,
    filter_by_text,
    with_computed_columns,
)
from clickguard.llm.ngrams import count_ngrams
from clickguard.llm.sampling import sample_texts
from clickguard.storage.workspace import materialize, scratch_space

NGRAM_LENGTHS = range(3, 9)
_HASH_BITS = 44
_PREFILTER_BITS = 18
_MAX_COUNT = 3

# A candidate n-gram must occur in several toxic texts, and at a clearly higher rate than in clean texts.
_MIN_TOXIC_TEXTS = 2
_MIN_RATIO = 1.0

_L1_PENALTY = 1.0
_L2_PENALTY = 1.0
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with sorted n-gram hashes, their log-odds weights per occurrence, and a ``bias`` term."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _count_occurrences(texts, self.ngrams).dot(self.weights) + self.bias
        )


def _count_occurrences(texts: pa.Array, ngrams: np.ndarray) -> SparseMatrix:
    """Count each of the sorted ``ngrams`` in each text, capped at ``_MAX_COUNT``."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[ngrams >> _HASH_BITS - _PREFILTER_BITS] = True
    ngram_counts = count_ngrams(texts, NGRAM_LENGTHS, _HASH_BITS, prefilter)
    columns = np.searchsorted(ngrams, ngram_counts.columns)
    is_known = np.append(ngrams, -1)[columns] == ngram_counts.columns
    return SparseMatrix(
        len(texts),
        ngram_counts.rows[is_known],
        columns[is_known],
        np.minimum(ngram_counts.values[is_known], _MAX_COUNT),
    )


def _log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``limit`` n-grams most indicative of toxicity, sorted by hash, and their log-count ratios."""

    def count_by_ngram_and_label(
        texts: pa.Array, labels: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        ngram_counts = count_ngrams(texts, NGRAM_LENGTHS, _HASH_BITS)
        return np.unique_counts(
            2 * ngram_counts.columns + np.asarray(labels)[ngram_counts.rows]
        )

    label = col("key") % 2
    toxic = col("toxic")
    clean = col("clean")
    # Additive smoothing: one pseudocount per n-gram, split in proportion to class size so it favours neither class.
    smoothing = 1 / (n_toxic + n_clean)
    top_ngrams = (
        count_keys(examples, count_by_ngram_and_label, col("text"), col("label"))
        .groupBy(shiftright("key", 1).alias("ngram"))
        .agg(
            F.sum(col("count") * label).alias("toxic"),
            F.sum(col("count") * (1 - label)).alias("clean"),
        )
        .withColumn(
            "ratio", log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
        )
        .filter((toxic >= _MIN_TOXIC_TEXTS) & (col("ratio") >= _MIN_RATIO))
        .orderBy((toxic * col("ratio")).desc(), "ngram")
        .limit(limit)
        .toArrow()
        .sort_by("ngram")
    )
    return top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _fit_logistic(
    features: SparseMatrix, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with an elastic-net penalty, using accelerated projected gradient descent."""
    # Upper bounds on the curvature of the loss give a safe step size per weight.
    row_sums = features.dot(np.ones(n_features)) + 1
    curvature = (
        np.append(features.weighted_sum(row_sums, n_features), row_sums.sum()) / 4
        + _L2_PENALTY
    )
    params = lookahead = np.append(
        np.zeros(n_features), np.log(labels.mean() / (1 - labels.mean()))
    )
    for step in range(_TRAINING_STEPS):
        errors = sigmoid(features.dot(lookahead) + lookahead[-1]) - labels
        gradient = (
            features.weighted_sum(errors, n_features)
            + _L1_PENALTY
            + _L2_PENALTY * lookahead[:-1]
        )
        updated = lookahead - np.append(gradient, errors.sum()) / curvature
        updated[:-1] = np.maximum(updated[:-1], 0)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], float(params[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_class: int = 8_000,
    max_ngrams: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on 0/1 ``labels``, sampling at most ``max_examples_per_class`` examples of each class.

    Spark counts the n-grams and selects the top ``max_ngrams``. Only their per-example counts are collected
    for fitting. Null labels are ignored, duplicate texts count once, and an id with both labels is treated as toxic.
    If either class has no examples, the model classifies nothing as toxic.
    """
    resolved_labels = labels.groupBy(col(id_col).alias("id")).agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    texts = docs.select(col(id_col).alias("id"), sanitise_text(text_col).alias("text"))
    with scratch_space():
        sample = sample_texts(
            texts, resolved_labels.filter("label IN (0, 1)"), max_examples_per_class
        )
        examples = materialize(sample, "examples")
        class_sizes = dict(examples.groupBy("label").count().collect())
        if len(class_sizes) < 2:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        ngrams, ratios = _log_count_ratios(
            examples, class_sizes[1], class_sizes[0], max_ngrams
        )

        def extract_features(texts: pa.Array) -> list[pa.Array]:
            occurrences = _count_occurrences(texts, ngrams)
            offsets = lengths_to_offsets(
                np.bincount(occurrences.rows, minlength=len(texts))
            )
            return [
                to_list_array(occurrences.columns, offsets),
                to_list_array(occurrences.values, offsets),
            ]

        features_df = with_computed_columns(
            examples,
            "ngrams array<int>, counts array<tinyint>",
            extract_features,
            col("text"),
        )
        table = (
            features_df.withColumn("order", xxhash64("text", "label"))
            .drop("text")
            .toArrow()
            .sort_by("order")
        )
    ngram_lists = table["ngrams"].combine_chunks()
    columns = np.asarray(ngram_lists.values)
    counts = np.asarray(pc.list_flatten(table["counts"]))
    features = SparseMatrix(
        len(ngram_lists),
        parent_indices(np.asarray(ngram_lists.offsets)),
        columns,
        counts * ratios[columns],
    )
    weights, bias = _fit_logistic(features, table["label"].to_numpy(), len(ngrams))
    return ToxicityModel(ngrams[weights > 0], (weights * ratios)[weights > 0], bias)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``is_toxic`` for scores of at least ``threshold``. Does not shuffle.

    A null or empty text gets the model's minimum score, like any other text with no matching n-grams.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    scored = with_computed_columns(
        docs,
        "toxicity double",
        lambda texts: [model.scores(texts)],
        sanitise_text(text_col),
    )
    return scored.withColumn("is_toxic", col("toxicity") >= threshold)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_toxicity`` would flag as toxic, leaving the columns unchanged."""
    return filter_by_text(docs, lambda texts: model.scores(texts) < threshold, text_col)

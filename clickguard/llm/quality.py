"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text, with no negative labels.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). This requires the class prior (the fraction of good text in the corpus), which is estimated from
the same two samples as in Garg et al., "Mixture Proportion Estimation and PU Learning" (2021). The features describe
the form of a text rather than its topic, so that the model doesn't overfit to the topics of the trusted documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from clickguard.llm.arrays import (
    to_list_array,
    parent_indices,
    to_raw_bytes,
    sequence_sums,
    sigmoid,
)
from clickguard.llm.batches import sanitise_text, filter_by_text, with_computed_columns
from clickguard.llm.sampling import sample_texts
from clickguard.llm.words import Words

# ASCII character classes whose relative frequencies are used as features. All other bytes form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'`",
    "()[]{}<>",
    "#$%&*@^~",
    "|\\/",
    "+-=_",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        [chr(byte) in chars for chars in (*_CHAR_CLASSES, chr(byte))].index(True)
        for byte in range(256)
    ]
)
_N_FEATURES = len(_CHAR_CLASSES) + 1 + 5

_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 15
_PHRASE_WORDS = 3

_L2_PENALTY = 1e-3
_LEARNING_RATE = 0.1
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``extract_text_features`` output. ``prior`` is the estimated fraction of good text."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. Texts with no words score 0."""
        has_words = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(texts))) > 0
        return has_words * sigmoid(
            (extract_text_features(texts) * self.weights).sum(axis=1) + self.bias
        )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the fractions of each character class and of short, long, uppercase and repeated words.

    A square-root transform is applied so that rare and common features have similar variance.
    """
    data, offsets = to_raw_bytes(texts)
    n_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        parent_indices(offsets) * n_classes + _BYTE_TO_CHAR_CLASS.take(data),
        minlength=len(texts) * n_classes,
    )
    words = Words.of(texts)
    lengths = np.asarray(pc.utf8_length(words.spellings))
    same_as_previous = (
        np.diff(parent_indices(words.offsets) << 32 | words.ids, prepend=-1) == 0
    )
    word_counts = [
        words.total(lengths <= _SHORT_WORD_LENGTH),
        words.total(lengths >= _LONG_WORD_LENGTH),
        words.total(pc.utf8_is_upper(words.spellings)),
        sequence_sums(same_as_previous, words.offsets),
        words.repeated(_PHRASE_WORDS),
    ]
    class_fractions = class_counts.reshape(-1, n_classes).T / np.maximum(
        np.diff(offsets), 1
    )
    return np.sqrt(
        np.vstack([class_fractions, word_counts / np.maximum(words.counts(), 1)])
    ).T


def _optimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial_weights: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L2 penalty on all weights except the last (the bias)."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + _L2_PENALTY * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _fit_logistic(trusted: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression that separates trusted from unlabelled rows, and return its weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unlabelled_grad - sigmoid(-trusted @ weights) @ trusted / len(trusted)

    return _optimise_with_adam(compute_gradient, np.zeros(trusted.shape[1]))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of unlabelled rows that are positive, i.e. resemble the trusted ones.

    Above a score that almost no negatives reach, the prior is the ratio of the two samples' tail probabilities. The
    threshold with the lowest upper confidence bound is used, based on out-of-fold scores. Both inputs need at least
    two rows and a last column of ones.
    """
    models = [
        _fit_logistic(trusted[1 - fold :: 2], unlabelled[1 - fold :: 2])
        for fold in (0, 1)
    ]
    trusted_scores, unlabelled_scores = (
        np.sort(
            np.concatenate(
                [features[fold::2] @ weights for fold, weights in enumerate(models)]
            )
        )
        for features in (trusted, unlabelled)
    )
    trusted_tail, unlabelled_tail = (
        1 - np.searchsorted(scores, trusted_scores) / len(scores)
        for scores in (trusted_scores, unlabelled_scores)
    )
    confidence_margin = len(trusted_scores) ** -0.5 + len(unlabelled_scores) ** -0.5
    best_index = np.argmin((unlabelled_tail + confidence_margin) / trusted_tail)
    return min(1.0, float(unlabelled_tail[best_index] / trusted_tail[best_index]))


def minimise_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the loss on all unlabelled text minus the positives' contribution. When that estimate
    falls below zero the model is overfitting, so the step performs gradient ascent on it instead.
    """

    def compute_mean_score_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
            compute_mean_score_and_grad(trusted, weights),
            compute_mean_score_and_grad(unlabelled, weights),
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        return (
            negative_grad - prior * positive_grad
            if unlabelled_mean >= prior * positive_mean
            else -negative_grad
        )

    # The sigmoid loss saturates far from the decision boundary, so warm-start from the convex logistic fit.
    return _optimise_with_adam(compute_gradient, _fit_logistic(trusted, unlabelled))


def fit_quality(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model on two feature matrices from ``extract_text_features``.

    If either has fewer than two rows, the model classifies every text that contains a word as good.
    """
    if min(len(trusted), len(unlabelled)) < 2:
        return QualityModel(np.zeros(_N_FEATURES), np.inf, 1.0)
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02
    samples = [
        np.column_stack([(features - mean) / scale, np.ones(len(features))])
        for features in (trusted, unlabelled)
    ]
    prior = estimate_prior(*samples) if prior is None else prior
    coefficients = minimise_risk(*samples, prior)
    weights = coefficients[:-1] / scale
    return QualityModel(weights, float(coefficients[-1] - mean @ weights), prior)


def train_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    prior: float | None = None,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a model using the ``docs`` listed in ``trusted_ids`` as positives and all ``docs`` as unlabelled data.

    Features for up to ``max_examples`` texts from each set are collected to the driver for fitting. Null ids are
    ignored and duplicate texts count once. The ``prior`` is estimated if not provided.
    """
    texts = docs.select(col(id_col).alias("id"), sanitise_text(text_col).alias("text"))
    labels = texts.select("id", lit(False).alias("label")).union(
        trusted_ids.select(id_col, lit(True))
    )

    def featurise(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                extract_text_features(texts).ravel(),
                np.arange(len(texts) + 1) * _N_FEATURES,
            )
        ]

    examples = with_computed_columns(
        sample_texts(texts, labels, max_examples),
        "profile array<double>",
        featurise,
        col("text"),
    )
    table = (
        examples.select("label", "profile", xxhash64("text").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    features = np.asarray(pc.list_flatten(table["profile"])).reshape(-1, _N_FEATURES)
    is_trusted = np.asarray(table["label"], bool)
    return fit_quality(features[is_trusted], features[~is_trusted], prior)


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 and an ``is_good`` flag (``quality >= threshold``), without a shuffle.

    Texts that are null or have no words score 0.
    Duplicate rows are each scored, empty input yields no rows, and existing columns with these names are replaced.
    """
    scored = with_computed_columns(
        docs,
        "quality double",
        lambda texts: [model.scores(texts)],
        sanitise_text(text_col),
    )
    return scored.withColumn("is_good", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that ``with_quality`` would flag as good, preserving the input schema."""
    return filter_by_text(
        docs, lambda texts: model.scores(texts) >= threshold, text_col
    )

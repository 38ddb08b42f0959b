"""A positive-unlabelled quality classifier, trained without negative examples.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents. Given the
positive class prior, the loss on negatives is the loss on web text minus the prior times the loss
on trusted documents. Keeping this estimate non-negative prevents overfitting (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.text_statistics import count_ratio

# (numerator, denominator) count columns. Each feature is the square root of their ratio.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_words", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_STEPS = 600
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model and the estimated fraction of high-quality web text."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def score(self) -> Column:
        """Return P(high quality) for each ``compute_text_statistics`` row, including empty texts."""
        terms = (weight * feature for weight, feature in zip(self.weights, _features()))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit(
    trusted_stats: DataFrame, web_stats: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on ``compute_text_statistics`` output for trusted documents and unlabelled web text.

    Up to ``sample_rows`` rows are sampled from each input by a hash of ``doc_id``. Trusted documents
    must be representative of high-quality web text, and may overlap with it. If either input is
    empty, training is skipped and every score is 0.5.
    """
    positive, unlabelled = _sample_features(
        trusted_stats, sample_rows
    ), _sample_features(web_stats, sample_rows)
    if not len(positive) or not len(unlabelled):
        return QualityModel((0.0,) * len(_RATIO_FEATURES), 0.0, 0.5)
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), 0.05)
    positive, unlabelled = (
        np.column_stack([(features - mean) / std, np.ones(len(features))])
        for features in (positive, unlabelled)
    )
    prior = estimate_prior(positive, unlabelled)
    weights = _minimise_with_adam(
        lambda w: risk_gradient(w, positive, unlabelled, prior), positive.shape[1]
    )
    coefficients = weights[:-1] / std
    return QualityModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean), prior
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled data by best-bin estimation (Garg et al., 2021).

    A preliminary classifier scores positive against unlabelled rows. Only positives score above a
    high enough threshold, so the prior is the ratio of the unlabelled and positive fractions above
    it. The threshold that minimises the upper confidence bound on this ratio is used.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _logistic_loss(weights, positive, 1)[1]
            + _logistic_loss(weights, unlabelled, -1)[1]
        )

    ranking_weights = _minimise_with_adam(compute_gradient, positive.shape[1])
    positive_scores = np.sort(positive @ ranking_weights)
    unlabelled_scores = np.sort(unlabelled @ ranking_weights)
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive_scores
    )
    unlabelled_tail = 1 - np.searchsorted(unlabelled_scores, positive_scores) / len(
        unlabelled_scores
    )
    confidence_margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best_index = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )


def risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the risk gradient, or if the negative-class risk is below 0, its negated gradient."""
    unlabelled_loss, unlabelled_grad = _logistic_loss(weights, unlabelled, -1)
    positive_loss, positive_grad = _logistic_loss(weights, positive, -1)
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_loss < prior * positive_loss:
        return -negative_risk_grad
    return prior * _logistic_loss(weights, positive, 1)[1] + negative_risk_grad


def _logistic_loss(
    weights: np.ndarray, features: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, assigning ``label`` (1 or -1) to every row."""
    losses = np.logaddexp(0, -label * (features @ weights))
    return losses.mean(), label * (np.expm1(-losses) @ features) / len(features)


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with a decaying learning rate. Weight decay skips the last weight, the intercept."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - 0.1 * (1 - step / _STEPS) * direction
    return weights


def _features() -> list[Column]:
    return [
        F.sqrt(count_ratio(numerator, denominator))
        for numerator, denominator in _RATIO_FEATURES
    ]


def _sample_features(stats: DataFrame, max_rows: int) -> np.ndarray:
    sampled_df = (
        stats.orderBy(F.xxhash64("doc_id")).limit(max_rows).select(*_features())
    )
    return np.column_stack(
        [column.to_numpy() for column in sampled_df.toArrow().columns]
    )

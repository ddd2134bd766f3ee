"""Document quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

Trusted documents are the positives, and unlabelled data is a mixture of both classes. The risk on negatives is
estimated by treating unlabelled documents as negative and subtracting the contribution of the positives among them.
Following Kiryo et al. (2017), this estimate is kept non-negative to avoid overfitting the trusted documents. The class
prior (the fraction of positives) comes from best-bin estimation (Garg et al., 2021) over all unlabelled documents.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, lit, log1p, xxhash64

from rosterflow.llm.corpus import sanitize_text
from rosterflow.llm.text_features import FEATURES, with_features
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

# Each feature is encoded as its distance below the lower and above the upper quantile of the trusted documents.
_NORMAL_RANGE_QUANTILES = (0.05, 0.95)
_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
_SCORE_BINS = 200
_SAMPLE_MARGIN = 50
# Probability that a proportion falls outside its confidence bound in best-bin estimation.
_CONFIDENCE_DELTA = 0.1


class QualityModel(NamedTuple):
    """Logistic model of how far each of :data:`FEATURES` lies outside its normal range, in units of ``scale``."""

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with one row per document and one column per weight."""
        deviations = np.hstack(
            [(self.low - features) / self.scale, (features - self.high) / self.scale]
        )
        return np.column_stack(
            [np.log1p(np.maximum(deviations, 0)), np.ones(len(features))]
        )

    def score(self, features: Column) -> Column:
        """Return a column expression that scores a feature array from 0 to 1."""
        below = [
            (float(low) - features[i]) / float(self.scale[i])
            for i, low in enumerate(self.low)
        ]
        above = [
            (features[i] - float(high)) / float(self.scale[i])
            for i, high in enumerate(self.high)
        ]
        *weights, bias = self.weights.tolist()
        inputs = (log1p(greatest(deviation, lit(0.0))) for deviation in below + above)
        terms = (weight * value for weight, value in zip(weights, inputs, strict=True))
        return 1 / (1 + exp(-sum(terms, lit(bias))))


class QualityScores(NamedTuple):
    """``(doc_id, score)`` for every document, and the model that produced the scores."""

    scores: DataFrame
    model: QualityModel


def fit_and_score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    learn_from: Column | None = None,
    max_examples: int = 20_000,
) -> QualityScores:
    """Fit a classifier using the document ids in ``trusted`` as positives, then score all documents.

    Only rows matching ``learn_from`` are used for training, and scores depend only on the text. The weights are fitted
    on at most ``max_examples`` trusted and as many unlabelled documents. The prior is estimated over all training rows.

    Null texts score the same as empty ones, long texts are not truncated, and identical texts get identical scores.
    Every row is scored, including duplicates. Null ids are never trusted, and trusted ids are deduplicated. With fewer
    than two trusted documents, every score is 0.5. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    require_positive(max_examples=max_examples)
    is_training = lit(True) if learn_from is None else learn_from
    texts = docs.select(
        "doc_id", is_training.alias("learned"), sanitize_text().alias("text")
    )
    featurized = materialize(with_features(texts), "features")
    unlabelled = featurized.rows.filter("learned")
    positives = lookup(
        unlabelled, trusted.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    model = _fit(
        _sample_features(positives, max_examples),
        _sample_features(unlabelled, max_examples),
        unlabelled,
    )
    return QualityScores(
        featurized.rows.select("doc_id", model.score(col("features")).alias("score")),
        model,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, using a model from :func:`fit_and_score_quality`."""
    featurized = with_features(docs.select("doc_id", sanitize_text().alias("text")))
    return featurized.select("doc_id", model.score(col("features")).alias("score"))


def _sample_features(df: DataFrame, size: int) -> np.ndarray:
    """Collect the features of at most ``size`` rows, in a pseudo-random order that is independent of partitioning.

    A hash filter keeps only about ``2 * size`` rows before the sort. Without it, every partition would send a full
    sample to the single task that merges them.
    """
    row_hash = xxhash64("doc_id", "features")
    fraction = (2 * size + _SAMPLE_MARGIN) / max(df.count(), 1)
    sample = (
        df.filter(row_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(row_hash)
        .limit(size)
        .select("features")
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURES))
    )


def _fit(
    positives: np.ndarray, unlabelled: np.ndarray, all_unlabelled: DataFrame
) -> QualityModel:
    n_features = len(FEATURES)
    if len(positives) < 2:
        return QualityModel(
            np.zeros(n_features),
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros(2 * n_features + 1),
        )
    low, high = np.quantile(positives, _NORMAL_RANGE_QUANTILES, axis=0)
    initial = QualityModel(
        low, high, np.maximum(high - low, 0.02), np.zeros(2 * n_features + 1)
    )
    x_positive = initial.inputs(positives)
    x_unlabelled = initial.inputs(unlabelled)

    # Hold out half of the positives: prior estimation needs examples that the scorer was not trained on.
    scorer = initial._replace(
        weights=_minimize_with_adam(
            initial.weights,
            partial(_logistic_loss_gradient, good=x_positive[::2], mixed=x_unlabelled),
        )
    )
    all_scores = all_unlabelled.select(scorer.score(col("features")).alias("score"))
    prior = _estimate_class_prior(
        _sigmoid(x_positive[1::2] @ scorer.weights), all_scores
    )
    weights = _minimize_with_adam(
        scorer.weights,
        partial(_risk_gradient, good=x_positive, mixed=x_unlabelled, prior=prior),
    )
    return initial._replace(weights=weights, prior=prior)


def _estimate_class_prior(
    trusted_scores: np.ndarray, unlabelled_scores: DataFrame
) -> float:
    """Estimate the class prior with best-bin estimation.

    Above a score threshold that no negative reaches, the unlabelled fraction is the prior times the trusted fraction.
    """
    score_bin = floor(col("score") * _SCORE_BINS)
    bins, counts = zip(
        *unlabelled_scores.groupBy(score_bin).count().collect(), strict=True
    )
    histograms = (
        np.bincount(
            (trusted_scores * _SCORE_BINS).astype(int), minlength=_SCORE_BINS + 1
        ),
        np.bincount(bins, counts, _SCORE_BINS + 1),
    )
    trusted_tail, unlabelled_tail = (
        np.cumsum(histogram[::-1]) / histogram.sum() for histogram in histograms
    )
    margin = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * histogram.sum()))
        for histogram in histograms
    )
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return float(min(unlabelled_tail[best_bin] / trusted_tail[best_bin], 1.0))


def _logistic_loss_gradient(
    weights: np.ndarray, good: np.ndarray, mixed: np.ndarray
) -> np.ndarray:
    """Compute the logistic loss gradient for classifying trusted (``good``) versus unlabelled (``mixed``) documents."""
    return _sigmoid(mixed @ weights) @ mixed / len(mixed) - _sigmoid(
        -good @ weights
    ) @ good / len(good)


def _risk_gradient(
    weights: np.ndarray, good: np.ndarray, mixed: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk.

    The risk is ``prior * mean(1 - score(good)) + max(0, mean(score(mixed)) - prior * mean(score(good)))``.
    If the second term would be negative before clipping, the step performs gradient ascent on that term instead.
    """
    positive_scores = _sigmoid(good @ weights)
    unlabelled_scores = _sigmoid(mixed @ weights)
    pos_grad = prior * (positive_scores * (1 - positive_scores)) @ good / len(good)
    neg_grad = (unlabelled_scores * (1 - unlabelled_scores)) @ mixed / len(
        mixed
    ) - pos_grad
    return (
        neg_grad - pos_grad
        if unlabelled_scores.mean() >= prior * positive_scores.mean()
        else -neg_grad
    )


def _minimize_with_adam(
    weights: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run full-batch gradient descent with the Adam optimizer."""
    m = v = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights) + _WEIGHT_DECAY * weights
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        weights = weights - _LEARNING_RATE * m / (1 - 0.9**step) / (
            np.sqrt(v / (1 - 0.99**step)) + 1e-8
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

"""Document quality scoring with positive-unlabelled (PU) learning; no negative labels are needed.

The unlabelled corpus is a mixture of positive (high-quality) and negative documents. The class
prior, its fraction of positives, is found by best bin estimation (Garg et al., 2021). The negative
risk is then the unlabelled risk minus the prior-weighted contribution of the positives,
constrained to be non-negative (Kiryo et al., 2017).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import bounded_sample, store
from tillhouse.llm.quality_rules import RATIOS, compute_text_stats
from tillhouse.operators.joins import lookup_join

# The square root of each fraction is also a feature, so a linear model can respond to small values.
_FRACTION_EXPRS = [
    ratio for name, ratio in RATIOS.items() if name not in ("words", "mean_word_length")
]
FEATURES = (
    "log1p(n_words)",
    f"log1p(nvl({RATIOS['mean_word_length']}, 0))",
    *(
        f"pow(least(nvl({expr}, 0), 1), {power})"
        for expr in _FRACTION_EXPRS
        for power in (1, 0.5)
    ),
)

_STEPS = 400
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 1e-3
_MIN_STD = 0.05
_SCORE_BINS = 1000
# With 90% confidence, a fraction estimated from n rows is off by at most this factor / sqrt(n).
_CONFIDENCE_BOUND_FACTOR = math.sqrt(math.log(4 / 0.1) / 2)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``FEATURES``, with the class prior used to train it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 0.5

    def score(self) -> Column:
        """Score a row of ``extract_text_features`` from 0 to 1; text without words scores 0."""
        terms = " + ".join(
            f"features[{i}] * {w:.17e}" for i, w in enumerate(self.weights)
        )
        return F.expr(f"if(has_words, 1 / (1 + exp(-({terms} + {self.bias:.17e}))), 0)")


def score_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    is_held_out: Column | None = None,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, using the ids in ``trusted_df`` as positives.

    Rows matching ``is_held_out``, a condition on ``doc_id``, are scored but excluded from
    training. Weights are fitted on at most ``sample_rows`` trusted and as many unlabelled rows; the
    prior is estimated on all training rows. A score depends only on the text.

    Null or blank text scores 0. If there is no trusted text, all other rows score 0.5. Rows with a
    null id are unlabelled. Duplicate rows are all counted and scored; trusted ids are deduplicated.
    """
    trusted_ids = trusted_df.select(
        "doc_id", F.lit(True).alias("is_trusted")
    ).distinct()
    features_df = store(
        lookup_join(extract_text_features(docs), trusted_ids, "doc_id"), "features"
    )
    train_df = (
        features_df
        if is_held_out is None
        else features_df.filter(~is_held_out.eqNullSafe(True))
    )
    model = fit(train_df.filter("is_trusted"), train_df, sample_rows)
    return features_df.select("doc_id", model.score().alias("score"))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``has_words`` flag and the ``features`` of its full text."""
    return compute_text_stats(docs.select("doc_id", "text")).selectExpr(
        "document.doc_id",
        "n_words > 0 AS has_words",
        f"array({', '.join(FEATURES)}) AS features",
    )


def fit(
    positives: DataFrame, unlabelled: DataFrame, sample_rows: int = 50_000
) -> QualityModel:
    """Fit a model on two outputs of ``extract_text_features``, possibly from different corpora."""
    positives = positives.filter("has_words")
    unlabelled = unlabelled.filter("has_words")
    x_pos, x_unl = _sample_features(positives, sample_rows), _sample_features(
        unlabelled, sample_rows
    )
    if not len(x_pos) or not len(x_unl):
        return QualityModel()
    mean = x_unl.mean(axis=0)
    std = np.maximum(x_unl.std(axis=0), _MIN_STD)
    x_pos, x_unl = (np.c_[(x - mean) / std, np.ones(len(x))] for x in (x_pos, x_unl))

    def build_model(scaled_weights: np.ndarray, prior: float = 0.5) -> QualityModel:
        weights = scaled_weights[:-1] / std
        return QualityModel(
            tuple(weights.tolist()), float(scaled_weights[-1] - weights @ mean), prior
        )

    ranking_weights = _optimize_adam(
        np.zeros(x_pos.shape[1]), lambda w: _ranking_gradient(w, x_pos, x_unl)
    )
    prior = _estimate_class_prior(
        build_model(ranking_weights).score(), positives, unlabelled
    )
    return build_model(
        _optimize_adam(
            ranking_weights, lambda w: _risk_gradient(w, x_pos, x_unl, prior)
        ),
        prior,
    )


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    sample_df = bounded_sample(df, max_rows, "doc_id", "features").select("features")
    return np.asarray(sample_df.toArrow()[0].combine_chunks().flatten()).reshape(
        -1, len(FEATURES)
    )


def _estimate_class_prior(
    score: Column, positives: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the class prior by best bin estimation.

    At a score threshold that only positives pass, the prior is the unlabelled pass rate divided by
    the positive pass rate.
    """

    def count_above_thresholds(df: DataFrame) -> np.ndarray:
        counts = np.zeros(_SCORE_BINS + 1)
        for bin_idx, count in (
            df.groupBy(F.floor(score * _SCORE_BINS)).count().collect()
        ):
            counts[bin_idx] = count
        return np.cumsum(counts[::-1])

    n_pos = count_above_thresholds(positives)
    n_unl = count_above_thresholds(unlabelled)
    error_bound = _CONFIDENCE_BOUND_FACTOR * (n_pos[-1] ** -0.5 + n_unl[-1] ** -0.5)
    pos_rate = n_pos[n_pos > 0] / n_pos[-1]
    unl_rate = n_unl[n_pos > 0] / n_unl[-1]
    best_bin = np.argmin((unl_rate + error_bound) / pos_rate)
    return float(np.clip(unl_rate[best_bin] / pos_rate[best_bin], 0.01, 0.99))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _ranking_gradient(
    weights: np.ndarray, x_pos: np.ndarray, x_unl: np.ndarray
) -> np.ndarray:
    """Return the gradient of the positive-vs-unlabelled logistic loss, used to rank by quality."""
    unl_errors = _sigmoid(x_unl @ weights)
    pos_errors = _sigmoid(-(x_pos @ weights))
    return unl_errors @ x_unl / len(x_unl) - pos_errors @ x_pos / len(x_pos)


def _risk_gradient(
    weights: np.ndarray, x_pos: np.ndarray, x_unl: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    If the estimated risk on negatives falls below zero, the model is overfitting, so the step
    increases that estimate instead.
    """

    def mean_score_and_grad(x: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(x @ weights)
        return scores.mean(), (scores * (1 - scores)) @ x / len(x)

    (pos_mean, pos_grad), (unl_mean, unl_grad) = mean_score_and_grad(
        x_pos
    ), mean_score_and_grad(x_unl)
    neg_risk_grad = unl_grad - prior * pos_grad
    if unl_mean - prior * pos_mean < 0:
        return -neg_risk_grad
    return neg_risk_grad - prior * pos_grad


def _optimize_adam(
    weights: np.ndarray, grad_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Adam, annealing the learning rate to zero. Weight decay skips the bias (last element)."""
    m = np.zeros_like(weights)
    v = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad = grad_fn(weights) + _WEIGHT_DECAY * np.r_[weights[:-1], 0]
        m = 0.9 * m + 0.1 * grad
        v = 0.99 * v + 0.01 * grad**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights

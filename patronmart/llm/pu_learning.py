"""Logistic regression for positive-unlabelled (PU) learning.

Training minimises the non-negative risk of Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator" (2017), with the class prior from the best-bin estimator of Garg et
al. (2021). Under the logistic loss, this risk is the maximum of two convex functions, so Newton's
method converges in few steps. Each step aggregates all rows on the executors, without sampling.
"""

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCORE_BINS = 1000
# Failure probability of the confidence bound on bin fractions in the best-bin estimator.
_ERROR_PROBABILITY = 0.1


class PuModel(NamedTuple):
    """A fitted PU model.

    `weights[0]` is the intercept. `prior` is the fraction of unlabelled rows that are positive.
    """

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights[1:]))
        return (1 + F.tanh(sum(terms, F.lit(self.weights[0])) / 2)) / 2


class _Losses(NamedTuple):
    """Mean losses, each packed as [[value, gradient], [gradient, Hessian]] so they can be summed."""

    positive_as_positive: np.ndarray
    positive_as_negative: np.ndarray
    unlabelled_as_negative: np.ndarray


# Returns the two terms of a risk. The first is used as is, and the second is clamped below at zero.
_RiskFunction = Callable[[_Losses], tuple[np.ndarray, np.ndarray]]


def fit_pu(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    ridge: float = 0.003,
    tolerance: float = 2e-4,
    max_passes: int = 30,
) -> PuModel:
    """Fit a PU model on `features`, a column of equal-length arrays with roughly unit scale.

    `prior` is estimated if not given. The L2 penalty is `ridge` divided by the square root of the
    number of positives, so it scales with the standard error of their mean. If either input is
    empty, the model scores every row 0.5.
    """
    rows = positives.select("features", F.lit(True).alias("positive")).union(
        unlabelled.select("features", F.lit(False))
    )
    aggregations = [F.count_if("positive"), F.count("*"), F.max(F.size("features"))]
    n_positive, n_rows, n_features = rows.agg(*aggregations).first()
    if not 0 < n_positive < n_rows:
        return PuModel((0.0,), 0.5)
    minimise = functools.partial(
        _minimise,
        rows,
        n_features + 1,
        ridge / math.sqrt(n_positive),
        tolerance,
        max_passes,
    )

    def positive_vs_unlabelled_risk(losses: _Losses) -> tuple[np.ndarray, np.ndarray]:
        return losses.positive_as_positive, losses.unlabelled_as_negative

    def non_negative_risk(losses: _Losses) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            losses.unlabelled_as_negative - prior * losses.positive_as_negative
        )
        return prior * losses.positive_as_positive, negative_class_risk

    if prior is None:
        prior = _estimate_best_bin_prior(
            rows, PuModel(minimise(positive_vs_unlabelled_risk), 0.5)
        )
    return PuModel(minimise(non_negative_risk), prior)


def _estimate_best_bin_prior(rows: DataFrame, ranker: PuModel) -> float:
    """Estimate the class prior with the best-bin estimator.

    Assuming all rows above a high enough score are positive, the prior is the ratio of the
    unlabelled and positive fractions above that threshold. The threshold is chosen to minimise the
    upper confidence bound on this ratio.
    """
    score_bin = F.floor(ranker.score(F.col("features")) * _SCORE_BINS)
    counts = np.zeros((2, _SCORE_BINS + 1))
    for positive, bin_index, count in (
        rows.groupBy("positive", score_bin).count().collect()
    ):
        counts[int(positive), bin_index] = count
    totals = counts.sum(axis=1, keepdims=True)
    tail_fractions = np.cumsum(counts[:, ::-1], axis=1) / totals
    unlabelled, positive = tail_fractions[:, tail_fractions[1] > 0]
    error_bound = np.sqrt(math.log(4 / _ERROR_PROBABILITY) / (2 * totals)).sum()
    best_bin = np.argmin((unlabelled + error_bound) / positive)
    return float(np.clip(unlabelled[best_bin] / positive[best_bin], 0.01, 0.99))


def _minimise(
    rows: DataFrame,
    size: int,
    ridge: float,
    tolerance: float,
    max_passes: int,
    risk: _RiskFunction,
) -> tuple[float, ...]:
    """Minimise the regularised risk with Newton's method, halving steps that do not reduce it."""
    # The intercept is only weakly regularised.
    l2_penalties = ridge * np.append(1e-3, np.ones(size - 1))
    weights = np.zeros(size)
    step = np.zeros(size)
    best_risk = math.inf
    for _ in range(max_passes):
        candidate = weights + step
        unclamped, clamped = risk(_compute_losses(rows, candidate))
        l2_gradient = l2_penalties * candidate
        unclamped = unclamped + _pack_taylor_expansion(
            l2_gradient @ candidate / 2, l2_gradient, np.diag(l2_penalties)
        )
        if (candidate_risk := unclamped[0, 0] + max(clamped[0, 0], 0)) >= best_risk:
            step = step / 2
            continue
        weights, best_risk = candidate, candidate_risk
        # max(x, 0) is the maximum of alpha * x over alpha in [0, 1], so use the worst-case alpha.
        proposals = [
            _newton_step(unclamped + alpha * clamped)
            for alpha in np.linspace(0, 1, 501)
        ]
        predicted_risk, step = max(proposals, key=lambda proposal: proposal[0])
        if best_risk - predicted_risk < tolerance:
            break
    return tuple(weights.tolist())


def _pack_taylor_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _newton_step(expansion: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the minimum of a quadratic approximation and the Newton step that reaches it."""
    gradient = expansion[0, 1:]
    step = -np.linalg.solve(expansion[1:, 1:], gradient)
    return expansion[0, 0] + gradient @ step / 2, step


def _compute_losses(rows: DataFrame, weights: np.ndarray) -> _Losses:
    dim = len(weights) + 1

    def sum_loss(inputs: np.ndarray) -> np.ndarray:
        """Return the row count and the flattened loss expansion, treating `inputs` as negatives."""
        margins = inputs @ weights
        probabilities = (1 + np.tanh(margins / 2)) / 2
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
        loss = _pack_taylor_expansion(
            np.logaddexp(0, margins).sum(), probabilities @ inputs, hessian
        )
        return np.append(len(inputs), loss)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_Losses._fields), 1 + dim**2))
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(-1, len(weights) - 1)
            )
            inputs = np.column_stack((np.ones(len(features)), features))
            is_positive = batch["positive"].to_numpy(zero_copy_only=False)
            sums += [
                sum_loss(-inputs[is_positive]),
                sum_loss(inputs[is_positive]),
                sum_loss(inputs[~is_positive]),
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        rows.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(cells.collect())]).reshape(
        -1, 1 + dim**2
    )
    return _Losses(*(sums[:, 1:] / sums[:, :1]).reshape(-1, dim, dim))

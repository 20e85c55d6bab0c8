"""Train a weakly supervised classifier from labeler votes, without ground-truth labels.

Each labeler votes 1, -1 or 0 (abstain) on a row. Expectation-maximisation estimates labeler
accuracies from their agreement (Dawid and Skene, 1979), producing a soft label for each row. A
logistic regression is then trained on those labels (Ratner et al., 2016). The training data is
augmented by masking one labeler at a time, so other features compensate when labelers abstain.

Votes and features have low cardinality. Spark counts their combinations over all rows, and both
models are fitted on that frequency table alone, whose size is bounded regardless of data volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from repostnet.graph.components import ConvergenceError

# Priors for accuracy and prevalence, and their weight as a pseudo-count of rows.
ASSUMED_ACCURACY = 0.85
ASSUMED_PREVALENCE = 0.5
ASSUMED_ROWS = 20
# Accuracy must be at least chance level to prevent label switching. No estimate may reach 0 or 1.
ACCURACY_RANGE = (0.5, 0.99)
PREVALENCE_RANGE = (0.05, 0.95)
_RIDGE_PENALTY = 0.1
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _smoothed_proportion(
    count: np.ndarray, total: np.ndarray, prior: float
) -> np.ndarray:
    return (count + ASSUMED_ROWS * prior) / (total + ASSUMED_ROWS)


def _compute_posteriors(
    votes: np.ndarray, prevalence: float, accuracies: np.ndarray
) -> np.ndarray:
    """Return each row's positive-class posterior, assuming independent labeler errors."""
    return _sigmoid(_logit(prevalence) + votes @ _logit(accuracies))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate positive-class prevalence and labeler accuracies from vote patterns and counts."""
    votes, pattern_indices = np.unique(votes, axis=0, return_inverse=True)
    counts = np.bincount(pattern_indices, counts)
    n_votes = counts @ abs(votes)
    n_rows = counts.sum()
    prevalence = ASSUMED_PREVALENCE
    accuracies = np.full(votes.shape[1], ASSUMED_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        previous_params = np.append(accuracies, prevalence)
        n_positive = counts * _compute_posteriors(votes, prevalence, accuracies)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        accuracies = _smoothed_proportion(n_correct, n_votes, ASSUMED_ACCURACY).clip(
            *ACCURACY_RANGE
        )
        prevalence = _smoothed_proportion(n_positive.sum(), n_rows, ASSUMED_PREVALENCE)
        prevalence = float(prevalence.clip(*PREVALENCE_RANGE))
        if abs(np.append(accuracies, prevalence) - previous_params).max() < _TOLERANCE:
            return prevalence, accuracies
    raise ConvergenceError(
        f"the reliabilities were still changing after {_MAX_ITERATIONS} steps"
    )


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights to soft labels using Newton's method, with an L2 penalty centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return (
            counts @ (np.logaddexp(0, z) - y * z)
            + _RIDGE_PENALTY / 2 * np.square(weights - prior).sum()
        )

    weights = prior
    while True:
        p = _sigmoid(x @ weights)
        gradient = x.T @ (counts * (p - y)) + _RIDGE_PENALTY * (weights - prior)
        hessian = (x.T * counts * p * (1 - p)) @ x + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights):
            step /= 2
            if abs(step).max() < _TOLERANCE:
                return weights
        weights = weights - step


@dataclass(frozen=True)
class FittedModel:
    """Model parameters for one group. ``weights`` maps each column to one weight per category."""

    prevalence: float
    accuracies: dict[str, float]
    intercept: float
    weights: dict[str, list[float]]


def _fit_group_model(
    table: np.ndarray,
    counts: np.ndarray,
    labelers: Sequence[str],
    cardinalities: dict[str, int],
) -> FittedModel:
    """Fit the label model and classifier for one group.

    ``table`` has one column per entry in ``cardinalities``, with votes first and shifted by +1.
    """
    votes = table[:, : len(labelers)] - 1
    prevalence, accuracies = estimate_reliabilities(votes, counts)
    soft_labels = _compute_posteriors(votes, prevalence, accuracies)

    columns = np.arange(len(cardinalities))
    samples = np.vstack(
        [table, *(np.where(columns == i, 1, table) for i in range(len(labelers)))]
    )
    sample_weights = np.concatenate(
        [counts, np.tile(counts / len(labelers), len(labelers))]
    )
    offsets = 1 + np.cumsum([0, *cardinalities.values()])
    design_matrix = np.zeros((len(samples), offsets[-1]))
    design_matrix[:, 0] = 1
    np.put_along_axis(design_matrix, samples + offsets[:-1], 1, axis=1)

    vote_weights = np.append(
        _logit(prevalence), np.outer(_logit(accuracies), [-1, 0, 1])
    )
    prior = np.pad(vote_weights, (0, offsets[-1] - len(vote_weights)))
    coefs = _fit_logistic(
        design_matrix, np.tile(soft_labels, len(labelers) + 1), sample_weights, prior
    )
    weights = {
        name: part.tolist()
        for name, part in zip(cardinalities, np.split(coefs, offsets)[1:])
    }
    return FittedModel(
        prevalence, dict(zip(labelers, accuracies.tolist())), float(coefs[0]), weights
    )


@dataclass(frozen=True)
class WeakClassifier:
    """Weakly supervised classifier with one ``FittedModel`` per value of the ``by`` column."""

    by: str
    fits: dict[str, FittedModel]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        by: str,
        labelers: Sequence[str],
        features: Mapping[str, int],
    ) -> "WeakClassifier":
        """Train on all rows. ``features`` maps zero-based categorical columns to cardinalities."""
        cardinalities = {**dict.fromkeys(labelers, 3), **features}
        encoded_columns = [col(name) + int(name in labelers) for name in cardinalities]
        combinations = sorted(df.groupBy(by, *encoded_columns).count().collect())
        models = {}
        for group in sorted({row[0] for row in combinations}):
            table = np.array([row[1:] for row in combinations if row[0] == group])
            models[group] = _fit_group_model(
                table[:, :-1], table[:, -1], labelers, cardinalities
            )
        return cls(by, models)

    def probability(self) -> Column:
        """Return the positive-class probability, or null for groups not seen in training."""
        score = lit(None).cast("double")
        for group, model in self.fits.items():
            group_score = model.intercept + sum(
                lit(weights)[col(name) + int(name in model.accuracies)]
                for name, weights in model.weights.items()
            )
            score = when(col(self.by) == group, group_score).otherwise(score)
        return 1 / (1 + exp(-score))

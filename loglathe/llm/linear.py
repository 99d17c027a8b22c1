"""Logistic regression on bounded samples. Targets may be probabilities."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row."""
        return features @ self.weights + self.bias


def fit_dense(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    typical: int | None = None,
) -> LinearModel:
    """Fit an L2-regularised model using Newton's method. With empty input, the model predicts 0.5.

    Features are standardised using statistics from the first `typical` rows, or from all rows if it is None.
    """
    if not len(features):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    features = features.astype(np.float64)
    mean = features[:typical].mean(axis=0)
    scale = features[:typical].std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    penalties = np.append(np.full(len(mean), l2_penalty), 0.1)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins).sum()
            - targets @ margins
            + penalties @ np.square(weights) / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        gradient = design.T @ (probs - targets) + penalties * weights
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        prev_loss = compute_loss(weights)
        while (
            compute_loss(weights - step) > prev_loss
            and np.abs(step).max() >= _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return LinearModel(
        weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))
    )


def fit_sparse(
    rows_by_feature: list[np.ndarray], targets: np.ndarray, l1_penalties: np.ndarray
) -> LinearModel:
    """Fit a model on binary features using coordinate descent, with a separate L1 penalty per feature.

    `rows_by_feature` lists the row indices where each feature is 1. Redundant features get a weight of exactly 0.
    With empty input, the model predicts 0.5.
    """
    columns = [np.arange(len(targets)), *rows_by_feature]
    weights = np.zeros(len(columns))
    margins = np.zeros(len(targets))
    for iteration in range(_MAX_ITERATIONS):
        # Zero weights rarely change, so only revisit them every tenth iteration.
        for feature in (
            range(len(columns)) if iteration % 10 == 0 else np.flatnonzero(weights)
        ):
            rows, weight = columns[feature], weights[feature]
            probs = sigmoid(margins[rows])
            curvature = probs @ (1 - probs) + 0.1
            raw_weight = (
                weight - ((probs - targets[rows]).sum() + 0.01 * weight) / curvature
            )
            thresholded = np.sign(raw_weight) * max(
                0.0,
                abs(raw_weight)
                - (l1_penalties[feature - 1] / curvature if feature else 0),
            )
            weights[feature] = min(max(thresholded, weight - 1), weight + 1)
            margins[rows] += weights[feature] - weight
    return LinearModel(weights[1:], float(weights[0]))

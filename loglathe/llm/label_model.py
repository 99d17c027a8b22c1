"""Generative label model that combines noisy labeling function (LF) votes into the probability of a latent label.

The label is sampled first. Each LF then fires at a rate conditioned on the label and on whether one other LF, its
parent, fired. The parent edges form a forest over LFs that are correlated given the label, so redundant LFs are
not double-counted. The rates and the forest are fitted by expectation-maximization.
"""

from dataclasses import dataclass

import numpy as np

from loglathe.llm.linear import sigmoid

MIN_CORRELATION = 0.2

_MAX_ITERATIONS = 200
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters and derived statistics.

    `rates` is indexed by [label, parent fired, LF], and `parents` is -1 for an LF with no parent. `accuracies` is
    each LF's precision: the fraction of label 1 among the rows where it fires. `correlations` holds the pairwise
    LF correlations, conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `votes`, a binary matrix with one column per LF."""
        rates = self.rates[
            :, _get_parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates).clip(1e-300)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit a label model to distinct rows of `votes`, weighted by `counts`. `labels` is NaN for unlabeled rows.

    `polarities` gives each LF's intended direction: 1, -1, or 0 for neutral. It is only used for initialization,
    which determines which of the two classes becomes label 1 when no rows are labeled.
    """
    is_unlabeled = np.isnan(labels)
    posterior = np.where(is_unlabeled, sigmoid(4.0 * (votes @ polarities) - 3), labels)
    for _ in range(_MAX_ITERATIONS):
        model = _fit_max_likelihood(
            votes, np.stack([counts * (1 - posterior), counts * posterior])
        )
        posterior, previous = (
            np.where(is_unlabeled, model.posterior(votes), labels),
            posterior,
        )
        if np.abs(posterior - previous).max(initial=0) < 1e-5:
            break
    return model


def _fit_max_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Fit the maximum likelihood model (M-step), weighting rows by `weights[label]` for each label."""
    totals = weights.sum(axis=1)
    fire_counts = weights @ votes
    residuals = votes - (fire_counts / np.maximum(totals, 1e-9)[:, None])[:, None, :]
    covariance = sum(
        (residual * weight[:, None]).T @ residual
        for residual, weight in zip(residuals, weights)
    )
    std_devs = np.sqrt(np.diag(covariance) + _SMOOTHING)
    correlations = covariance / np.outer(std_devs, std_devs)
    parents = _build_max_spanning_forest(np.abs(correlations))
    parent_masks = [_get_parent_votes(votes, parents) == state for state in (0, 1)]
    support, hits = (
        np.stack([weights @ (mask * factor) for mask in parent_masks], axis=1)
        for factor in (1, votes)
    )
    # Shrink rates toward each LF's rate pooled over both labels, so an LF that never fires is uninformative.
    pooled_rates = (hits.sum(axis=0) + _SMOOTHING) / (
        support.sum(axis=0) + 2 * _SMOOTHING
    )
    return LabelModel(
        prior=float((totals[1] + _SMOOTHING) / (totals.sum() + 2 * _SMOOTHING)),
        parents=parents,
        rates=(hits + _SMOOTHING * pooled_rates) / (support + _SMOOTHING),
        accuracies=(fire_counts[1] + _SMOOTHING)
        / (fire_counts.sum(axis=0) + 2 * _SMOOTHING),
        correlations=correlations,
    )


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _build_max_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest over edges with weight at least `MIN_CORRELATION`."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.zeros(len(edge_weights))
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[node] = False
        improved = (
            unvisited
            & (edge_weights[node] >= MIN_CORRELATION)
            & (edge_weights[node] > best_weights)
        )
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents

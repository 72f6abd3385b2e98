"""A generative label model that turns noisy labeling function (LF) votes into label probabilities.

It follows data programming (Ratner et al., 2016): the label is latent, and each LF fires with a
probability conditioned on it. Each LF may also depend on one parent LF in the tree of strongest
conditional dependence (Chow and Liu, 1968), so that correlated LFs are not double-counted.
The model is fitted to counts of distinct vote patterns, whose number is bounded by the LF count.
"""

from dataclasses import dataclass

import numpy as np

from statmill.llm.training import sigmoid

MAX_LABELING_FUNCTIONS = 18
UNKNOWN = -1
TREE_FITS, STEPS_PER_TREE = 8, 40
# Pseudocounts: the first smooths an LF's per-label firing rate towards its overall rate, and the
# second smooths its rate given the parent's vote towards the per-label rate.
RATE_PRIOR, PARTNER_PRIOR = 1.0, 10.0


@dataclass(frozen=True)
class LabelModel:
    """``rates[lf, label, vote]`` is the probability an LF fires given the label and parent vote.

    ``accuracies`` is the probability of label 1 when an LF fires, and ``correlations`` holds the
    within-class correlations between LFs. ``partners`` holds each LF's parent, or -1 for a root.
    """

    prior: float
    partners: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 per pattern, where bit ``j`` is LF ``j``'s vote."""
        votes = _decode_votes(patterns, len(self.partners))
        lfs = np.arange(len(self.partners))
        parent_votes = _parent_votes(votes, self.partners)
        log_lik_neg, log_lik_pos = (
            np.log(np.where(votes, rate, 1 - rate)).sum(axis=1)
            for rate in (
                self.rates[lfs, 0, parent_votes],
                self.rates[lfs, 1, parent_votes],
            )
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_lik_pos - log_lik_neg
        )


def fit_label_model(
    patterns: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    n_lfs: int,
    trusted: int,
) -> LabelModel:
    """Fit the model to pattern ``counts`` by expectation maximisation. Labels may be ``UNKNOWN``.

    Unlabelled rows are initialised to label 1 if any LF in the bit mask ``trusted`` fires. Their
    total weight is capped at that of the labelled rows, if there are any, so that those anchor the
    latent label in a corpus of any size.
    """
    votes = _decode_votes(patterns, n_lfs)
    has_label = labels != UNKNOWN
    weights = counts.astype(float)
    if 0 < counts[has_label].sum() < counts[~has_label].sum():
        weights[~has_label] *= counts[has_label].sum() / counts[~has_label].sum()

    posteriors = np.where(has_label, labels, patterns & trusted > 0).astype(float)
    for _ in range(TREE_FITS):
        parents = _build_dependency_tree(_correlations(votes, weights, posteriors))
        for _ in range(STEPS_PER_TREE):
            model = _maximisation_step(votes, weights, posteriors, parents)
            posteriors = np.where(has_label, labels, model.posterior(patterns))
    return model


def _decode_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(n_lfs) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _maximisation_step(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray, parents: np.ndarray
) -> LabelModel:
    label_weights = np.stack([weights * (1 - posteriors), weights * posteriors])
    overall_rates = (weights @ votes + 0.5) / (weights.sum() + 1)
    label_rates = (label_weights @ votes + RATE_PRIOR * overall_rates) / (
        label_weights.sum(axis=1)[:, None] + RATE_PRIOR
    )
    parent_votes = _parent_votes(votes, parents)
    rates = [
        (label_weights @ (votes * mask) + PARTNER_PRIOR * label_rates)
        / (label_weights @ mask + PARTNER_PRIOR)
        for mask in (1 - parent_votes, parent_votes)
    ]
    prior = (label_weights[1].sum() + 0.1) / (weights.sum() + 1)
    return LabelModel(
        prior=prior,
        partners=parents,
        rates=np.stack(rates).T,
        accuracies=(label_weights[1] @ votes + prior) / (weights @ votes + 1),
        correlations=_correlations(votes, weights, posteriors),
    )


def _correlations(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    scatter = 1e-9 * np.eye(votes.shape[1])
    for label_weights in (weights * (1 - posteriors), weights * posteriors):
        centred = votes - label_weights @ votes / max(label_weights.sum(), 1e-9)
        scatter += (centred.T * label_weights) @ centred
    deviations = np.sqrt(np.diag(scatter))
    return scatter / np.outer(deviations, deviations)


def _build_dependency_tree(
    correlations: np.ndarray, min_correlation: float = 0.1
) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest, ignoring weakly correlated pairs."""
    parents = np.full(len(correlations), -1)
    visited = np.arange(len(correlations)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), np.abs(correlations), -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = parent if cut_weights.max() >= min_correlation else -1
        visited[child] = True
    return parents

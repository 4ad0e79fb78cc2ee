"""Generative label model for weak supervision with few or no labels (Ratner et al., 2016).

Given the latent class, the vote of each labeling function (LF) depends on at most one other LF.
The dependencies form a maximum-likelihood tree (Chow and Liu, 1968), so highly correlated LFs are
counted roughly once. Expectation maximization fits the tree and its conditional probability tables
to the counts of distinct vote patterns, which are few regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from clickhub.llm.arrays import sigmoid

ABSTAIN, NEGATIVE, POSITIVE = 0, 1, 2
UNLABELLED = -1

_ITERATIONS = 25
# Minimum normalized conditional mutual information for a dependency between two LFs. Modeling
# weaker dependencies would explain away agreement that is really due to the class.
_MIN_SHARED_INFORMATION = 0.1
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Tree of LFs with probabilities ``tables[lf, class, parent_vote, vote]``.

    A root is its own parent.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    # Per-LF accuracy, excluding abstentions, and within-class correlations between LFs.
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to vote patterns weighted by ``counts``, with labels of 0, 1 or ``UNLABELLED``."""
        n_pos = (votes == POSITIVE).sum(axis=1)
        n_neg = (votes == NEGATIVE).sum(axis=1)
        probs = (n_pos + 0.01) / (n_pos + n_neg + 0.1)
        for _ in range(_ITERATIONS):
            model = cls._estimate(
                votes, counts, np.where(labels == UNLABELLED, probs, labels)
            )
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        evidence = log_ratios[
            np.arange(votes.shape[1]), votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(evidence + np.log(self.prior / (1 - self.prior)))

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> "LabelModel":
        lf_ids = np.arange(votes.shape[1])
        weights = np.stack([1 - probs, probs]) * counts
        one_hot = np.eye(3)[votes].reshape(len(votes), 3 * len(lf_ids))
        # Weighted co-occurrence counts: joint[lf_i, lf_j, class, vote_i, vote_j]
        joint = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        joint = joint.reshape(2, len(lf_ids), 3, len(lf_ids), 3).transpose(
            1, 3, 0, 2, 4
        )
        totals = joint[lf_ids, lf_ids].sum(axis=2)
        marginals = _normalize_counts(totals + _SMOOTHING)[:, :, None, :]
        parents = _spanning_forest(_conditional_mutual_information(joint + 1e-12))
        conditionals = _normalize_counts(joint[parents, lf_ids] + marginals)
        correct = totals[:, 0, NEGATIVE] + totals[:, 1, POSITIVE]
        return cls(
            prior=(weights[1].sum() + _SMOOTHING) / (counts.sum() + 1),
            parents=parents,
            tables=np.where(
                (parents == lf_ids)[:, None, None, None], marginals, conditionals
            ),
            accuracies=(correct + 0.5)
            / (totals[:, :, [NEGATIVE, POSITIVE]].sum(axis=(1, 2)) + 1),
            correlations=_correlations(votes, weights),
        )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the mutual information of each pair of LFs, conditioned on the class."""
    per_class = joint.sum(axis=(3, 4), keepdims=True)
    expected = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True) / per_class
    )
    return (joint * np.log(joint / expected)).sum(axis=(2, 3, 4)) / joint.sum(
        axis=(2, 3, 4)
    )


def _spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree with weak edges pruned."""
    parents = np.arange(len(mutual_info))
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        visited[child] = True
        entropy = max(mutual_info[parent, parent], mutual_info[child, child])
        if mutual_info[parent, child] > _MIN_SHARED_INFORMATION * entropy + 1e-9:
            parents[child] = parent
    return parents


def _correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    signs = (votes == POSITIVE).astype(float) - (votes == NEGATIVE)
    covariance = 0
    for weight in weights:
        centred = signs - weight @ signs / max(weight.sum(), 1e-12)
        covariance = covariance + (centred.T * weight) @ centred
    std = np.sqrt(np.diag(covariance)) + 1e-12
    return covariance / np.outer(std, std)

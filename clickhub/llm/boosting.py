"""Gradient-boosted trees for binary classification, fit on a small sample and run on executors."""

from dataclasses import dataclass

import numpy as np

from clickhub.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 5.0
_SAMPLES_PER_TREE = 8000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``.

    A sample goes to the right child if its value for ``features[n]`` exceeds ``thresholds[n]``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 70,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble using histogram-based Newton boosting with logistic loss.

        Each tree uses a random feature subset and rows sampled by gradient magnitude.
        """
        bin_edges = np.quantile(
            samples, np.arange(1, _BINS) / (_BINS - 1), axis=0, method="lower"
        ).T
        bin_edges[:, -1] = samples.min(axis=0)
        bin_edges.sort(axis=1)
        binned = np.stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(bin_edges, samples.T)
            ]
        )
        trees = []
        rng = np.random.default_rng(0)
        logits = np.zeros(len(labels))
        for _ in range(num_trees):
            probs = sigmoid(logits)
            residuals, hessians = labels - probs, probs * (1 - probs)
            importance = np.abs(residuals) + 0.01
            sampling_probs = np.minimum(
                _SAMPLES_PER_TREE * importance / importance.sum(), 1
            )
            row_mask = rng.random(len(labels)) < sampling_probs
            feature_ids = rng.permutation(len(binned))[: 1 + len(binned) * 3 // 5]
            grad_stats = (
                (stat / sampling_probs)[row_mask] for stat in (residuals, hessians)
            )
            features, bins, leaves = _grow_tree(
                binned.compress(row_mask, axis=1)[feature_ids], *grad_stats, depth
            )
            trees.append(
                (
                    feature_ids[features],
                    bin_edges[feature_ids[features], bins],
                    learning_rate * leaves,
                )
            )
            logits += cls(*(array[None] for array in trees[-1])).logits(samples)
        return cls(*map(np.stack, zip(*trees)))

    def logits(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        flat_samples = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        logits = np.zeros(len(samples))
        num_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), int)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_samples[row_offsets + features[nodes]] > thresholds[nodes]
                )
            logits += leaves[nodes - num_leaves]
        return logits


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple:
    """Grow one tree, returning each split's feature and last left-child bin, plus leaf values."""
    features, bins = np.zeros((2, 1 << depth), int)
    nodes, row_indices = np.ones(len(residuals), int), np.arange(len(residuals))
    for num_nodes in (1 << level for level in range(depth)):
        level = slice(num_nodes, 2 * num_nodes)
        features[level], bins[level] = _best_splits(
            binned, nodes - num_nodes, num_nodes, residuals, hessians
        )
        nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
    residual_sums, hessian_sums = (
        np.bincount(nodes - len(bins), stat, len(bins))
        for stat in (residuals, hessians)
    )
    return features, bins, residual_sums / (hessian_sums + _L2_PENALTY)


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split (feature, last left-child bin) for each node in a level."""
    node_bins = binned + nodes * _BINS

    def sum_by_child(stat: np.ndarray) -> np.ndarray:
        histograms = [np.bincount(row, stat, num_nodes * _BINS) for row in node_bins]
        left = np.stack(
            [histogram.reshape(num_nodes, _BINS) for histogram in histograms], 1
        ).cumsum(2)
        return np.stack([left, left[..., -1:] - left])

    gains = (sum_by_child(residuals) ** 2 / (sum_by_child(hessians) + _L2_PENALTY)).sum(
        axis=0
    )
    return np.divmod(gains[..., :-1].reshape(num_nodes, -1).argmax(axis=1), _BINS - 1)

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per row. Node n has children 2n + 1 and 2n + 2."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        trees = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Boosting:
    """Second-order boosting with logistic loss. Each tree samples `feature_share` of the features."""

    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    ridge: float = 1.0
    feature_share: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        num_internal_nodes = 2**self.depth - 1
        num_features = samples.shape[1]
        forest = Forest(
            prior_logit(labels),
            np.zeros((self.trees, num_internal_nodes), np.int64),
            np.full((self.trees, num_internal_nodes), np.inf),
            np.zeros((self.trees, num_internal_nodes + 1)),
        )
        if not len(samples):
            return forest
        bin_edges = np.array([self._edges(column) for column in samples.T])
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )
        logits = np.full(len(samples), forest.bias)
        rng = np.random.default_rng(0)
        for tree in range(self.trees):
            feature_subset = rng.permutation(num_features)[
                : int(np.ceil(self.feature_share * num_features))
            ]
            probs = sigmoid(logits)
            split_features, split_bins, leaf_values, leaf_ids = self._grow(
                binned[:, feature_subset], labels - probs, probs * (1 - probs)
            )
            forest.features[tree] = feature_subset[split_features]
            forest.thresholds[tree] = bin_edges[
                feature_subset[split_features], split_bins
            ]
            forest.leaves[tree] = leaf_values
            logits += leaf_values[leaf_ids]
        return forest

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway from each quantile to the next value; the last is infinite."""
        values = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (
            quantiles + values[np.searchsorted(values, quantiles, side="right")]
        ) / 2

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Fit one tree and return its split features, split bins, leaf values and per-sample leaves.

        A split bin is the last bin assigned to the left child.
        """
        num_samples, num_features = binned.shape
        feature_bins = binned + np.arange(num_features) * self.bins
        nodes, split_features, split_bins = np.zeros(num_samples, np.int64), [], []
        for level in range(self.depth):
            shape = (2**level, num_features, self.bins)
            hist_indices = (
                feature_bins + nodes[:, None] * num_features * self.bins
            ).ravel()
            residual_sum, hessian_sum = (
                np.bincount(hist_indices, x.repeat(num_features), np.prod(shape))
                .reshape(shape)
                .cumsum(2)
                for x in (residuals, hessians)
            )
            gain = self._gain(residual_sum, hessian_sum)
            gain += self._gain(
                residual_sum[..., -1:] - residual_sum,
                hessian_sum[..., -1:] - hessian_sum,
            )
            # Splitting after the last bin sends all samples left; it is chosen if no split adds gain.
            best_feature, best_bin = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), self.bins
            )
            nodes = 2 * nodes + (
                binned[np.arange(num_samples), best_feature[nodes]] > best_bin[nodes]
            )
            split_features.append(best_feature)
            split_bins.append(best_bin)
        residual_sum, hessian_sum = (
            np.bincount(nodes, x, 2**self.depth) for x in (residuals, hessians)
        )
        leaf_values = self.learning_rate * residual_sum / (hessian_sum + self.ridge)
        return (
            np.concatenate(split_features),
            np.concatenate(split_bins),
            leaf_values,
            nodes,
        )

    def _gain(self, residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + self.ridge)

"""Histogram gradient-boosted trees for binary classification, fitted on a bounded sample and stored as arrays."""

from dataclasses import dataclass

import numpy as np

from unspent.llm.arrays import sigmoid

BINS = 64
ROWS_PER_BATCH = 512
# Rows with an absolute gradient below this are already well fitted and are excluded from the next tree's histograms.
NEGLIGIBLE_GRADIENT = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. The children of node `i` are `2i + 1` and `2i + 2`.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of class 1 for each row of the feature matrix."""
        batches = np.split(samples, range(ROWS_PER_BATCH, len(samples), ROWS_PER_BATCH))
        return np.concatenate([self._descend(batch) for batch in batches])

    def _descend(self, samples: np.ndarray) -> np.ndarray:
        """Compute margins by traversing one level at a time, vectorized over all samples and trees."""
        num_trees, num_splits = self.features.shape
        values = np.ascontiguousarray(samples, np.float32)
        row_offsets = np.arange(len(samples))[:, None] * samples.shape[1]
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            flat_nodes = nodes + tree_ids * num_splits
            goes_right = values.take(
                row_offsets + self.features.take(flat_nodes)
            ) > self.thresholds.take(flat_nodes)
            nodes = 2 * nodes + 1 + goes_right
        return self.bias + self.leaves.take(
            nodes - num_splits + tree_ids * (num_splits + 1)
        ).sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.2,
    feature_share: float = 0.5,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps, using a random `feature_share` of the features per tree.

    The result is independent of sample order. With no samples, the model predicts a margin of 0.
    """
    order = np.lexsort((labels, *samples.T))
    samples, labels = samples[order].astype(np.float32), labels[order]
    num_splits = 2**depth - 1
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((trees, num_splits), np.intp),
        thresholds=np.full((trees, num_splits), np.inf, np.float32),
        leaves=np.zeros((trees, num_splits + 1)),
    )
    if not len(samples):
        return model
    edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(upper, column) for upper, column in zip(edges, samples.T)]
    ).astype(np.uint8)
    margins = np.full(len(samples), model.bias)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probabilities = sigmoid(margins)
        active = np.flatnonzero(np.abs(probabilities - labels) > NEGLIGIBLE_GRADIENT)
        gradients, hessians = (probabilities - labels)[active], (
            probabilities * (1 - probabilities)
        )[active]
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(feature_share * len(edges)))
        ]
        binned_subset, nodes = binned[sampled_features].take(active, axis=1), np.zeros(
            len(samples), np.intp
        )
        for level in range(depth):
            selected, bins = _find_best_splits(
                binned_subset, nodes[active], 2**level, gradients, hessians, l2_penalty
            )
            features = sampled_features[selected]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice], model.thresholds[tree, level_slice] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes[active], values, num_splits + 1)
            for values in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + l2_penalty)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: midpoints between adjacent quantiles, padded with infinity."""
    values = np.unique(column)
    if len(values) > BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, BINS), method="nearest")
        )
    midpoints = (values[:-1] + values[1:]) / 2
    return np.pad(midpoints, (0, BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned, nodes, num_nodes, gradients, hessians, l2_penalty
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and bin to split after for each node in a level. The last bin means no split."""
    # Pack gradients and hessians into complex numbers to accumulate both in one pass.
    histograms = np.zeros((len(binned), num_nodes * BINS), complex)
    grad_hess = gradients + 1j * hessians
    offsets = nodes * BINS
    for histogram, column in zip(histograms, binned):
        np.add.at(histogram, offsets + column, grad_hess)
    cumulative = histograms.reshape(-1, num_nodes, BINS).swapaxes(0, 1).cumsum(axis=2)
    left_grad = cumulative.real
    left_hess = cumulative.imag
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        left_grad**2 / (left_hess + l2_penalty)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + l2_penalty)
        - total_grad**2 / (total_hess + l2_penalty)
    ).reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > 1e-6, bins, BINS - 1)

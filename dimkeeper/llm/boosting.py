"""Gradient-boosted trees with logistic loss, and isotonic calibration, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dimkeeper.llm.training import prior_margin, sigmoid

NUM_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2 * i`` and ``2 * i + 1``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        *,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
        l2_penalty: float = 1.0,
    ) -> BoostedTrees:
        """Grow each tree level by level from gradient and Hessian histograms (Friedman, 2001)."""
        num_samples, num_features = samples.shape
        bin_edges = np.array([_compute_bin_thresholds(values) for values in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, samples.T)
            ]
        )
        flat_bins = bins + NUM_BINS * np.arange(num_features)
        rows = np.arange(num_samples)
        shape = num_trees, 1 << depth
        model = cls(
            prior_margin(labels),
            np.zeros(shape, np.int64),
            np.zeros(shape),
            np.zeros(shape),
        )
        margins = np.full(num_samples, model.base)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(num_samples, np.int64)
            for num_nodes in (1 << level for level in range(depth)):
                hist_indices = flat_bins + (nodes * num_features * NUM_BINS)[:, None]
                residual_sum, hessian_sum = (
                    _cumulative_histograms(hist_indices, values, num_nodes)
                    for values in (residuals, hessians)
                )
                gains = residual_sum**2 / (hessian_sum + l2_penalty)
                gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
                    hessian_sum[..., -1:] - hessian_sum + l2_penalty
                )
                # The last bin sends all samples left, so it is selected when no split improves the gain.
                feature, split_bin = np.divmod(
                    gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
                )
                (
                    features[num_nodes : 2 * num_nodes],
                    thresholds[num_nodes : 2 * num_nodes],
                ) = (feature, bin_edges[feature, split_bin])
                nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sum / (hessian_sum + l2_penalty)
            margins += leaves[nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each sample."""
        rows = np.arange(len(samples))
        margins = np.full(len(samples), self.base)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (samples[rows, features[nodes]] > thresholds[nodes])
            margins += leaves[nodes - len(leaves)]
        return margins


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit by pooling adjacent violators (PAVA). Ties share a pool; empty input maps every score to 0."""
        unique_scores, groups = np.unique(scores, return_inverse=True)
        pools = []
        for score, positives, count in zip(
            unique_scores.tolist(), np.bincount(groups, labels), np.bincount(groups)
        ):
            lower = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                lower, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((lower, score, positives, count))
        knots = {
            bound: positives / count
            for lower, upper, positives, count in pools
            for bound in (lower, upper)
        }
        return cls(*np.array(list(knots.items()) or [(0.0, 0.0)]).T)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def _cumulative_histograms(
    hist_indices: np.ndarray, values: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin, then return the cumulative sums over bins."""
    num_features = hist_indices.shape[1]
    histograms = np.bincount(
        hist_indices.ravel(),
        values.repeat(num_features),
        num_nodes * num_features * NUM_BINS,
    )
    return histograms.reshape(num_nodes, num_features, NUM_BINS).cumsum(axis=2)


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` ascending thresholds: evenly sampled midpoints of distinct values, padded with infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    thresholds = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), NUM_BINS - 1)).astype(
            int
        )
    ]
    return np.concatenate([thresholds, np.full(NUM_BINS - len(thresholds), np.inf)])

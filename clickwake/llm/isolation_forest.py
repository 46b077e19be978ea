"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008). Outliers take fewer random splits to isolate."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Ensemble of isolation trees, stored as complete binary trees with one tree per array row.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. Unsplit nodes have an infinite threshold in
    ``cuts``, which routes all their points to the left child.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(cls, samples: Sequence[np.ndarray], rng: np.random.Generator) -> Self:
        """Fit one isolation tree to each sample of points."""
        max_sample_size = max(2, *map(len, samples))
        max_depth = (max_sample_size - 1).bit_length()
        shape = (len(samples), 2**max_depth)
        features = np.zeros(shape, np.intp)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree, sample in enumerate(samples):
            stack = [(1, 0, sample)]
            while stack:
                node, depth, points = stack.pop()
                splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
                if depth == max_depth or not splittable_features.size:
                    path_lengths[tree, (node << max_depth - depth) - 2**max_depth] = (
                        depth + mean_path_length(len(points))
                    )
                    continue
                feature = features[tree, node] = splittable_features[
                    rng.integers(splittable_features.size)
                ]
                values = points[:, feature]
                threshold = thresholds[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                stack.append((2 * node, depth + 1, points[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, points[values > threshold]))
        return cls(
            features, thresholds, path_lengths, mean_path_length(max_sample_size)
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: 0.5 at the expected mean path length, and higher for shorter paths."""
        num_leaves = self.cuts.shape[1]
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_lengths = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            total_path_lengths += path_lengths[nodes - num_leaves]
        return 2 ** (-total_path_lengths / len(self.cuts) / self.usual_length)


def mean_path_length(num_points: int) -> float:
    """Return the average number of splits needed to isolate one point in a sample of size ``num_points``."""
    if num_points <= 2:
        return max(0, num_points - 1)
    return (
        2 * (np.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )

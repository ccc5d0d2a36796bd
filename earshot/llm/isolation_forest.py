"""An isolation forest (Liu, Ting and Zhou, 2008) for points in the unit cube.

Split thresholds are drawn from a node's bounding box, not from the range of its sample. Trees trained on inliers
can therefore isolate a point on a feature that is constant in the training data, such as "no symbols".
"""

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """A fitted forest, with the nodes of all trees stored as parallel arrays, roots first.

    A node's upper child is at ``lower_child + 1``, and a leaf points to itself. ``longest_path`` is the path
    length of a point that no split separates from a tree's sample.
    """

    feature: np.ndarray
    cut: np.ndarray
    lower_child: np.ndarray
    path_length: np.ndarray
    trees: int
    max_depth: int
    longest_path: float

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0.5 (never isolated) to 1 (isolated immediately)."""
        nodes = np.tile(np.arange(self.trees), (len(points), 1))
        for _ in range(self.max_depth):
            nodes = self.lower_child[nodes] + (
                np.take_along_axis(points, self.feature[nodes], 1) > self.cut[nodes]
            )
        return 2 ** (-self.path_length[nodes].mean(axis=1) / self.longest_path)


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, rows_per_tree: int, max_depth: int, seed: int
) -> IsolationForest:
    """Fit an isolation forest, training each tree on its own random subsample of the points."""
    rng = np.random.default_rng(seed)
    axes = np.arange(points.shape[1])
    sample_size = min(rows_per_tree, len(points))
    samples = (
        points[rng.permutation(len(points))[:sample_size]] for _ in range(n_trees)
    )
    node_queue = [
        (sample, np.zeros(len(axes)), np.ones(len(axes)), 0) for sample in samples
    ]
    nodes = []
    while len(nodes) < len(node_queue):
        node_points, low, high, depth = node_queue[len(nodes)]
        if len(node_points) <= 1 or depth == max_depth:
            nodes.append(
                (0, np.inf, len(nodes), depth + _expected_depth(len(node_points)))
            )
            continue
        feature = rng.integers(len(axes))
        threshold = rng.uniform(low[feature], high[feature])
        is_above = node_points[:, feature] > threshold
        nodes.append((feature, threshold, len(node_queue), np.nan))
        node_queue.append(
            (
                node_points[~is_above],
                low,
                np.where(axes == feature, threshold, high),
                depth + 1,
            )
        )
        node_queue.append(
            (
                node_points[is_above],
                np.where(axes == feature, threshold, low),
                high,
                depth + 1,
            )
        )
    return IsolationForest(
        *map(np.array, zip(*nodes)),
        n_trees,
        max_depth,
        max_depth + _expected_depth(sample_size)
    )


def _expected_depth(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points`` points."""
    return 2 * float(np.sum(1 / np.arange(2, n_points + 1)))

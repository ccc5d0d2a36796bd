"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample and applied as SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for Newton boosting with logistic loss. Thresholds come from ``bins`` quantiles per feature."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 5
    l2: float = 1.0
    bins: int = 64


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats that are added to the log-odds."""

    feature: int
    cut: float
    lower: "Split | float"
    upper: "Split | float"


class BoostedTrees(NamedTuple):
    """A fitted ensemble: the prior log-odds and the trees whose outputs are added to it."""

    prior: float
    trees: list[Split | float]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        return _sigmoid(
            sum(
                (_values(tree, samples) for tree in self.trees),
                np.full(len(samples), self.prior),
            )
        )

    def probability(self, feature_columns: Sequence[str]) -> Column:
        """Return the positive-class probability as nested CASE expressions over the feature columns."""
        log_odds = " + ".join(
            _tree_to_sql(tree, feature_columns) for tree in [self.prior, *self.trees]
        )
        return expr(f"1D / (1D + exp(-({log_odds})))")


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit boosted trees to 0/1 labels. If either class is missing, the model predicts the smoothed positive rate."""
    prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if labels.all() or not labels.any():
        return BoostedTrees(prior, [])
    thresholds = [_candidate_thresholds(values, settings.bins) for values in samples.T]
    binned = np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(thresholds, samples.T)
        ]
    )

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> Split | float:
        best_split = (
            _find_best_split(binned[:, rows], residuals, hessians, settings)
            if depth < settings.depth
            else None
        )
        if best_split is None:
            return float(
                settings.learning_rate
                * residuals.sum()
                / (hessians.sum() + settings.l2)
            )
        feature, split_bin = best_split
        is_left = binned[feature, rows] <= split_bin
        children = (
            grow_tree(rows[mask], residuals[mask], hessians[mask], depth + 1)
            for mask in (is_left, ~is_left)
        )
        return Split(feature, float(thresholds[feature][split_bin]), *children)

    trees, log_odds = [], np.full(len(samples), prior)
    for _ in range(settings.trees):
        predicted = _sigmoid(log_odds)
        trees.append(
            grow_tree(
                np.arange(len(samples)),
                labels - predicted,
                predicted * (1 - predicted),
                0,
            )
        )
        log_odds += _values(trees[-1], samples)
    return BoostedTrees(prior, trees)


def _candidate_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return (
        midpoints
        if len(midpoints) <= bins
        else np.quantile(midpoints, np.linspace(0, 1, bins), method="nearest")
    )


def _find_best_split(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[int, int] | None:
    best_split = None
    best_score = residuals.sum() ** 2 / (hessians.sum() + settings.l2) + 1e-9
    for feature, bins in enumerate(binned):
        cum_rows, cum_resid, cum_hess = (
            np.bincount(bins, weights).cumsum()
            for weights in (None, residuals, hessians)
        )
        scores = cum_resid**2 / (cum_hess + settings.l2) + (
            cum_resid[-1] - cum_resid
        ) ** 2 / (cum_hess[-1] - cum_hess + settings.l2)
        scores[
            np.minimum(cum_rows, cum_rows[-1] - cum_rows) < settings.min_leaf_rows
        ] = 0
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    return best_split


def _values(tree: Split | float, samples: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        samples[:, tree.feature] <= tree.cut,
        _values(tree.lower, samples),
        _values(tree.upper, samples),
    )


def _tree_to_sql(tree: Split | float, feature_columns: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"({tree!r}D)"
    left_sql = _tree_to_sql(tree.lower, feature_columns)
    right_sql = _tree_to_sql(tree.upper, feature_columns)
    return f"CASE WHEN {feature_columns[tree.feature]} <= {tree.cut!r}D THEN {left_sql} ELSE {right_sql} END"


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


class Calibration(NamedTuple):
    """A non-decreasing piecewise-linear curve through ``knots`` (score, probability), constant outside their range."""

    knots: list[tuple[float, float]]

    def probability(self, score_column: str) -> Column:
        """Return the calibrated probability for the score column, or 0 if there are no knots."""
        if not self.knots:
            return lit(0.0)
        cases = [
            f"WHEN {score_column} <= {self.knots[0][0]!r}D THEN {self.knots[0][1]!r}D"
        ]
        for (x0, y0), (x1, y1) in pairwise(self.knots):
            interpolation_sql = (
                f"{y0!r}D + ({score_column} - {x0!r}D) * {(y1 - y0) / (x1 - x0)!r}D"
            )
            cases.append(
                f"WHEN {score_column} < {x1!r}D THEN least({interpolation_sql}, {y1!r}D)"
            )
        return expr(f"CASE {' '.join(cases)} ELSE {self.knots[-1][1]!r}D END")


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA). Tied scores share a pool."""
    unique_scores, score_idx, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(
        unique_scores.tolist(), np.bincount(score_idx, labels).tolist(), counts.tolist()
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    return Calibration(
        [
            (edge, positives / size)
            for low, high, positives, size in pools
            for edge in sorted({low, high})
        ]
    )

"""Gradient-boosted trees that are fitted on a bounded sample and evaluated as a single SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

NUM_BINS = 64
# L2 regularization added to each leaf's Hessian sum, which shrinks leaves with few samples.
L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts a row's log-odds as `prior` plus its leaf value from each tree."""

    prior: float
    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        log_odds = " + ".join(map(_tree_sql, (self.prior, *self.trees)))
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit(
    matrix: np.ndarray,
    labels: np.ndarray,
    columns: list[str],
    trees: int,
    depth: int,
    rate: float,
) -> BoostedTrees:
    """Fit trees by Newton boosting of the logistic loss over quantile bins. With no rows, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return BoostedTrees(prior, ())
    bin_edges = [
        np.unique(np.quantile(values, np.linspace(0, 1, NUM_BINS), method="lower"))
        for values in matrix.T
    ]
    bins = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, matrix.T)]
    )
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        row_idx: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> Split | float:
        gain, feature, split_bin = (
            _find_best_split(bins[:, row_idx], residuals, hessians)
            if max_depth
            else (0, 0, 0)
        )
        if gain < MIN_SPLIT_GAIN:
            leaf_value = rate * residuals.sum() / (hessians.sum() + L2_PENALTY)
            log_odds[row_idx] += leaf_value
            return float(leaf_value)
        is_low = bins[feature, row_idx] <= split_bin
        children = (
            grow_tree(row_idx[mask], residuals[mask], hessians[mask], max_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(columns[feature], float(bin_edges[feature][split_bin]), *children)

    ensemble = []
    for _ in range(trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        ensemble.append(
            grow_tree(
                np.arange(len(labels)),
                labels - predicted,
                predicted * (1 - predicted),
                depth,
            )
        )
    return BoostedTrees(prior, tuple(ensemble))


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int, int]:
    """Return the best split's gain, its feature index and the last bin assigned to its low child."""
    low_residual, low_hessian = (
        np.stack(
            [np.bincount(feature_bins, weights, NUM_BINS) for feature_bins in bins]
        ).cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    total_residual = low_residual[:, -1:]
    total_hessian = low_hessian[:, -1:]
    gains = (
        low_residual**2 / (low_hessian + L2_PENALTY)
        + (total_residual - low_residual) ** 2
        / (total_hessian - low_hessian + L2_PENALTY)
        - total_residual**2 / (total_hessian + L2_PENALTY)
    )
    return gains.max(), *np.unravel_index(gains.argmax(), gains.shape)


def _tree_sql(node: Split | float) -> str:
    if isinstance(node, float):
        return f"{node!r}D"
    return f"if(`{node.feature}` <= {node.threshold!r}D, {_tree_sql(node.low)}, {_tree_sql(node.high)})"

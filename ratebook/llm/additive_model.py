"""A generalized additive model with pairwise interactions for binary classification.

The log odds are a sum of table lookups: one table over each feature's bins, and one over a coarser
grid for each selected feature pair. The tables are fitted by cyclic boosting of shallow trees, with
a low learning rate so that term order has little effect. See Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS, _PAIR_BINS = 64, 16
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialized term; ``edges`` holds the bin edges of all model features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            tuple(features), term_edges, np.zeros([len(e) + 1 for e in term_edges])
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of the feature matrix."""
        bins = [
            np.searchsorted(edges, X[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are the sum of an intercept and its terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 6,
        n_rounds: int = 40,
        learning_rate: float = 0.05,
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)

        def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
            probs = _sigmoid(log_odds)
            derivatives = labels - probs, probs * (1 - probs)
            sums = [
                np.bincount(cells, derivative, term.table.size)
                for derivative in derivatives
            ]
            return np.reshape(sums, (2, *term.table.shape))

        def boost(
            terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
        ) -> list[Term]:
            cells_per_term = [term.cells(X) for term in terms]
            for _ in range(n_rounds):
                for term, cells in zip(terms, cells_per_term):
                    step = learning_rate * fit_tree(build_histogram(term, cells))
                    term.table[...] += step
                    log_odds[...] += step.take(cells)
            return terms

        features = range(X.shape[1])
        main_edges, pair_edges = (
            [_quantile_bin_edges(x, n) for x in X.T]
            for n in (_FEATURE_BINS, _PAIR_BINS)
        )
        main_effects = boost(
            [Term.blank([feature], main_edges) for feature in features],
            _fit_interval_tree,
        )
        pairs = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
        pairs.sort(
            key=lambda term: -_quadrant_gains(
                build_histogram(term, term.cells(X))
            ).max()
        )
        return cls(
            intercept, (*main_effects, *boost(pairs[:n_pairs], _fit_quadrant_tree))
        )

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of the feature matrix."""
        contributions = (term.table.take(term.cells(X)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(X), self.intercept)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each midway between two observed values."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = (
        np.unique(np.searchsorted(unique_values[:-2], quantiles))
        if len(unique_values) > 1
        else []
    )
    return np.array(
        [(unique_values[i] + unique_values[i + 1]) / 2 for i in lower_indices]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_value(histogram: np.ndarray) -> np.ndarray:
    """Compute a single Newton step shared by all cells of the histogram."""
    return np.full(
        histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + _L2_PENALTY)
    )


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return its value for each bin."""
    if not depth or histogram.shape[1] == 1:
        return _leaf_value(histogram)
    left_sums = histogram.cumsum(axis=1)
    split_index = (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[
        :-1
    ].argmax() + 1
    children = np.split(histogram, [split_index], axis=1)
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting a feature pair's grid into quadrants after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with both splits chosen jointly, since neither alone captures an interaction."""
    row, column = np.unravel_index(
        _quadrant_gains(histogram).argmax(), histogram.shape[1:]
    )
    halves = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [
            list(map(_leaf_value, np.split(half, [column + 1], axis=2)))
            for half in halves
        ]
    )

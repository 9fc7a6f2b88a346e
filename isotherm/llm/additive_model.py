"""A generalised additive classifier with pairwise interactions (Lou et al., 2013), fitted by cyclic boosting.

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
Boosting cycles through the tables and adds a shallow tree to each. A tree uses only its own table's features, so it
can be merged into that table, and inference needs only table lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from isotherm.llm.labels import logistic

_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    cycles: int = 150
    learning_rate: float = 0.03
    tree_depth: int = 2
    feature_bins: int = 64
    pair_bins: int = 8
    pairs: int = 6
    min_leaf_rows: int = 4


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature in `features`. `edges` holds the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        contributions = (term.table.ravel()[term.cells(values)] for term in self.terms)
        return sum(contributions, np.full(len(values), self.intercept))

    def probability(self, values: np.ndarray) -> np.ndarray:
        return logistic(self.log_odds(values))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced, so that outliers also get their own bins."""
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.unique(
        [*np.quantile(values, fractions), *(values.min() + fractions * np.ptp(values))]
    )


def _empty_term(values: np.ndarray, features: tuple[int, ...], n_bins: int) -> Term:
    edges = tuple(
        _compute_bin_edges(values[:, feature], n_bins) for feature in features
    )
    return Term(
        features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the gradient sum, Hessian sum and row count of each cell, stacked along the last axis."""
    weights = (labels - probabilities, probabilities * (1 - probabilities), None)
    sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 3)


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _RIDGE_PENALTY)


def _grow_tree(histogram: np.ndarray, depth: int, min_rows: int) -> np.ndarray:
    """Greedily grow a tree up to `depth` and return its Newton step for each cell."""
    total = histogram.reshape(-1, 3).sum(axis=0)
    best_gain = _loss_reduction(total)
    best_split = None
    for axis in range(histogram.ndim - 1 if depth else 0):
        left = np.cumsum(
            np.moveaxis(histogram, axis, 0)
            .reshape(histogram.shape[axis], -1, 3)
            .sum(axis=1),
            axis=0,
        )
        right = total - left
        is_valid_split = np.minimum(left[:, 2], right[:, 2]) >= min_rows
        gains = np.where(
            is_valid_split, _loss_reduction(left) + _loss_reduction(right), 0
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(histogram.shape[:-1], total[0] / (total[1] + _RIDGE_PENALTY))
    axis, split_idx = best_split
    return np.concatenate(
        [
            _grow_tree(child, depth - 1, min_rows)
            for child in np.split(histogram, [split_idx], axis)
        ],
        axis,
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and the per-row `log_odds` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for _ in range(config.cycles):
        for term, cells in term_cells:
            histogram = _build_histogram(term, cells, labels, logistic(log_odds))
            step = config.learning_rate * _grow_tree(
                histogram, config.tree_depth, config.min_leaf_rows
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _select_interaction_terms(
    values: np.ndarray,
    labels: np.ndarray,
    probabilities: np.ndarray,
    config: BoostingConfig,
) -> list[Term]:
    """Select the feature pairs whose best four-quadrant split explains the most of the main-effect residuals."""

    def score_interaction(term: Term) -> float:
        prefix_sums = (
            _build_histogram(term, term.cells(values), labels, probabilities)
            .cumsum(axis=0)
            .cumsum(axis=1)
        )
        row_sums = prefix_sums[:, -1:]
        col_sums = prefix_sums[-1:]
        total = prefix_sums[-1, -1]
        quadrants = (
            prefix_sums,
            row_sums - prefix_sums,
            col_sums - prefix_sums,
            total - row_sums - col_sums + prefix_sums,
        )
        return sum(map(_loss_reduction, quadrants)).max()

    candidates = (
        _empty_term(values, pair, config.pair_bins)
        for pair in combinations(range(values.shape[1]), 2)
    )
    return sorted(candidates, key=score_interaction, reverse=True)[: config.pairs]


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then pairwise interactions on the residuals. With no training rows, the model predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        _empty_term(values, (feature,), config.feature_bins)
        for feature in range(values.shape[1])
    ]
    _boost(main_effects, values, labels, log_odds, config)
    interactions = _select_interaction_terms(values, labels, logistic(log_odds), config)
    _boost(interactions, values, labels, log_odds, config)
    return AdditiveModel(intercept, main_effects + interactions)

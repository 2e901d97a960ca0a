"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. They
are trained by cyclic boosting: each table is updated in round-robin order with a shallow tree
fitted only on its own features. The tables are interpretable and easy to plot, and scoring takes
only a few additions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

BINS = 64
PAIR_BINS = 16
LEAVES = 3
LEARNING_RATE = 0.1

# Added to each leaf's curvature (Hessian sum) to shrink poorly supported leaves towards zero.
L2_PENALTY = 2.0

# Maps the residual and curvature histograms of a table to an update for each cell.
TreeFitter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` over one or two ``features``, with bin edges given by ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    num_rounds: int = 40,
) -> AdditiveModel:
    """Fit to 0/1 ``labels``. Unless both classes occur, the model is the smoothed base rate."""
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    main_effects = [
        _init_term((feature,), [_quantile_bin_edges(samples[:, feature], BINS)])
        for feature in features
    ]
    _boost(main_effects, _fit_interval_tree, samples, labels, log_odds, num_rounds)

    coarse_edges = [_quantile_bin_edges(column, PAIR_BINS) for column in samples.T]
    candidates = [
        _init_term(pair, [coarse_edges[feature] for feature in pair])
        for pair in combinations(features, 2)
    ]
    derivatives = _loss_derivatives(labels, log_odds)

    def score_interaction(term: Term) -> float:
        residuals, curvatures = _build_histograms(
            term, term.cells(samples), derivatives
        )
        return float((_fit_quadrant_tree(residuals, curvatures) * residuals).sum())

    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        :max_interactions
    ]
    _boost(interactions, _fit_quadrant_tree, samples, labels, log_odds, num_rounds)
    return AdditiveModel(intercept, main_effects + interactions)


def _boost(
    terms: list[Term],
    fit_tree: TreeFitter,
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating ``log_odds`` and the tables of ``terms`` in place."""
    cells_per_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in zip(terms, cells_per_term):
            step = LEARNING_RATE * fit_tree(
                *_build_histograms(
                    term, cell_indices, _loss_derivatives(labels, log_odds)
                )
            )
            term.table[...] += step
            log_odds += step.ravel()[cell_indices]


def _fit_interval_tree(residuals: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Greedily split one feature's bins into intervals and return the Newton step for each bin."""
    sums = np.pad(np.cumsum([residuals, curvatures], axis=1), ((0, 0), (1, 0)))
    edges = [0, len(residuals)]
    for _ in range(LEAVES - 1):
        gains = np.zeros(len(residuals))
        for low, high in pairwise(edges):
            left = sums[:, low:high] - sums[:, [low]]
            total = sums[:, [high]] - sums[:, [low]]
            gains[low:high] = _gain(*left) + _gain(*(total - left)) - _gain(*total)
        edges = sorted({*edges, int(np.argmax(gains))})
    return np.repeat(_newton_step(*np.diff(sums[:, edges])), np.diff(edges))


def _fit_quadrant_tree(residuals: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Split each of two features once, maximising the total gain of the four quadrants."""
    sums = np.cumsum(np.cumsum([residuals, curvatures], axis=1), axis=2)
    top = sums[:, :, -1:]
    left = sums[:, -1:, :]
    total = sums[:, -1:, -1:]
    quadrants = [sums, top - sums, left - sums, total - top - left + sums]
    gains = sum(_gain(*quadrant) for quadrant in quadrants)
    split_row, split_col = np.unravel_index(np.argmax(gains), gains.shape)
    steps = np.array(
        [_newton_step(*quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return steps[2 * (rows > split_row) + (columns > split_col)]


def _newton_step(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual / (curvature + L2_PENALTY)


def _gain(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual * _newton_step(residual, curvature)


def _loss_derivatives(labels: np.ndarray, log_odds: np.ndarray) -> list[np.ndarray]:
    """Return the per-sample residual (negative gradient) and curvature of the logistic loss."""
    probabilities = _sigmoid(log_odds)
    return [labels - probabilities, probabilities * (1 - probabilities)]


def _build_histograms(
    term: Term, cell_indices: np.ndarray, derivatives: list[np.ndarray]
) -> list[np.ndarray]:
    size, shape = term.table.size, term.table.shape
    return [
        np.bincount(cell_indices, values, size).reshape(shape) for values in derivatives
    ]


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    return Term(
        features, tuple(bin_edges), np.zeros([len(edges) + 1 for edges in bin_edges])
    )


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, at midpoints between adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.arange(num_bins - 1) / (num_bins - 1), method="lower"
    )
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""A generalised additive model with pairwise interactions (Lou et al., 2013).

Cyclic boosting fits shallow trees on one feature at a time, so the trees sum to one lookup table per feature. The
feature pairs that best explain the residuals then get two-dimensional tables in the same way. A score sums one
entry from each table, so it can be decomposed into per-term contributions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from riskflow.llm.examples import sigmoid

Term = tuple[int, ...]

_LEAF_L2_PENALTY = 1.0
_PAIR_BIN_FACTOR = 2


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters: the number of bins, interaction pairs and boosting cycles, and the learning rate."""

    n_bins: int = 64
    n_pairs: int = 8
    n_cycles: int = 60
    learning_rate: float = 0.05


@dataclass
class AdditiveModel:
    """Per-feature bin edges (``borders``) and a log-odds lookup table for each feature and selected pair."""

    borders: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> AdditiveModel:
        """Fit the model to a feature matrix and 0/1 ``labels``, one per row."""
        bin_edges = [
            _compute_bin_edges(values, settings.n_bins) for values in features.T
        ]
        model = cls(
            bin_edges,
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        )
        bins = model._bins(features)
        model._boost(
            [(feature,) for feature in range(len(bin_edges))], bins, labels, settings
        )

        probs = sigmoid(model._log_odds(bins))
        pairs = itertools.combinations(range(len(bin_edges)), 2)
        pairs = sorted(
            pairs,
            key=lambda pair: -_tree_gain(*model._histograms(pair, bins, labels, probs)),
        )
        model._boost(pairs[: settings.n_pairs], bins, labels, settings)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self._log_odds(self._bins(features)))

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, in the order of ``tables``."""
        bins = self._bins(features)
        return np.column_stack(
            [
                table[_term_bin_indices(term, bins)]
                for term, table in self.tables.items()
            ]
        )

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.borders, features.T)
            ]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        term_scores = (
            table[_term_bin_indices(term, bins)] for term, table in self.tables.items()
        )
        return sum(term_scores, np.full(bins.shape[1], self.intercept))

    def _boost(
        self,
        terms: Sequence[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings,
    ) -> None:
        log_odds = self._log_odds(bins)
        for _, term in itertools.product(range(settings.n_cycles), terms):
            step = settings.learning_rate * _fit_tree(
                *self._histograms(term, bins, labels, sigmoid(log_odds))
            )
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step[_term_bin_indices(term, bins)]

    def _histograms(
        self, term: Term, bins: np.ndarray, labels: np.ndarray, probs: np.ndarray
    ) -> list[np.ndarray]:
        """Sum the gradients and negated Hessians of the log-likelihood in each cell of a term's table."""
        shape = [
            max_bin + 1
            for max_bin in _term_bin_indices(
                term, np.array([len(edges) for edges in self.borders])
            )
        ]
        cells = np.ravel_multi_index(_term_bin_indices(term, bins), shape)
        sums = (
            np.bincount(cells, values, np.prod(shape))
            for values in (labels - probs, probs * (1 - probs))
        )
        return [values.reshape(shape) for values in sums]


def _term_bin_indices(term: Term, bins: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(
        bins[feature] // (_PAIR_BIN_FACTOR if len(term) > 1 else 1) for feature in term
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent distinct values: most at quantiles, the rest in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gaps = n_bins // 8
    quantiles = np.linspace(0, len(values), n_bins - n_gaps + 1)[1:-1]
    split_indices = np.union1d(
        np.searchsorted(np.cumsum(counts), quantiles),
        np.argsort(-np.diff(distinct))[:n_gaps],
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _tree_gain(gradients: np.ndarray, hessians: np.ndarray) -> float:
    return float((_fit_tree(gradients, hessians) * gradients).sum())


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Fit a regression tree with at most four leaves to a bin grid and return the Newton step of each cell's leaf.

    A single feature is split to depth two. A pair is split on both features at once, since an interaction may not
    show in either split alone.
    """
    steps = np.empty(gradients.shape)
    for region in _best_split_regions(gradients, hessians):
        for leaf in (
            _best_split_regions(gradients[region], hessians[region])
            if gradients.ndim == 1
            else [()]
        ):
            steps[region][leaf] = gradients[region][leaf].sum() / (
                hessians[region][leaf].sum() + _LEAF_L2_PENALTY
            )
    return steps


def _best_split_regions(
    gradients: np.ndarray, hessians: np.ndarray
) -> Iterator[tuple[slice, ...]]:
    """Split the grid once per axis to maximise gain and return the non-empty regions."""

    def sum_regions(values: np.ndarray) -> list[np.ndarray]:
        sums = [values]
        for axis in range(values.ndim):
            prefix_sums = [part.cumsum(axis) for part in sums]
            sums = prefix_sums + [part.take([-1], axis) - part for part in prefix_sums]
        return sums

    gains = sum(
        g**2 / (h + _LEAF_L2_PENALTY)
        for g, h in zip(sum_regions(gradients), sum_regions(hessians))
    )
    split_indices = np.unravel_index(gains.argmax(), gradients.shape)
    regions = itertools.product(
        *((slice(index + 1), slice(index + 1, None)) for index in split_indices)
    )
    return (region for region in regions if gradients[region].size)

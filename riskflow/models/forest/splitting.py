"""Node splitting rules and their in-memory implementation for rows that fit in one task.

A node's ``path`` is a hash of the seed, the tree and the left/right steps from the root. It determines the order
in which the node evaluates features. The split with the highest Gini gain is selected, with ties broken by
feature order and then by lowest bin. The threshold is placed midway through any empty bins between the two sides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from riskflow.models.forest.trees import LEAF, NODE_TYPE

# Poisson weights are sampled from 16 random bits, so weights rarer than one in 2^16 (those above 8) do not occur.
_DRAW_BITS = 16
_WEIGHT_BITS = 4

# Up to this many bins per row, filling a dense histogram is cheaper than sorting the rows by bin.
_MAX_BINS_PER_ROW = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Both ``min_samples_*`` limits apply to bootstrap-weighted row counts.

    Each tree's bootstrap sample is the size of the input, or about ``max_samples`` if that is set and smaller.
    Without a depth limit a tree grows with its sample, so ``max_samples`` bounds model size on very large tables.
    """

    n_estimators: int = 100
    max_depth: int = 30
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    seed: int = 42
    max_samples: int | None = None

    def __post_init__(self) -> None:
        sizes = (
            self.n_estimators,
            self.max_depth,
            self.min_samples_leaf,
            self.min_samples_split,
            self.max_samples,
        )
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(f"every forest setting must be at least 1: {self}")


class TrainingSample(NamedTuple):
    """Binned, weighted training rows. ``cells[feature, row]`` is ``2 * bin + label``, where ``bin < n_bins``."""

    cells: np.ndarray
    weights: np.ndarray
    n_bins: int

    def cell_of(
        self, rows: np.ndarray, features: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return each row's encoded bin and label for the feature at that row's slot in ``features``."""
        flat_indices = (features * self.cells.shape[1]).take(slots)
        flat_indices += rows
        return self.cells.take(flat_indices)


class Histogram(NamedTuple):
    """Non-empty bins sorted by node, candidate feature and bin, with cumulative label counts."""

    candidate: np.ndarray
    bin: np.ndarray
    running_n0: np.ndarray
    running_n1: np.ndarray


@dataclass
class Nodes:
    """Nodes of the subtrees being grown, roots first. A right child is at ``left + 1``; a leaf points to itself."""

    piece: np.ndarray
    path: np.ndarray
    depth: np.ndarray
    counts: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray

    @classmethod
    def leaves(
        cls,
        piece: np.ndarray,
        path: np.ndarray,
        depth: np.ndarray,
        counts: np.ndarray,
        start: int = 0,
    ) -> Nodes:
        """Create unsplit nodes, indexed from ``start``."""
        size = len(piece)
        return cls(
            piece,
            path,
            depth,
            counts,
            np.full(size, LEAF),
            np.full(size, 1 << 16),
            start + np.arange(size),
        )

    def split(
        self, parents: np.ndarray, splits: np.ndarray, settings: ForestSettings
    ) -> np.ndarray:
        """Apply a ``feature, last left bin, left n0, left n1`` split per parent and return the splittable children."""
        first_child = len(self.piece)
        self.feature[parents], self.last_bin[parents] = splits[:, 0], splits[:, 1]
        self.left[parents] = first_child + 2 * np.arange(len(parents))
        counts = np.hstack(
            [splits[:, 2:], self.counts[parents] - splits[:, 2:]]
        ).reshape(-1, 2)
        paths = splitmix64(self.path[parents, None], np.arange(2)).ravel()
        depths = self.depth[parents].repeat(2) + 1
        children = Nodes.leaves(
            self.piece[parents].repeat(2), paths, depths, counts, first_child
        )
        for field in fields(self):
            setattr(
                self,
                field.name,
                np.concatenate(
                    [getattr(self, field.name), getattr(children, field.name)]
                ),
            )

        n0, n1 = counts.T
        has_min_samples = n0 + n1 >= max(
            settings.min_samples_split, 2 * settings.min_samples_leaf
        )
        return first_child + np.flatnonzero(
            (n0 > 0) & (n1 > 0) & has_min_samples & (depths < settings.max_depth)
        )

    def slots_of(self, selected_nodes: np.ndarray) -> np.ndarray:
        """Return each node's index in ``selected_nodes``, or -1 if it is not selected."""
        slots = np.full(len(self.piece), -1)
        slots[selected_nodes] = np.arange(len(selected_nodes))
        return slots

    def as_pieces(
        self, features: pa.Array, bin_edges: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each subtree's ``nodes`` array, with bins mapped to thresholds, and each node's index within it."""
        order = np.argsort(self.piece, kind="stable")
        offsets = np.append(0, np.bincount(self.piece).cumsum())
        positions = np.empty(len(order), np.int32)
        positions[order] = np.arange(len(order)) - offsets[self.piece[order]]
        feature = self.feature[order]
        left = positions[self.left[order]]
        is_leaf = feature == LEAF
        columns = [
            features.take(pa.array(feature, mask=is_leaf)),
            pa.array(
                bin_edges[feature, np.where(is_leaf, 0, self.last_bin[order])],
                mask=is_leaf,
            ),
            pa.nulls(len(order), NODE_TYPE["categories"].type),
            *(pa.array(left + side, mask=is_leaf) for side in (0, 1)),
            *(self.counts[order, label] for label in (0, 1)),
        ]
        nodes = pa.StructArray.from_arrays(columns, fields=list(NODE_TYPE))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), nodes), positions


def splitmix64(key: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Return the ``number``-th output of the SplitMix64 generator (Steele et al., 2014) seeded with ``key``."""
    mixed = key.astype(np.uint64) + (number + 1).astype(np.uint64) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def poisson_table(rate: float) -> np.ndarray:
    """Build a lookup table that maps uniform random draws to Poisson bootstrap weights."""
    cdf = np.cumsum(
        [
            math.exp(-rate) * rate**weight / math.factorial(weight)
            for weight in range(1 << _WEIGHT_BITS)
        ]
    )
    return np.searchsorted(
        cdf, (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    ).astype(np.int8)


def bootstrap(
    row_hashes: np.ndarray, root_path: np.uint64, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of the bootstrap sample for the tree identified by ``root_path``."""
    draws = row_hashes * (root_path | 1)
    rows = np.flatnonzero(
        draws >= int(table.searchsorted(table.dtype.type(1))) << 64 - _DRAW_BITS
    )
    draws = draws.take(rows)
    draws >>= 64 - _DRAW_BITS
    return rows, table.take(draws.view(np.int64))


def sample_candidate_features(paths: np.ndarray, n_features: int) -> list[np.ndarray]:
    """Return ``sqrt(n_features)`` random features per node, then the rest as a fallback if those give no split."""
    shuffled = splitmix64(paths[:, None], 2 + np.arange(n_features)).argsort(axis=1)
    return [
        subset
        for subset in np.hsplit(shuffled, [math.isqrt(n_features)])
        if subset.shape[1]
    ]


def gini_gain[T: (np.ndarray, Column)](
    left_n0: T, left_n1: T, right_n0: T, right_n1: T
) -> T:
    """Return the decrease in weighted Gini impurity, ``2 * n0 * n1 / (n0 + n1)``; exactly 0 for an uninformative split."""
    n_left = left_n0 + left_n1
    n_right = right_n0 + right_n1
    cross_diff = left_n1 * right_n0 - left_n0 * right_n1
    return 2 * cross_diff * cross_diff / (n_left * n_right * (n_left + n_right))


def histogram(
    sample: TrainingSample, rows: np.ndarray, slots: np.ndarray, candidates: np.ndarray
) -> Histogram:
    """Count ``rows`` per node, candidate feature and bin. ``slots`` holds each row's node index in ``candidates``."""
    if len(candidates) * sample.n_bins <= _MAX_BINS_PER_ROW * len(rows):
        return _histogram_by_counting(sample, rows, slots, candidates)
    return _histogram_by_sorting(sample, rows, slots, candidates)


def _histogram_by_counting(
    sample: TrainingSample, rows: np.ndarray, slots: np.ndarray, candidates: np.ndarray
) -> Histogram:
    stride = 2 * sample.n_bins
    count_type = np.promote_types(
        np.min_scalar_type(len(rows) << _WEIGHT_BITS), np.uint32
    )
    counts = np.zeros(candidates.size * stride, count_type)
    weights = sample.weights.take(rows).astype(count_type)
    node_offsets = slots * (candidates.shape[1] * stride)
    for i, features in enumerate(candidates.T):
        np.add.at(
            counts[i * stride :],
            node_offsets + sample.cell_of(rows, features, slots),
            weights,
        )
    nonempty = np.flatnonzero((counts > 0).view(np.uint16) > 0)
    n0, n1 = counts.reshape(-1, 2).take(nonempty, axis=0).T
    candidate = nonempty // sample.n_bins
    return Histogram(
        candidate,
        nonempty - candidate * sample.n_bins,
        *(n.cumsum(dtype=count_type) for n in (n0, n1)),
    )


def _histogram_by_sorting(
    sample: TrainingSample, rows: np.ndarray, slots: np.ndarray, candidates: np.ndarray
) -> Histogram:
    n_candidates = candidates.shape[1]
    bin_bits = (sample.n_bins - 1).bit_length()
    # Pack the label and weight into the low bits of the sort key so that a single sort groups them by bin.
    low_bits = _WEIGHT_BITS + 1
    key_type = np.promote_types(
        np.min_scalar_type(candidates.size << bin_bits + low_bits), np.uint32
    )
    cells = np.array(
        [sample.cell_of(rows, features, slots) for features in candidates.T], key_type
    )
    cells |= (
        slots.astype(key_type) * n_candidates
        + np.arange(n_candidates, dtype=key_type)[:, None]
        << bin_bits + 1
    )
    keys = np.sort(
        cells << _WEIGHT_BITS | sample.weights.take(rows).astype(key_type), axis=None
    )

    cells = keys >> low_bits
    weights = keys & (1 << _WEIGHT_BITS) - 1
    bin_ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True))
    cum_total, cum_n1 = (
        w.cumsum(dtype=key_type)[bin_ends]
        for w in (weights, weights * (keys >> _WEIGHT_BITS & 1))
    )
    cells = cells[bin_ends].astype(np.intp)
    return Histogram(
        cells >> bin_bits, cells & (1 << bin_bits) - 1, cum_total - cum_n1, cum_n1
    )


def grow_subtrees(
    nodes: Nodes,
    sample: TrainingSample,
    row_slots: np.ndarray,
    settings: ForestSettings,
) -> None:
    """Fully grow every root in ``nodes`` in place, level by level. ``row_slots`` holds each row's root index."""
    frontier = np.arange(len(nodes.piece))
    rows = np.arange(len(row_slots))
    while len(frontier):
        splits = np.full((len(frontier), 4), LEAF)
        unsplit = np.arange(len(frontier))
        unsplit_rows = rows
        slots = row_slots
        for candidates in sample_candidate_features(
            nodes.path[frontier], len(sample.cells)
        ):
            hist = histogram(sample, unsplit_rows, slots, candidates[unsplit])
            splits[unsplit] = find_best_splits(
                hist, candidates[unsplit], nodes.counts[frontier[unsplit]], settings
            )
            if not (is_unsplit := splits[unsplit, 0] == LEAF).any():
                break
            remaining = np.flatnonzero(is_unsplit.take(slots))
            unsplit = unsplit[is_unsplit]
            unsplit_rows = unsplit_rows[remaining]
            slots = (is_unsplit.cumsum() - 1)[slots[remaining]]

        first_child = len(nodes.piece)
        parents = np.flatnonzero(splits[:, 0] != LEAF)
        frontier = nodes.split(frontier[parents], splits[parents], settings)
        parent, side = np.divmod(frontier - first_child, 2)
        next_slots = np.full((len(splits), 2), -1)
        next_slots[parents[parent], side] = np.arange(len(frontier))
        thresholds = (2 * splits[:, 1] + 1).astype(sample.cells.dtype)
        row_slots = next_slots.take(
            row_slots
            + row_slots
            + (
                sample.cell_of(rows, splits[:, 0], row_slots)
                > thresholds.take(row_slots)
            )
        )
        if len(active := np.flatnonzero(row_slots >= 0)) < len(rows):
            rows = rows.take(active)
            row_slots = row_slots.take(active)


def find_best_splits(
    cells: Histogram,
    candidates: np.ndarray,
    counts: np.ndarray,
    settings: ForestSettings,
) -> np.ndarray:
    """Return ``feature, last left bin, left n0, left n1`` per node. The feature is ``LEAF`` if no split is valid."""
    n_nodes, n_candidates = candidates.shape
    totals = counts.T.repeat(n_candidates, axis=1).astype(np.float64)
    cum_totals = totals.cumsum(axis=1)
    right_n0 = cum_totals[0][cells.candidate] - cells.running_n0
    right_n1 = cum_totals[1][cells.candidate] - cells.running_n1
    left_n0 = totals[0][cells.candidate] - right_n0
    left_n1 = totals[1][cells.candidate] - right_n1
    with np.errstate(invalid="ignore"):
        gain = gini_gain(left_n0, left_n1, right_n0, right_n1)
    gain[
        np.minimum(left_n0 + left_n1, right_n0 + right_n1) < settings.min_samples_leaf
    ] = -1

    node_offsets = np.searchsorted(cells.candidate, np.arange(n_nodes) * n_candidates)
    max_gain = np.maximum.reduceat(gain, node_offsets)
    max_gain_indices = np.flatnonzero(
        gain == max_gain.repeat(n_candidates)[cells.candidate]
    )
    best = max_gain_indices[np.searchsorted(max_gain_indices, node_offsets)]
    last_bin = (cells.bin[best] + cells.bin.take(best + 1, mode="clip") - 1) // 2
    feature = np.where(max_gain < 0, LEAF, candidates.take(cells.candidate[best]))
    return np.stack([feature, last_bin, left_n0[best], left_n1[best]], axis=1)

"""Splitting the large nodes of many trees in one scan: tasks build partial histograms, which are shuffled and summed."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.models.forest.splitting import (
    ForestSettings,
    Histogram,
    Nodes,
    find_best_splits,
    bootstrap,
    poisson_table,
)
from riskflow.models.forest.tops import TOP_LEVELS, SplitEvaluator, route_through_levels
from riskflow.models.forest.trees import LEAF
from riskflow.operators.blocks import rebatch

# A task buffers this many blocks of rows at a time and emits one histogram per node for the whole buffer.
MAX_BUFFERED_BLOCKS = 10

# Nodes of the same tree share a split request, up to this many histogram cells.
_CELLS_PER_REQUEST = 1 << 18

# Leaf positions double at each level. Above this limit, positions that refer to the same node are deduplicated.
_MAX_LEAF_POSITIONS = 1 << 11

# Sampling one row in this many is enough to estimate whether most rows belong to the requested nodes.
_SAMPLE_STRIDE = 64

_SPLIT_COLUMNS = ["node", "n0", "n1", "feature", "last_bin", "left_n0", "left_n1"]


class TrainingBlock(NamedTuple):
    """A block of training rows. ``cells`` holds ``2 * bin + label`` with shape ``(n_features, n_rows)``."""

    hashes: np.ndarray
    cells: np.ndarray
    outcomes: SplitEvaluator

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TrainingBlock:
        """Build a block from a batch whose columns are the row hash, the label and the binned features."""
        hashes, labels, *bins = (
            column.to_numpy().view(f"u{column.type.byte_width}")
            for column in batch.columns
        )
        cells = 2 * np.array(bins) + labels
        return cls(hashes, cells, SplitEvaluator(cells))


class RoutedRows(NamedTuple):
    """A tree's sampled ``rows`` of a block, their ``weights``, and their indices (``places``) into the leaf IDs (``ends``)."""

    block: TrainingBlock
    rows: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    ends: np.ndarray


class TreeTops(NamedTuple):
    """The top levels of a batch of trees, with the state a task needs to route its rows to their leaves."""

    tree_ids: np.ndarray
    nodes: Nodes
    n_bins: int
    rate: float

    def route(
        self, batches: Iterator[pa.RecordBatch], target_nodes: np.ndarray
    ) -> Iterator[tuple[int, Iterator[RoutedRows]]]:
        """Yield the root and routed rows of each tree with a target node, once per ``MAX_BUFFERED_BLOCKS`` blocks."""
        poisson_lookup = poisson_table(self.rate)
        max_depths = np.full(len(self.tree_ids), -1)
        np.maximum.at(
            max_depths, self.nodes.piece[target_nodes], self.nodes.depth[target_nodes]
        )
        for buffered_blocks in itertools.batched(
            map(TrainingBlock.of, rebatch(batches)), MAX_BUFFERED_BLOCKS
        ):
            for root in np.flatnonzero(max_depths >= 0):
                yield root, self._bring_down(
                    buffered_blocks, root, max_depths[root], poisson_lookup
                )

    def _bring_down(
        self,
        blocks: Iterable[TrainingBlock],
        root: int,
        n_levels: int,
        poisson_lookup: np.ndarray,
    ) -> Iterator[RoutedRows]:
        frontier, split_conditions = np.array([root]), []
        for _ in range(min(n_levels, TOP_LEVELS)):
            features, cell_thresholds, children = self._splits_of(frontier)
            split_conditions.append((features.tolist(), cell_thresholds.tolist()))
            frontier = children.ravel()

        for block in blocks:
            rows, weights = bootstrap(
                block.hashes, self.nodes.path[root], poisson_lookup
            )
            levels = [
                list(map(block.outcomes.above, *level)) for level in split_conditions
            ]
            leaf_positions = (
                route_through_levels(levels, len(block.hashes))
                .take(rows)
                .astype(np.intp)
            )
            leaf_ids = frontier
            for _ in range(n_levels - TOP_LEVELS):
                features, cell_thresholds, children = self._splits_of(leaf_ids)
                flat_idx = (features * len(block.hashes)).take(leaf_positions)
                flat_idx += rows
                goes_right = block.cells.take(flat_idx) > cell_thresholds.astype(
                    block.cells.dtype
                ).take(leaf_positions)
                leaf_positions += leaf_positions
                leaf_positions += goes_right
                if len(leaf_ids := children.T.ravel()) > _MAX_LEAF_POSITIONS:
                    leaf_ids, inverse = np.unique(leaf_ids, return_inverse=True)
                    leaf_positions = inverse.take(leaf_positions)
            yield RoutedRows(block, rows, weights, leaf_positions, leaf_ids)

    def _splits_of(
        self, node_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes' split features, the highest cells that go left, and a ``(2, n)`` array of left and right children."""
        is_internal = self.nodes.feature[node_ids] != LEAF
        left = self.nodes.left[node_ids]
        cell_thresholds = (2 * self.nodes.last_bin[node_ids] + 1) * is_internal
        return (
            self.nodes.feature[node_ids] * is_internal,
            cell_thresholds,
            np.array([left, left + is_internal]),
        )


class _SplitRequest(NamedTuple):
    """The ``nodes`` of one tree to split, in ascending order, each with a row of candidate features in ``candidates``."""

    nodes: np.ndarray
    candidates: np.ndarray

    def count(self, routed: RoutedRows, counts: np.ndarray) -> None:
        """Accumulate row weights into ``counts``, indexed by candidate position, node (or discard slot) and cell."""
        block, rows, weights, leaf_positions, leaf_ids = routed
        # Rows at other nodes go to the discard slot, unless there are so many that filtering them out first is cheaper.
        slots = np.searchsorted(self.nodes, leaf_ids)
        is_requested = self.nodes.take(slots, mode="clip") == leaf_ids
        slots[~is_requested] = len(self.nodes)
        if 2 * np.count_nonzero(
            sampled_mask := is_requested.take(leaf_positions[::_SAMPLE_STRIDE])
        ) < len(sampled_mask):
            requested_idx = np.flatnonzero(is_requested.take(leaf_positions))
            rows = rows.take(requested_idx)
            weights = weights.take(requested_idx)
            leaf_positions = leaf_positions.take(requested_idx)
        cell_offsets = (slots * counts.shape[2]).take(leaf_positions)
        weights = weights.astype(counts.dtype)
        for candidate_counts, features in zip(counts, self.candidates.T):
            flat_idx = (features.take(slots, mode="clip") * len(block.hashes)).take(
                leaf_positions
            )
            flat_idx += rows
            np.add.at(
                candidate_counts.ravel(),
                np.add(cell_offsets, block.cells.take(flat_idx), out=flat_idx),
                weights,
            )

    def answer(self, counts: np.ndarray, settings: ForestSettings) -> np.ndarray:
        """Return each node's best split as a row of ``_SPLIT_COLUMNS``, given the counts summed over all tasks."""
        counts = counts.reshape(*self.candidates.T.shape, -1, 2)
        totals = counts[0].sum(axis=1)
        n0, n1 = counts.transpose(3, 1, 0, 2).reshape(2, -1)
        nonempty_bins = np.flatnonzero(n0 + n1)
        histogram = Histogram(
            *np.divmod(nonempty_bins, counts.shape[2]),
            n0[nonempty_bins].cumsum(),
            n1[nonempty_bins].cumsum(),
        )
        return np.column_stack(
            [
                self.nodes,
                totals,
                find_best_splits(histogram, self.candidates, totals, settings),
            ]
        )


def split_nodes(
    df: DataFrame,
    tree_tops: TreeTops,
    node_candidates: list[tuple[np.ndarray, np.ndarray]],
    settings: ForestSettings,
) -> DataFrame:
    """Return the label counts and best split of each non-empty requested node; ``feature`` is ``LEAF`` if no split is valid.

    ``node_candidates`` pairs nodes with their candidate features. Histograms are packed many nodes per row for the shuffle.
    """
    requests = [
        request
        for node_ids, candidates in node_candidates
        for request in _build_split_requests(tree_tops, node_ids, candidates)
    ]
    roots = np.array([tree_tops.nodes.piece[request.nodes[0]] for request in requests])
    target_nodes = np.concatenate([node_ids for node_ids, _ in node_candidates])

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for root, blocks in tree_tops.route(batches, target_nodes):
            tree_requests = {
                request_id: requests[request_id]
                for request_id in np.flatnonzero(roots == root)
            }
            shapes = (request.candidates.shape for request in tree_requests.values())
            histograms = [
                np.zeros((n_candidates, n_nodes + 1, 2 * tree_tops.n_bins), np.int32)
                for n_nodes, n_candidates in shapes
            ]
            for routed in blocks:
                for request, histogram in zip(tree_requests.values(), histograms):
                    request.count(routed, histogram)
            for request_id, counts in zip(
                tree_requests, (histogram[:, :-1] for histogram in histograms)
            ):
                if max_count := int(counts.max()):
                    packed = counts.astype(np.min_scalar_type(max_count))
                    yield pa.record_batch(
                        {
                            "number": [request_id],
                            "type": [packed.dtype.str],
                            "cells": [packed.tobytes()],
                        }
                    )

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in zip(*batch.columns))
        for request_id, partials in itertools.groupby(
            records, key=lambda record: record[0].as_py()
        ):
            counts = sum(
                np.frombuffer(cells.as_buffer(), dtype.as_py()).astype(np.int64)
                for _, dtype, cells in partials
            )
            best_splits = requests[request_id].answer(counts, settings)
            yield pa.record_batch(
                list(best_splits.T.astype(np.int64, order="C")), _SPLIT_COLUMNS
            )

    histograms_df = df.mapInArrow(
        build_partial_histograms, "number bigint, type string, cells binary"
    )
    shuffled_df = histograms_df.repartition("number").sortWithinPartitions("number")
    schema = ", ".join(f"{name} bigint" for name in _SPLIT_COLUMNS)
    return shuffled_df.mapInArrow(
        lambda batches: rebatch(select_best_splits(batches)), schema
    )


def _build_split_requests(
    tree_tops: TreeTops, node_ids: np.ndarray, candidates: np.ndarray
) -> Iterator[_SplitRequest]:
    chunk_size = max(
        1, _CELLS_PER_REQUEST // (2 * tree_tops.n_bins * candidates.shape[1])
    )
    roots = tree_tops.nodes.piece[node_ids]
    for root in np.unique(roots):
        node_idx = np.flatnonzero(roots == root)
        node_idx = node_idx[node_ids[node_idx].argsort()]
        yield from (
            _SplitRequest(node_ids[chunk], candidates[chunk])
            for chunk in np.split(
                node_idx, range(chunk_size, len(node_idx), chunk_size)
            )
        )

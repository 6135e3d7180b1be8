"""Distributed forest training: aggregated histograms for the top levels, a shuffle for the small subtrees below."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from riskflow.limits import MAX_BRANCH_ROWS
from riskflow.models.forest.binning import find_bin_edges, to_bins
from riskflow.models.forest.compression import COMPRESSED_SCHEMA, compress_subtrees
from riskflow.models.forest.histograms import (
    MAX_BUFFERED_BLOCKS,
    RoutedRows,
    TreeTops,
    split_nodes,
)
from riskflow.models.forest.model import Forest
from riskflow.models.forest.splitting import (
    ForestSettings,
    Nodes,
    TrainingSample,
    sample_candidate_features,
    grow_subtrees,
    splitmix64,
)
from riskflow.models.forest.trees import LEAF, SUBTREES_FILE_OPTIONS, TOP_SUBTREE_ID
from riskflow.operators.blocks import BLOCK_ROWS, rebatch
from riskflow.operators.skew import get_shuffle_partitions
from riskflow.session import limit_arrow_batch_size, write_through

MAX_BINS = 64

# Forests up to this depth are grown from histograms alone, without shuffling training rows.
SHALLOW_DEPTH = 5

# Histogram-only training extends to this depth when a task has more rows than a tree's histograms have bins.
_MAX_HISTOGRAM_DEPTH = 12

# Other forests use histograms for this many levels, as long as a node's rows are larger than its histograms.
TRUNK_LEVELS = 3
_ROWS_PER_BIN = 4

# Trees are grown in batches whose tree tops have about this many leaves in total, which bounds the data that is
# collected and broadcast.
_TRUNK_LEAVES_PER_BATCH = 100_000

# Every task emits one histogram per node, so a task with fewer rows would write more data than it reads.
_MIN_ROWS_PER_TASK = 15_000
_MIN_TASKS = 2

# Approximate cap on the sampled rows that one task sorts, regardless of the number of trees.
_DRAWS_PER_TASK = 4_000_000


class ForestGrower:
    """Trains any number of forests on one numeric dataset with a 0/1 label and no missing values.

    The rows are binned once, into at most ``max_bins`` bins per feature, and materialized. Bootstrap weights are
    derived from ``id_col``, so the same rows and seed give the same forest regardless of row order, partitioning,
    session settings or task retries.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        id_col: str,
        max_bins: int = MAX_BINS,
    ) -> None:
        if not 2 <= max_bins <= 1 << 15:
            raise ValueError("max_bins must lie between 2 and 32,768")
        self.spark = df.sparkSession
        self.features = list(features)
        self.max_bins = max_bins
        self.cuts = find_bin_edges(df, features, max_bins)
        projected = df.select(
            xxhash64(id_col).alias("_hash"), col(label_col).cast("tinyint"), *features
        )
        binned = write_through(to_bins(projected, features, self.cuts))
        self.n_rows = binned.count()
        self.rows = binned.coalesce(max(_MIN_TASKS, self.n_rows // _MIN_ROWS_PER_TASK))

    def grow(self, settings: ForestSettings) -> Forest:
        """Train one forest and write it to the shared directory."""
        n_samples = min(self.n_rows, settings.max_samples or self.n_rows)
        n_leaves = (1 << SHALLOW_DEPTH) + 2 * n_samples // MAX_BRANCH_ROWS.of(
            self.spark
        )
        n_leaves = min(n_leaves, 1 << min(settings.max_depth, n_leaves.bit_length()))
        if histograms_only := self._histograms_suffice(n_samples, settings.max_depth):
            n_leaves = 1 << settings.max_depth
        subtree_dfs = []
        for batch in itertools.batched(
            range(settings.n_estimators), math.ceil(_TRUNK_LEAVES_PER_BATCH / n_leaves)
        ):
            tree_ids = np.array(batch)
            roots = np.arange(len(batch))
            path_hashes = splitmix64(np.array([settings.seed]), tree_ids)
            nodes = Nodes.leaves(
                roots,
                path_hashes,
                np.zeros_like(roots),
                np.zeros((len(roots), 2), np.int64),
            )
            tree_tops = TreeTops(
                tree_ids,
                nodes,
                max(1, *map(len, self.cuts)),
                n_samples / max(self.n_rows, 1),
            )
            subtree_roots = self._grow_trunks(tree_tops, settings, histograms_only)
            tops_df = self._trunk_pieces(tree_tops, subtree_roots)
            batch_df = (
                tops_df.union(self._branches(tree_tops, subtree_roots, settings))
                if len(subtree_roots)
                else tops_df
            )
            subtree_dfs.append(write_through(batch_df, options=SUBTREES_FILE_OPTIONS))
        return Forest(reduce(DataFrame.union, subtree_dfs), self.features)

    def _histograms_suffice(self, n_samples: int, max_depth: int) -> bool:
        """Return whether histograms for every level move less data than shuffling the sampled rows once per tree."""
        n_partial_histograms = max(
            self.spark.sparkContext.defaultParallelism,
            self.n_rows / (MAX_BUFFERED_BLOCKS * BLOCK_ROWS),
        )
        return max_depth <= SHALLOW_DEPTH or (
            max_depth <= _MAX_HISTOGRAM_DEPTH
            and n_samples / n_partial_histograms >= self.max_bins << max_depth
        )

    def _grow_trunks(
        self, tree_tops: TreeTops, settings: ForestSettings, histograms_only: bool
    ) -> np.ndarray:
        """Split one level of all trees per scan and return the subtree roots left to grow (none if ``histograms_only``).

        A node with no valid split on its initial candidate features is retried on the others in the next scan.
        """
        nodes = tree_tops.nodes
        n_features = len(self.features)
        frontier = np.arange(len(tree_tops.tree_ids))
        retry_nodes = np.empty(0, np.intp)
        subtree_roots = []
        while len(frontier) or len(retry_nodes):
            attempts = enumerate((frontier, retry_nodes)[:n_features])
            node_candidates = [
                (
                    group,
                    sample_candidate_features(nodes.path[group], n_features)[attempt],
                )
                for attempt, group in attempts
            ]
            best_splits = (
                split_nodes(self.rows, tree_tops, node_candidates, settings)
                .toArrow()
                .sort_by("node")
            )
            node_ids, n0, n1, *split_columns = (
                column.to_numpy() for column in best_splits.columns
            )
            can_split = split_columns[0] != LEAF
            nodes.counts[node_ids] = np.column_stack([n0, n1])
            children = nodes.split(
                node_ids[can_split], np.column_stack(split_columns)[can_split], settings
            )

            sizes = nodes.counts[children].sum(axis=1)
            is_deep_or_small = (nodes.depth[children] >= TRUNK_LEVELS) | (
                sizes <= _ROWS_PER_BIN * self.max_bins
            )
            is_subtree_root = (
                is_deep_or_small
                & (sizes <= MAX_BRANCH_ROWS.of(self.spark))
                & (not histograms_only)
            )
            frontier, retry_nodes = children[~is_subtree_root], np.intersect1d(
                node_ids[~can_split], frontier
            )
            subtree_roots.append(children[is_subtree_root])
        return np.concatenate(subtree_roots)

    def _trunk_pieces(
        self, tree_tops: TreeTops, subtree_roots: np.ndarray
    ) -> DataFrame:
        """Encode each complete tree as one subtree, and each incomplete tree as its top plus one subtree per final leaf."""
        nodes = tree_tops.nodes
        tree_ids = tree_tops.tree_ids
        top_nodes, positions = nodes.as_pieces(
            pa.array(self.features), self._bin_limits()
        )
        is_incomplete = np.isin(np.arange(len(tree_ids)), nodes.piece[subtree_roots])
        compressed_tops = compress_subtrees(
            tree_ids, np.where(is_incomplete, TOP_SUBTREE_ID, 0), top_nodes
        )

        final_leaf_ids = np.setdiff1d(
            np.flatnonzero((nodes.feature == LEAF) & is_incomplete[nodes.piece]),
            subtree_roots,
        )
        leaves = top_nodes.values.take(
            top_nodes.offsets.to_numpy()[nodes.piece[final_leaf_ids]]
            + positions[final_leaf_ids]
        )
        leaf_subtrees = pa.ListArray.from_arrays(
            np.arange(len(final_leaf_ids) + 1, dtype=np.int32), leaves
        )
        compressed_leaves = compress_subtrees(
            tree_ids[nodes.piece[final_leaf_ids]],
            positions[final_leaf_ids],
            leaf_subtrees,
        )
        has_samples = nodes.counts[: len(tree_ids)].any(axis=1)
        table = pa.Table.from_batches(
            [
                pa.concat_batches(
                    [compressed_tops.filter(has_samples), compressed_leaves]
                )
            ]
        )
        return self.spark.createDataFrame(table, COMPRESSED_SCHEMA).coalesce(1)

    def _branches(
        self, tree_tops: TreeTops, subtree_roots: np.ndarray, settings: ForestSettings
    ) -> DataFrame:
        """Partition the sampled rows by the subtree root they reach, and grow the subtrees in batches."""
        nodes = tree_tops.nodes
        features = pa.array(self.features)
        bin_edges = self._bin_limits()
        positions = nodes.as_pieces(features, bin_edges)[1]

        def route_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_subtree_root = nodes.slots_of(subtree_roots) >= 0
            return (
                _pack_rows_by_subtree(routed, is_subtree_root)
                for _, blocks in tree_tops.route(batches, subtree_roots)
                for routed in blocks
            )

        def grow_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            root_ids, root_idx = np.unique(batch["stem"], return_inverse=True)
            subtree_nodes = Nodes.leaves(
                np.arange(len(root_ids)),
                nodes.path[root_ids],
                nodes.depth[root_ids],
                nodes.counts[root_ids],
            )
            flat_arrays = (
                np.frombuffer(payload.as_buffer(), cell_dtype)
                for payload in batch["lines"]
            )
            matrix = np.hstack(
                [values.reshape(len(features) + 1, -1) for values in flat_arrays]
            )
            sample = TrainingSample(matrix[:-1], matrix[-1], tree_tops.n_bins)
            grow_subtrees(
                subtree_nodes, sample, root_idx.repeat(batch["n_rows"]), settings
            )
            subtrees, _ = subtree_nodes.as_pieces(features, bin_edges)
            return compress_subtrees(
                tree_tops.tree_ids[nodes.piece[root_ids]], positions[root_ids], subtrees
            )

        limit_arrow_batch_size(self.spark)
        cell_dtype = np.uint8 if self.rows.dtypes[-1][1] == "tinyint" else np.uint16
        packed_df = self.rows.mapInArrow(
            route_and_pack, "stem bigint, n_rows bigint, lines binary"
        )
        n_tasks = math.ceil(nodes.counts[subtree_roots].sum() / _DRAWS_PER_TASK)
        repartition_args = (
            (n_tasks, "stem")
            if n_tasks > get_shuffle_partitions(self.spark)
            else ("stem",)
        )
        shuffled_df = packed_df.repartition(*repartition_args).sortWithinPartitions(
            "stem"
        )
        return shuffled_df.mapInArrow(
            lambda batches: map(grow_batch, _whole_stems(batches)), COMPRESSED_SCHEMA
        )

    def _bin_limits(self) -> np.ndarray:
        """Return each feature's upper bin edges, padded to ``max_bins`` with infinity."""
        return np.array(
            [[*edges, *[np.inf] * (self.max_bins - len(edges))] for edges in self.cuts]
        )


def _pack_rows_by_subtree(
    routed: RoutedRows, is_subtree_root: np.ndarray
) -> pa.RecordBatch:
    """Return one record per non-empty subtree with its row count and packed ``lines``: cells per feature, then weights."""
    block, rows, weights, leaf_positions, leaf_ids = routed
    subtree_roots = np.unique(leaf_ids[is_subtree_root[leaf_ids]])
    slots = np.where(
        is_subtree_root[leaf_ids],
        subtree_roots.searchsorted(leaf_ids),
        len(subtree_roots),
    ).astype(np.min_scalar_type(len(subtree_roots)))
    sizes = np.bincount(
        slots := slots.take(leaf_positions), minlength=len(subtree_roots)
    )[: len(subtree_roots)]
    order = slots.argsort(kind="stable")[: sizes.sum()]
    matrix = np.vstack(
        [
            block.cells.take(rows.take(order), axis=1),
            weights.take(order).astype(block.cells.dtype),
        ]
    )
    packed = pa.array(
        [chunk.tobytes() for chunk in np.hsplit(matrix, sizes.cumsum())[:-1]],
        pa.binary(),
    )
    return pa.record_batch(
        {"stem": subtree_roots, "n_rows": sizes, "lines": packed}
    ).filter(sizes > 0)


def _whole_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch packed records sorted by ``stem`` to about ``BLOCK_ROWS`` training rows, never splitting a subtree."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        _, subtree_starts = np.unique(combined["stem"], return_index=True)
        row_offsets = np.cumulative_sum(combined["n_rows"], include_initial=True)
        _, first_in_block = np.unique(
            row_offsets[subtree_starts] // BLOCK_ROWS, return_index=True
        )
        yield from (
            combined[start:end]
            for start, end in itertools.pairwise(subtree_starts[first_in_block])
        )
        pending = [combined[subtree_starts[first_in_block[-1]] :]]
    yield from pending

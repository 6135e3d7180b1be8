"""Forest table schema and in-memory tree traversal.

Each table row is a subtree: ``tree_id, stem, nodes``. A deep tree has a top subtree (``stem`` is
``TOP_SUBTREE_ID``) and one lower subtree per leaf of it (``stem`` is that leaf's index). A tree without a top
subtree is stored as a single subtree with ``stem`` 0. Trained forests store their ``nodes`` compressed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskflow.models.forest.compression import decompress_nodes
from riskflow.models.forest.tops import (
    TOP_LEVELS,
    SplitEvaluator,
    pack_bits,
    route_through_levels,
)
from riskflow.schemas import TREE_NODES_TYPE

TOP_SUBTREE_ID = -1
LEAF = -1
NODE_BYTES = 26

SUBTREES_SCHEMA = f"tree_id bigint, stem int, nodes {TREE_NODES_TYPE}"
# Keep row groups small: Spark decodes thousands of rows at once, and one subtree may hold 100,000 nodes.
SUBTREES_FILE_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}
NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "categories": pa.list_(pa.string()),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "n0": pa.int64(),
        "n1": pa.int64(),
    }
)


class Tree(NamedTuple):
    """A tree as parallel node arrays, root first. A leaf is its own child; categorical splits have threshold -inf."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    share_of_ones: np.ndarray
    left_words: np.ndarray

    @classmethod
    def from_nodes(
        cls,
        nodes: pa.StructArray,
        features: Sequence[str],
        vocabulary: Sequence[str] = (),
    ) -> Tree:
        """Build a tree from a ``nodes`` array. ``vocabulary`` lists every category used by the forest's splits."""
        node_ids = np.arange(len(nodes), dtype=np.int32)
        feature = (
            pc.index_in(nodes.field("feature"), pa.array(features))
            .fill_null(LEAF)
            .to_numpy()
        )
        children = [
            nodes.field(side).fill_null(0).to_numpy()
            for side in ("left_node", "right_node")
        ]
        n0, n1 = (
            nodes.field(name).to_numpy(zero_copy_only=False) for name in ("n0", "n1")
        )

        left_categories = np.zeros(
            (len(nodes), len(vocabulary) + 1 if vocabulary else 0), dtype=bool
        )
        if vocabulary:
            categories = nodes.field("categories")
            category_codes = _encode_categories(categories.flatten(), vocabulary)
            left_categories[
                np.repeat(node_ids, categories.value_lengths().fill_null(0)),
                category_codes,
            ] = True
            left_categories[:, -1] = False
        return cls(
            feature.astype(np.int16),
            np.where(
                feature == LEAF,
                np.inf,
                nodes.field("threshold").fill_null(-np.inf).to_numpy(),
            ),
            np.stack(
                [
                    np.where(feature == LEAF, node_ids, child_ids)
                    for child_ids in children
                ],
                axis=1,
            ),
            n1 / (n0 + n1),
            left_categories,
        )

    @classmethod
    def from_pieces(
        cls,
        subtree_ids: np.ndarray,
        subtrees: pa.ListArray,
        features: Sequence[str],
        vocabulary: Sequence[str],
    ) -> Tree:
        """Attach lower subtrees to the top subtree, which must come first. A leaf whose subtree is missing scores 0.

        Scores from trees built on disjoint sets of lower subtrees therefore sum to the full tree's score.
        """
        tree = cls.from_nodes(subtrees.flatten(), features, vocabulary)
        sizes = subtrees.value_lengths().to_numpy()
        if subtree_ids[0] == TOP_SUBTREE_ID:
            offsets = sizes.cumsum() - sizes
            tree.children[:] += (offsets.repeat(sizes) * (tree.feature != LEAF))[
                :, None
            ]
            tree.share_of_ones[: sizes[0]] = 0
            for array in tree:
                array[subtree_ids[1:]] = array[offsets[1:]]
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        """Deserialize a tree produced by ``to_bytes``."""
        encoded, left_categories = pickle.loads(data)
        feature, threshold, left_delta, right_delta, probabilities = (
            values.take(codes) for values, codes in encoded
        )
        left = left_delta + np.arange(len(feature), dtype=np.int32)
        return cls(
            feature,
            threshold,
            np.stack([left, left + right_delta], axis=1),
            probabilities,
            left_categories,
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for transfer between tasks, dictionary-encoded to about eight bytes per node."""
        left, right = self.children.T
        deltas = (left - np.arange(len(left), dtype=np.int32), right - left)
        encoded = []
        for values in (self.feature, self.threshold, *deltas, self.share_of_ones):
            codes = pc.dictionary_encode(values)
            code_type = np.min_scalar_type(len(codes.dictionary))
            encoded.append(
                (
                    codes.dictionary.to_numpy(),
                    codes.indices.to_numpy().astype(code_type),
                )
            )
        return pickle.dumps((encoded, self.left_words))

    def goes_right(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each value exceeds its node's threshold or, if categorical, is not among its categories."""
        thresholds = self.threshold.take(nodes)
        right_mask = values > thresholds
        if self.left_words.size:
            categorical = np.flatnonzero(thresholds == -np.inf)
            codes = (
                values[categorical]
                .astype(np.intp)
                .clip(0, self.left_words.shape[1] - 1)
            )
            right_mask[categorical] = ~self.left_words.take(
                nodes[categorical] * self.left_words.shape[1] + codes
            )
        return right_mask

    def would_go_right(self, node: int, columns: np.ndarray) -> np.ndarray:
        """Like ``goes_right``, but evaluate one node on all rows, whether or not they reach it."""
        values = columns[self.feature[node]]
        if self.left_words.size and self.threshold[node] == -np.inf:
            return ~self.left_words[node].take(values.astype(np.intp), mode="clip")
        return values > self.threshold[node]

    def leaves(self, columns: np.ndarray | SplitEvaluator) -> np.ndarray:
        """Return each row's leaf index. ``columns`` is a feature-major matrix or an evaluator shared across trees."""
        evaluator = (
            columns if isinstance(columns, SplitEvaluator) else SplitEvaluator(columns)
        )
        n_rows = evaluator.columns.shape[1]
        is_internal = self.feature != LEAF
        row_nodes = self._through_top(evaluator)
        rows = np.flatnonzero(is_internal.take(row_nodes))
        nodes = row_nodes.take(rows)
        children = self.children.astype(np.intp).ravel()
        flat_values = evaluator.columns.ravel()
        column_offsets = np.maximum(self.feature, 0).astype(np.intp) * n_rows
        while rows.size:
            flat_indices = column_offsets.take(nodes)
            flat_indices += rows
            goes_right = self.goes_right(nodes, flat_values.take(flat_indices))
            nodes += nodes
            nodes += goes_right
            nodes = children.take(nodes)
            is_active = is_internal.take(nodes)
            if 3 * np.count_nonzero(is_active) < 2 * rows.size:
                row_nodes[rows], active = nodes, np.flatnonzero(is_active)
                rows = rows.take(active)
                nodes = nodes.take(active)
        return row_nodes

    def _through_top(self, evaluator: SplitEvaluator) -> np.ndarray:
        """Return the node that each row reaches after ``TOP_LEVELS`` steps from the root."""

        def evaluate_split(node: int, feature: int, threshold: float) -> np.ndarray:
            if threshold == -np.inf:
                return pack_bits(self.would_go_right(node, evaluator.columns))
            return evaluator.above(feature, threshold)

        nodes, levels = np.zeros(1, np.intp), []
        while len(levels) < TOP_LEVELS and (self.feature[nodes] != LEAF).any():
            levels.append(
                list(
                    map(
                        evaluate_split,
                        nodes.tolist(),
                        self.feature[nodes].tolist(),
                        self.threshold[nodes].tolist(),
                    )
                )
            )
            nodes = self.children[nodes].T.ravel()
        return nodes.astype(np.intp).take(
            route_through_levels(levels, evaluator.columns.shape[1])
        )


def assemble_trees(
    subtrees: pa.Table, features: Sequence[str], vocabulary: Sequence[str]
) -> Iterator[tuple[int, Tree]]:
    """Yield ``(tree_id, tree)`` pairs assembled from a table of optionally compressed subtrees."""
    subtrees = subtrees.sort_by([("tree_id", "ascending"), ("stem", "ascending")])
    subtree_ids = subtrees["stem"].to_numpy()
    nodes = subtrees["nodes"]
    for tree_id, start, count in zip(
        *np.unique(subtrees["tree_id"], return_index=True, return_counts=True)
    ):
        tree_nodes = decompress_nodes(nodes[start : start + count].combine_chunks())
        yield tree_id, Tree.from_pieces(
            subtree_ids[start : start + count], tree_nodes, features, vocabulary
        )


def to_feature_matrix(
    arrays: Sequence[pa.Array], vocabulary: Sequence[str] = ()
) -> np.ndarray:
    """Convert Arrow columns to an ``(n_features, n_rows)`` matrix, encoding strings as ``vocabulary`` indices."""
    columns = [
        (
            array.to_numpy(zero_copy_only=False)
            if pa.types.is_primitive(array.type)
            else _encode_categories(array, vocabulary)
        )
        for array in arrays
    ]
    return np.array(columns, dtype=np.float64)


def _encode_categories(values: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(vocabulary, values.type))
        .fill_null(len(vocabulary))
        .to_numpy()
    )

"""Exact Shapley values against a small background dataset.

The value of a feature subset is the model's mean output over the background rows, with those features
replaced by the explained row's. A row's attributions sum to its output minus ``base_value``, the
background's mean output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bit_count,
    col,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from riskflow.functions.literals import constant_array
from riskflow.models.forest import Forest
from riskflow.models.forest.trees import LEAF, Tree, to_feature_matrix
from riskflow.operators.skew import get_shuffle_partitions
from riskflow.session import materialize

MAX_BACKGROUND_ROWS = 1_000
MAX_ENUMERATED_FEATURES = 16

# Limits for the per-task cache of contribution tables: number of entries, and features per cached path.
_TABLE_CACHE_SIZE = 8_192
_MAX_TABULATED_PATH = 7


def explain_any_model(
    df: DataFrame,
    background: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_column: str,
    max_background_rows: int = MAX_BACKGROUND_ROWS,
) -> DataFrame:
    """Explain the ``output_column`` added by ``score_fn``, scoring every feature subset against each background row.

    The features are the columns of ``background``. Returns the other columns of ``df`` with ``feature``,
    ``attribution``, ``output_column`` and ``base_value``. The cost doubles with each feature. The background
    is sent to every task, so exceeding ``max_background_rows`` raises ``ValueError``.
    """
    features = background.columns
    passthrough_columns = [
        name for name in df.columns if name not in background.columns
    ]
    n_features = len(features)
    if n_features > MAX_ENUMERATED_FEATURES:
        raise ValueError(
            f"cannot enumerate the subsets of more than {MAX_ENUMERATED_FEATURES} features"
        )
    background_rows = _collect_background(background, max_background_rows)
    full_mask = (1 << n_features) - 1

    def is_in_subset(position: int) -> Column:
        return expr(f"bit_get(_subset, {position}) = 1")

    indexed_df = materialize(df.withColumn("_explained", monotonically_increasing_id()))
    masked_df = (
        indexed_df.select("_explained", *features)
        .withColumn(
            "_other",
            explode(
                constant_array(
                    background_rows.to_pylist(), background.schema.simpleString()
                )
            ),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_explained", "_other")
        .withColumn("_subset", explode(sequence(lit(0), lit(full_mask))))
        .withColumns(
            {
                n: when(is_in_subset(i), col(n)).otherwise(col("_other")[n])
                for i, n in enumerate(features)
            }
        )
        .drop("_other")
    )

    # A subset's weighted value is added for each feature in it and subtracted for each feature outside it.
    weights = constant_array(
        [_shapley_weight(size, n_features - 1 - size) for size in range(n_features)],
        "double",
    )
    size = bit_count("_subset")
    subset_value = col(output_column) / max(len(background_rows), 1)
    attributions = [
        F.sum(
            subset_value
            * when(is_in_subset(position), get(weights, size - 1)).otherwise(
                -get(weights, size)
            )
        )
        for position in range(n_features)
    ]
    summary_df = (
        score_fn(masked_df)
        .groupBy("_explained")
        .agg(
            array(*attributions).alias("_attributions"),
            F.max(when(col("_subset") == full_mask, col(output_column))).alias(
                output_column
            ),
            avg(when(col("_subset") == 0, col(output_column))).alias("base_value"),
        )
    )
    return indexed_df.join(summary_df, "_explained").select(
        *passthrough_columns,
        _explode_attributions(features),
        output_column,
        "base_value",
    )


def explain_forest(
    df: DataFrame,
    background: DataFrame,
    forest: Forest,
    max_background_rows: int = MAX_BACKGROUND_ROWS,
) -> DataFrame:
    """Explain a forest's ``probability`` on complete rows; equivalent to ``explain_any_model`` but much cheaper.

    The probability is a sum over leaves, and each leaf's Shapley values have a closed form (Lundberg
    et al., 2020). They are additive, so a forest of any size is explained one broadcast chunk at a time.
    """
    background_rows = _collect_background(
        background.select(*forest.features), max_background_rows
    )
    broadcast_trees = forest.shared_trees
    vocabularies = forest.words
    n_trees = len(forest.outline)
    background_matrix = to_feature_matrix(
        [column.combine_chunks() for column in background_rows.columns], vocabularies
    )

    def iter_trees() -> Iterator[Tree]:
        return (Tree.from_bytes(tree) for chunk in broadcast_trees for _, tree in chunk)

    leaf_values = (
        tree.share_of_ones[tree.leaves(background_matrix)].mean()
        for tree in iter_trees()
    )
    base_value = lit(
        math.fsum(leaf_values) / n_trees if n_trees and len(background_rows) else None
    ).cast("double")

    @arrow_udf("array<double>")
    def compute_attributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = _LeafExplainer(background_matrix)
        for batch in batches:
            means = (
                explainer.attribute(
                    iter_trees(), to_feature_matrix(batch.flatten(), vocabularies)
                )
                / n_trees
            )
            offsets = np.arange(0, means.size + 1, len(means), dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, means.T.ravel())

    passthrough_columns = [name for name in df.columns if name not in forest.features]
    return (
        forest.score(df.filter(base_value.isNotNull()))
        .withColumn("_attributions", compute_attributions(struct(*forest.features)))
        .select(
            *passthrough_columns,
            _explode_attributions(forest.features),
            "probability",
            base_value.alias("base_value"),
        )
    )


def _collect_background(background: DataFrame, max_rows: int) -> pa.Table:
    background_rows = background.limit(max_rows + 1).toArrow()
    if len(background_rows) > max_rows:
        raise ValueError(
            f"the background has more than max_background_rows ({max_rows}) rows"
        )
    return background_rows


def _explode_attributions(features: Sequence[str]) -> Column:
    attributions_by_feature = map_from_arrays(
        constant_array(features, "string"), "_attributions"
    )
    return explode(attributions_by_feature).alias("feature", "attribution")


def _shapley_weight(n_before: int, n_after: int) -> float:
    """Return the fraction of permutations in which a feature follows one given set and precedes another."""
    return 1 / ((n_before + n_after + 1) * math.comb(n_before + n_after, n_before))


class _LeafExplainer:
    """Sums the closed-form Shapley values of all leaves, for one batch of a task's rows at a time.

    During traversal, each row accumulates a mismatch bitmask: one bit per feature on the path to the leaf,
    set if the row would take the other branch at a split on that feature.
    """

    def __init__(self, background: np.ndarray) -> None:
        self.background = background
        sizes = range(len(background) + 1)
        self.shares = np.array(
            [
                [_shapley_weight(n_before, n_after) for n_after in sizes]
                for n_before in sizes
            ]
        )
        self.tabulated = lru_cache(_TABLE_CACHE_SIZE)(self._tabulate)

    def attribute(self, trees: Iterator[Tree], features: np.ndarray) -> np.ndarray:
        """Return the attributions summed over ``trees``, shaped ``(n_features, n_rows)`` like ``features``."""
        totals = np.zeros(features.shape)
        with_background = np.hstack([features, self.background])
        for tree in trees:
            stack = [
                (
                    0,
                    [],
                    np.zeros(
                        with_background.shape[1],
                        dtype=np.min_scalar_type(1 << len(features)),
                    ),
                )
            ]
            while stack:
                node, path, mismatches = stack.pop()
                if (feature := int(tree.feature[node])) != LEAF:
                    path = path if feature in path else [*path, feature]
                    bit = mismatches.dtype.type(1 << path.index(feature))
                    right = tree.would_go_right(node, with_background) * bit
                    left_child, right_child = tree.children[node]
                    stack += [
                        (left_child, path, mismatches | right),
                        (right_child, path, mismatches | right ^ bit),
                    ]
                elif path and tree.share_of_ones[node]:
                    self._credit_leaf(
                        totals, tree.share_of_ones[node], path, mismatches
                    )
        return totals

    def _credit_leaf(
        self,
        totals: np.ndarray,
        leaf_value: float,
        path: list[int],
        mismatches: np.ndarray,
    ) -> None:
        row_masks = mismatches[: totals.shape[1]]
        background_masks = tuple(sorted(mismatches[totals.shape[1] :].tolist()))
        if len(path) <= _MAX_TABULATED_PATH:
            contributions = self.tabulated(background_masks, len(path))
            mask_indices = row_masks.astype(np.intp)
        else:
            unique_masks, mask_indices = np.unique(row_masks, return_inverse=True)
            contributions = self._credits(
                unique_masks.astype(np.int64), background_masks, len(path)
            )
        for feature, contribution in zip(path, leaf_value * contributions):
            totals[feature] += contribution.take(mask_indices, mode="wrap")

    def _tabulate(
        self, background_masks: tuple[int, ...], n_path_features: int
    ) -> np.ndarray:
        return self._credits(
            np.arange(1 << n_path_features), background_masks, n_path_features
        )

    def _credits(
        self,
        row_masks: np.ndarray,
        background_masks: tuple[int, ...],
        n_path_features: int,
    ) -> np.ndarray:
        """Return the Shapley value of reaching the leaf, per path feature and row mismatch mask.

        A masked sample reaches the leaf if it uses the explained row's value for each feature where the
        background row mismatches, and the background row's value wherever the explained row mismatches.
        """
        background = np.array(background_masks)[:, None]
        reachable = (row_masks & background == 0) / len(background)
        n_required, n_excluded = (
            np.bitwise_count(masks).astype(np.intp) for masks in (background, row_masks)
        )
        bits = np.arange(n_path_features)[:, None]
        positive = (background.T >> bits & 1) @ (
            reachable * self.shares[n_required - 1, n_excluded]
        )
        negative = (row_masks >> bits & 1) * (
            reachable * self.shares[n_required, n_excluded - 1]
        ).sum(axis=0)
        return positive - negative

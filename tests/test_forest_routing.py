"""Tests that sharing top-level split evaluations across trees routes rows to the same leaves as a naive traversal."""

import numpy as np
import pytest

from riskflow.models.forest import ForestGrower, ForestSettings, growth, histograms
from riskflow.models.forest.tops import SplitEvaluator
from riskflow.models.forest.trees import assemble_trees
from riskflow.sources.tables import create_local_df
from tests.test_forests import (
    FEATURES,
    SCHEMA,
    grow,
    make_synthetic_rows,
    collect_subtrees,
    probability,
    traverse_tree,
)


def test_split_evaluations_are_cached_across_trees(spark):
    forest = grow(
        create_local_df(spark, make_synthetic_rows(900, seed=1), SCHEMA),
        n_estimators=30,
        max_depth=9,
    )
    rows = [row[1:5] for row in make_synthetic_rows(67, seed=2)]
    subtrees = collect_subtrees(forest)
    evaluator = SplitEvaluator(np.array(rows).T.copy())
    trees = [tree for _, tree in assemble_trees(forest.pieces.toArrow(), FEATURES, [])]
    probs = np.mean(
        [tree.share_of_ones[tree.leaves(evaluator)] for tree in trees], axis=0
    )
    assert probs.tolist() == pytest.approx(
        [probability(subtrees, dict(zip(FEATURES, row))) for row in rows], abs=1e-12
    )
    distinct_splits = {
        split for tree in trees for split in zip(tree.feature, tree.threshold)
    }
    assert (
        evaluator.above.cache_info().misses
        <= len(distinct_splits)
        < evaluator.above.cache_info().hits
    )


@pytest.mark.parametrize("max_bins", [128, 300])
def test_histogram_training_below_top_levels_matches_task_local_training(
    spark, monkeypatch, max_bins
):
    def train_and_collect_nodes():
        trees = collect_subtrees(
            grower.grow(ForestSettings(n_estimators=2, max_depth=10))
        )
        keys = ("feature", "threshold", "n0", "n1")
        return {
            n: [(depth, *map(node.get, keys)) for node, depth, _ in traverse_tree(tree)]
            for n, tree in trees.items()
        }

    grower = ForestGrower(
        create_local_df(spark, make_synthetic_rows(3_001, seed=5), SCHEMA),
        FEATURES,
        "label",
        "id",
        max_bins,
    )
    task_local_trees = train_and_collect_nodes()
    monkeypatch.setattr(growth, "SHALLOW_DEPTH", 10)
    assert train_and_collect_nodes() == task_local_trees
    assert (
        max(depth for nodes in task_local_trees.values() for depth, *_ in nodes)
        > histograms.TOP_LEVELS + 1
    )

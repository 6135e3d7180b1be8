"""Tests for random forest training, scoring and explanation on the small- and large-input code paths."""

import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from riskflow.limits import MAX_BRANCH_ROWS, MAX_BROADCAST_NODES
from riskflow.models.forest import Forest, ForestGrower, ForestSettings, growth
from riskflow.models.forest.binning import find_bin_edges
from riskflow.models.forest.trees import TOP_SUBTREE_ID
from riskflow.models.shapley import explain_any_model, explain_forest
from riskflow.plans.loans import read_cleaned_loans, build_loan_trainer
from riskflow.sources.tables import create_local_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

FEATURES = ["rate", "debt", "noise", "constant"]
SCHEMA = "id bigint, rate double, debt double, noise double, constant double, label int"


def make_synthetic_rows(n_rows, seed):
    """Generate rows labeled 1 when rate and debt are both high, with 5% label noise."""
    rng = random.Random(seed)
    points = [
        (rng.randrange(100) / 4, float(rng.randrange(40)), rng.random(), 1.0)
        for _ in range(n_rows)
    ]
    return [
        (n, *p, int((p[0] > 10 and p[1] > 15) != (rng.random() < 0.05)))
        for n, p in enumerate(points)
    ]


def grow(df, **params):
    return ForestGrower(df, FEATURES, "label", "id").grow(ForestSettings(**params))


def collect_subtrees(forest):
    trees = defaultdict(dict)
    for subtree in forest.pieces.collect():
        trees[subtree.tree_id][subtree.stem] = [node.asDict() for node in subtree.nodes]
    return dict(trees)


def traverse_tree(tree, subtree_id=None, node_index=0, depth=0):
    """Yield (node, depth, children) for every node, following links from the top subtree to the lower ones."""
    subtree_id = (
        (TOP_SUBTREE_ID if TOP_SUBTREE_ID in tree else 0)
        if subtree_id is None
        else subtree_id
    )
    node = tree[subtree_id][node_index]
    if subtree_id == TOP_SUBTREE_ID and not node["feature"]:
        assert (node["n0"], node["n1"]) == (
            tree[node_index][0]["n0"],
            tree[node_index][0]["n1"],
        )
        yield from traverse_tree(tree, node_index, 0, depth)
        return
    child_indices = [node["left_node"], node["right_node"]] if node["feature"] else []
    yield node, depth, [tree[subtree_id][child] for child in child_indices]
    for child in child_indices:
        yield from traverse_tree(tree, subtree_id, child, depth + 1)


def probability(trees, row):
    subtrees = [
        tree[
            (
                brute_force.find_leaf_index(tree[TOP_SUBTREE_ID], row)
                if TOP_SUBTREE_ID in tree
                else 0
            )
        ]
        for tree in trees.values()
    ]
    return brute_force.forest_probability(subtrees, row)


@pytest.fixture(scope="module")
def train(spark):
    return create_local_df(spark, make_synthetic_rows(900, seed=1), SCHEMA)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_local_df(spark, make_synthetic_rows(400, seed=2), SCHEMA)


@pytest.fixture(scope="module")
def jointed(train):
    """A forest whose trees are each split into a top subtree and lower subtrees."""
    return grow(train, n_estimators=12, max_depth=7)


def test_trees_respect_hyperparameters_and_preserve_row_counts(train, any_size):
    trees = collect_subtrees(
        grow(
            train, n_estimators=6, max_depth=6, min_samples_leaf=4, min_samples_split=20
        )
    )
    assert len(trees) == 6
    for tree in trees.values():
        for node, depth, children in traverse_tree(tree):
            assert depth <= 6 and node["n0"] + node["n1"] >= (20 if children else 4)
            assert depth or abs(node["n0"] + node["n1"] - 900) < 5 * math.sqrt(900)
            if children:
                assert all(
                    node[count_key] == sum(child[count_key] for child in children)
                    for count_key in ("n0", "n1")
                )


def test_held_out_accuracy_matches_mllib(train, held_out, any_size):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    mllib_model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(
        assembler.transform(train)
    )
    scored_dfs = grow(train, n_estimators=20, max_depth=6).score(
        held_out
    ), mllib_model.transform(assembler.transform(held_out))
    accuracy, mllib_accuracy = (
        fmean(row.prediction == row.label for row in df.collect()) for df in scored_dfs
    )
    assert accuracy > max(0.9, mllib_accuracy - 0.02)


def test_trees_are_independent_of_partitioning_and_subtree_boundaries(
    spark, train, monkeypatch
):
    def fit_tree_structures(df):
        trees = collect_subtrees(grow(df, n_estimators=5, max_depth=9))
        keys = ("feature", "threshold", "n0", "n1")
        return {
            n: [(depth, *map(node.get, keys)) for node, depth, _ in traverse_tree(tree)]
            for n, tree in trees.items()
        }

    expected = fit_tree_structures(train.coalesce(1))
    for max_subtree_rows in (200, 1):
        with settings(spark, {MAX_BRANCH_ROWS.setting: max_subtree_rows}):
            assert fit_tree_structures(train.repartition(5)) == expected
    monkeypatch.setattr(growth, "TRUNK_LEVELS", 1)
    assert fit_tree_structures(train) == expected


def test_seeded_fit_on_large_input_is_reproducible_after_repartitioning(
    spark, data_root
):
    def compute_score_checksum(loans):
        trainer = build_loan_trainer(loans)
        scored = trainer.fit(ForestSettings(n_estimators=4, max_depth=12)).score(
            trainer.rows
        )
        return scored.agg(
            count_distinct("probability"), F.sum(F.hash(*scored.columns))
        ).first()

    loans = read_cleaned_loans(spark, str(data_root / "sf0.1"))
    baseline = compute_score_checksum(loans)
    assert (
        baseline == compute_score_checksum(loans.repartition(7, "dti"))
        and baseline[0] > 1_000
    )


def test_samples_are_split_across_tasks_and_shallow_forest_avoids_row_shuffle(
    train, jointed, monkeypatch
):
    for tree in collect_subtrees(jointed).values():
        sizes = {
            subtree_id: nodes[0]["n0"] + nodes[0]["n1"]
            for subtree_id, nodes in tree.items()
        }
        assert sizes.pop(TOP_SUBTREE_ID) == sum(sizes.values()) > max(sizes.values())
    monkeypatch.delattr(ForestGrower, "_branches")
    assert len(collect_subtrees(grow(train, n_estimators=3, max_depth=5))) == 3


def test_max_samples_controls_bootstrap_sample_size(train):
    trees = collect_subtrees(grow(train, n_estimators=4, max_depth=1, max_samples=100))
    assert all(
        60 < tree[0][0]["n0"] + tree[0][0]["n1"] < 140 for tree in trees.values()
    )


def test_binning_uses_distinct_values_or_quantiles_depending_on_cardinality(spark):
    rows = [(float(n < 2) - float(n == 2), float(n - 200)) for n in range(400)]
    bin_edges = find_bin_edges(
        create_local_df(spark, rows, "rare double, even double"), ["rare", "even"], 4
    )
    assert bin_edges == [[-1.0, 0.0, 1.0], [-101.0, -1.0, 99.0, 199.0]]


def test_informative_features_have_highest_importance(jointed):
    importances = {
        row.feature: row.importance for row in jointed.importances().collect()
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        min(importances["rate"], importances["debt"])
        > importances["noise"]
        > importances["constant"]
        == 0
    )


@pytest.mark.parametrize(
    "trees_per_broadcast", [12, 4, 0], ids=["at_once", "in_parts", "by_shuffle"]
)
def test_scoring_strategies_match_brute_force_traversal(
    spark, jointed, held_out, trees_per_broadcast
):
    invalid_rows = [
        (-1, None, 1.0, 1.0, 1.0, 0),
        (-2, math.nan, 1.0, 1.0, 1.0, 0),
        (None, 1.0, math.inf, 1.0, 1.0, 0),
    ]
    df = held_out.union(held_out.limit(3)).union(
        create_local_df(spark, invalid_rows, SCHEMA)
    )
    trees = collect_subtrees(jointed)
    max_tree_nodes = max(sum(map(len, tree.values())) for tree in trees.values())
    with settings(
        spark,
        {
            MAX_BROADCAST_NODES.setting: trees_per_broadcast * max_tree_nodes + 20,
            MAX_BRANCH_ROWS.setting: 50,
        },
    ):
        forest = Forest(jointed.pieces, jointed.features)
        scored = (
            forest.score(df)
            .withColumn("as_column", forest.predict({n: col(n) for n in FEATURES}))
            .collect()
        )

    assert len(scored) == 406
    for row in scored:
        assert row.as_column == row.prediction
        if row.id is None or row.id < 0:
            assert (row.probability, row.prediction) == (None, None)
        else:
            assert row.probability == pytest.approx(probability(trees, row), abs=1e-12)
            assert row.prediction == (row.probability > 0.5)


def test_forest_over_broadcast_limit_broadcasts_only_top_subtrees(
    spark, jointed, held_out, monkeypatch
):
    expected = collect_sorted_rows(jointed.score(held_out))
    original_share = Forest._share
    subtree_ids = set()

    def spy_on_share(forest, pieces, parts):
        subtree_ids.update(row.stem for row in pieces.select("stem").collect())
        return original_share(forest, pieces, parts)

    monkeypatch.setattr(Forest, "_share", spy_on_share)
    with settings(
        spark,
        {
            MAX_BROADCAST_NODES.setting: sum(tree.n_nodes for tree in jointed.outline)
            - 1
        },
    ):
        assert (
            collect_sorted_rows(
                Forest(jointed.pieces, jointed.features).score(held_out)
            )
            == expected
        )
    assert subtree_ids == {TOP_SUBTREE_ID}


def test_single_class_forest_always_predicts_that_class(train, held_out, any_size):
    scored = grow(train.filter("label = 1"), n_estimators=2).score(held_out)
    assert collect_sorted_rows(
        scored.select("probability", "prediction").distinct()
    ) == [(1.0, 1)]


def test_settings_below_one_are_rejected():
    with pytest.raises(ValueError, match="at least 1"):
        ForestSettings(max_depth=0)


def test_explainers_match_brute_force_shapley_values(spark, jointed, held_out):
    df = held_out.filter("id < 4").drop("label")
    background_df = held_out.filter("id BETWEEN 3 AND 5").select(FEATURES)
    trees = collect_subtrees(jointed)
    background_rows = [row.asDict() for row in background_df.collect()]
    base_value = fmean(
        probability(trees, background_row) for background_row in background_rows
    )
    expected = [
        (row.id, name, value, probability(trees, row), base_value)
        for row in df.collect()
        for name, value in brute_force.shapley_values(
            lambda r: probability(trees, r), row, background_rows, FEATURES
        ).items()
    ]
    assert_same_rows(explain_forest(df, background_df, jointed).collect(), expected)
    assert_same_rows(
        explain_any_model(df, background_df, jointed.score, "probability").collect(),
        expected,
    )
    with settings(spark, {MAX_BROADCAST_NODES.setting: 50}):
        batched_df = explain_forest(
            df, background_df, Forest(jointed.pieces, jointed.features)
        )
    assert_same_rows(batched_df.collect(), expected)
    assert "_subset" not in get_physical_plan(batched_df)


def test_closed_form_shapley_holds_for_paths_with_many_features(trainer):
    forest = trainer.grower.grow(ForestSettings(n_estimators=2))
    df = trainer.codebook.encode(trainer.first_rows(3)).select(
        "row_id", *trainer.features
    )
    model_agnostic_df = explain_any_model(
        df, df.drop("row_id"), forest.score, "probability"
    )
    assert_same_rows(
        explain_forest(df, df, forest).collect(), model_agnostic_df.collect()
    )


def test_histogram_training_avoids_row_shuffle_and_builds_identical_trees(
    spark, monkeypatch
):
    def fit_tree_structures():
        trees = collect_subtrees(
            grower.grow(ForestSettings(n_estimators=3, max_depth=7, min_samples_leaf=2))
        )
        keys = ("feature", "threshold", "n0", "n1")
        return {
            n: [(depth, *map(node.get, keys)) for node, depth, _ in traverse_tree(tree)]
            for n, tree in trees.items()
        }

    grower = ForestGrower(
        create_local_df(spark, make_synthetic_rows(20_000, seed=4), SCHEMA),
        FEATURES,
        "label",
        "id",
        16,
    )
    with monkeypatch.context() as patched:
        patched.delattr(ForestGrower, "_branches")
        histogram_trees = fit_tree_structures()
    monkeypatch.setattr(growth, "_MAX_HISTOGRAM_DEPTH", 0)
    assert histogram_trees == fit_tree_structures()

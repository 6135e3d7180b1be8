"""Tests that forests too large to broadcast are stored and scored in chunks that fit in a small executor's memory."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from riskflow.limits import MAX_BRANCH_ROWS, MAX_BROADCAST_KEYS, MAX_BROADCAST_NODES
from riskflow.models.forest import Forest, model, saved_forest
from riskflow.models.packaged import PackagedModel
from riskflow.models.signature import Signature
from riskflow.operators.encoding import Codebook
from riskflow.schemas import TABLE_SCHEMAS
from riskflow.sources.tables import create_local_df
from tests.support import collect_sorted_rows, settings
from tests.test_forests import FEATURES, SCHEMA, grow, make_synthetic_rows


@pytest.fixture(scope="module")
def forest(spark):
    return grow(
        create_local_df(spark, make_synthetic_rows(900, seed=1), SCHEMA),
        n_estimators=16,
        max_depth=7,
    )


def test_shuffle_scoring_does_not_materialise_rows_per_tree(spark, forest, monkeypatch):
    input_df = create_local_df(spark, make_synthetic_rows(300, seed=2), SCHEMA)
    write = model.write_through
    written_dfs = []
    monkeypatch.setattr(
        model,
        "write_through",
        lambda df: written_dfs.append(write(df)) or written_dfs[-1],
    )
    with settings(
        spark,
        {MAX_BROADCAST_NODES.setting: sum(tree.n_nodes for tree in forest.outline) - 1},
    ):
        scored = collect_sorted_rows(Forest(forest.pieces, FEATURES).score(input_df))
    assert sum(written_df.toArrow().nbytes for written_df in written_dfs) < 100 * len(
        scored
    )
    assert scored == collect_sorted_rows(forest.score(input_df))


@pytest.mark.parametrize("max_thresholds", [1_000, 1], ids=["as_ranks", "as_values"])
def test_partitioned_tree_scores_match_full_trees_on_large_input(
    spark, forest, max_thresholds
):
    df = create_local_df(spark, make_synthetic_rows(40_000, seed=3), SCHEMA)
    subtrees_df = forest.pieces.filter("tree_id < 3")
    expected = collect_sorted_rows(
        Forest(subtrees_df, FEATURES).score(df).select("id", "probability")
    )
    limits = {
        MAX_BROADCAST_NODES.setting: 100,
        MAX_BRANCH_ROWS.setting: 1_000,
        MAX_BROADCAST_KEYS.setting: max_thresholds,
    }
    with settings(spark, limits):
        assert (
            collect_sorted_rows(
                Forest(subtrees_df, FEATURES).score(df).select("id", "probability")
            )
            == expected
        )


def test_row_encoding_preserves_categories_and_threshold_comparisons(spark):
    leaves = [(None, None, None, None, None, 4 - n, n) for n in (0, 1, 4)]
    nodes = [
        ("grade", None, ["A", "C"], 1, 2, 7, 5),
        ("rate", -0.5, None, 3, 4, 3, 5),
        *leaves,
    ]
    trees_df = create_local_df(spark, [(1, "m", nodes)], TABLE_SCHEMAS["forest_trees"])
    cases = [
        ("A", -0.5, 0.25),
        ("C", -0.4999, 1.0),
        ("A", 1e300, 1.0),
        ("B", -1.0, 0.0),
        (None, 1.0, None),
    ]
    df = create_local_df(spark, cases, "grade string, rate double, expected double")
    with settings(spark, {MAX_BROADCAST_NODES.setting: 1}):
        scored = saved_forest(trees_df, "m", ["grade", "rate"]).score(df).collect()
    assert len(scored) == len(cases) and all(
        row.probability == row.expected for row in scored
    )


def test_saved_forest_has_small_parquet_row_groups(spark, tmp_path):
    node_sql = """named_struct('feature', 'rate', 'threshold', double(pmod(hash(id, n), 64)), 'categories', array('a'),
        'left_node', n, 'right_node', n + 1, 'n0', bigint(hash(n, id)), 'n1', 1L)"""
    nodes = expr(f"transform(sequence(1, 20000), n -> {node_sql})").alias("nodes")
    subtrees_df = spark.range(20, numPartitions=1).select(
        col("id").alias("tree_id"), lit(0).alias("stem"), nodes
    )
    signature = Signature.infer(create_local_df(spark, [], SCHEMA), FEATURES, ["label"])
    PackagedModel(Forest(subtrees_df, FEATURES), signature, Codebook([], {})).save(
        spark, str(tmp_path / "model")
    )
    (metadata,) = map(
        pq.read_metadata, (tmp_path / "model" / "trees").glob("*.parquet")
    )
    assert (
        max(
            metadata.row_group(group).num_rows
            for group in range(metadata.num_row_groups)
        )
        <= 8
    )


def test_small_trees_are_grouped_up_to_broadcast_limit(spark, monkeypatch):
    leaves = [(None, None, None, None, None, 4 - n, n) for n in (1, 4)]
    stumps = [
        (n, "m", [("rate", float(n), None, 1, 2, 3, 5), *leaves]) for n in range(320)
    ]
    trees_df = create_local_df(spark, stumps, TABLE_SCHEMAS["forest_trees"])
    sum_votes = model.sum_votes
    groups = []
    monkeypatch.setattr(
        model, "sum_votes", lambda *args: groups.extend(args[2]) or sum_votes(*args)
    )
    df = create_local_df(spark, [(0.0,), (160.0,), (320.0,)], "rate double")
    with settings(spark, {MAX_BROADCAST_NODES.setting: 60}):
        scored = dict(
            saved_forest(trees_df, "m", ["rate"])
            .score(df)
            .select("rate", "probability")
            .collect()
        )
    assert scored == {0.0: 0.25, 160.0: 0.625, 320.0: 1.0}
    assert [len(group.tree_ids) for group in groups] == [20] * 16


def test_large_forest_predict_does_not_collect_node_table_to_driver(
    spark, forest, monkeypatch
):
    df = create_local_df(spark, make_synthetic_rows(300, seed=2), SCHEMA)
    columns = {name: col(name) for name in FEATURES}
    expected = collect_sorted_rows(forest.score(df).select("id", "prediction"))
    with settings(
        spark, {MAX_BROADCAST_NODES.setting: 300}
    ), monkeypatch.context() as patch:
        patch.setattr(
            type(df), "toArrow", lambda _: pytest.fail("a table of nodes was collected")
        )
        prediction = Forest(forest.pieces, FEATURES).predict(columns)
    assert collect_sorted_rows(df.select("id", prediction)) == expected


def test_large_forest_serialises_one_tree_per_task(spark, forest, monkeypatch):
    monkeypatch.setattr(model, "_MIN_NODES_PER_TASK", 1)
    groups = [model.TreeGroup([tree.tree_id for tree in forest.outline], 1)]
    with settings(spark, {MAX_BROADCAST_NODES.setting: 100}):
        serialised_df = Forest(forest.pieces, FEATURES)._pack(forest.pieces, groups)
    assert sorted(
        part_id for (part_id,) in serialised_df.select(spark_partition_id()).collect()
    ) == list(range(16))


def test_serialised_tree_is_compact_and_round_trips(spark):
    subtrees_df = grow(
        create_local_df(spark, make_synthetic_rows(9_000, seed=6), SCHEMA),
        n_estimators=1,
        max_depth=15,
    ).pieces
    ((_, tree),) = model.assemble_trees(subtrees_df.toArrow(), FEATURES, [])
    serialised = tree.to_bytes()
    assert len(serialised) < 13 * len(tree.feature)
    assert [array.tolist() for array in model.Tree.from_bytes(serialised)] == [
        array.tolist() for array in tree
    ]

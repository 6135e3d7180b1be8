"""Tests that forests are stored, saved and scored without expanding their nodes into Spark arrays of structs."""

import shutil

import pyarrow.parquet as pq
import pytest

from riskflow.limits import MAX_BROADCAST_NODES
from riskflow.models.forest import Forest, model
from riskflow.models.forest.voting import RowCodec
from riskflow.models.packaged import PackagedModel
from riskflow.models.signature import Signature
from riskflow.operators.encoding import Codebook
from riskflow.sources.documents import write_document
from riskflow.sources.tables import create_local_df
from tests.support import collect_sorted_rows, settings
from tests.test_forests import FEATURES, SCHEMA, grow, make_synthetic_rows


@pytest.fixture(scope="module")
def forest(spark):
    return grow(
        create_local_df(spark, make_synthetic_rows(40_000, seed=6), SCHEMA),
        n_estimators=2,
        max_depth=20,
    )


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_df(spark, make_synthetic_rows(300, seed=2), SCHEMA)


def save(forest, df, model_dir):
    packaged_model = PackagedModel(
        forest, Signature.infer(df, FEATURES, ["label"]), Codebook([], {})
    )
    packaged_model.save(df.sparkSession, str(model_dir))


def test_saved_forest_uses_few_bytes_per_node_in_memory(forest, rows, tmp_path):
    save(forest, rows, tmp_path / "model")
    assert pq.read_table(tmp_path / "model" / "trees").nbytes < 20 * sum(
        tree.n_nodes for tree in forest.outline
    )


@pytest.mark.parametrize(
    "max_nodes", [2_000_000, 8_000], ids=["by_broadcast", "by_shuffle"]
)
def test_reloaded_forest_scores_match_uncompressed_forest(
    spark, forest, rows, tmp_path, monkeypatch, max_nodes
):
    expected = collect_sorted_rows(Forest(forest.pieces, FEATURES).score(rows))
    monkeypatch.delattr(model, "expand_pieces")
    save(forest, rows, tmp_path / "model")
    with settings(spark, {MAX_BROADCAST_NODES.setting: max_nodes}):
        assert (
            collect_sorted_rows(
                PackagedModel.load(spark, str(tmp_path / "model")).score(rows)
            )
            == expected
        )


def test_compressed_and_uncompressed_subtree_summaries_match(forest):
    assert forest.outline == Forest(forest.pieces, FEATURES).outline
    compressed, uncompressed = (
        RowCodec.of(df, FEATURES, []).levels for df in (forest.stored, forest.pieces)
    )
    assert list(map(list, compressed)) == list(map(list, uncompressed))


def test_manifest_without_compression_field_defaults_to_uncompressed(
    spark, forest, rows, tmp_path
):
    save(Forest(forest.pieces, FEATURES), rows, tmp_path / "model")
    copy = shutil.copytree(
        tmp_path / "model",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*manifest*"),
    )
    write_document(
        spark,
        f"{copy}/manifest.json",
        {"forest": {"features": FEATURES}, "scaler": None, "lookups": []},
    )
    assert collect_sorted_rows(
        PackagedModel.load(spark, str(copy)).score(rows)
    ) == collect_sorted_rows(forest.score(rows))


def test_empty_input_produces_empty_forest(spark):
    empty_forest = grow(create_local_df(spark, [], SCHEMA), n_estimators=2)
    assert empty_forest.outline == empty_forest.pieces.collect() == []

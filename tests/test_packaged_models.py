"""Tests for categorical encoding, scaling, signatures and the packaged models that apply them at scoring time."""

import math

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, lit

from riskflow.limits import MAX_BROADCAST_KEYS, MAX_BROADCAST_NODES
from riskflow.models.forest import ForestSettings
from riskflow.models.linear import LogisticSettings
from riskflow.models.packaged import PackagedModel
from riskflow.models.signature import Signature, SignatureError
from riskflow.models.training import Trainer
from riskflow.operators import encoding, metrics
from riskflow.operators.columns import split_by_type
from riskflow.operators.encoding import Codebook
from riskflow.operators.scaling import Scaler
from riskflow.operators.splits import TRAIN_ONLY, part, split_at_random
from riskflow.sources.tables import read_table, create_local_df
from tests import support
from tests.support import assert_same_rows, collect_sorted_rows

TOWNS_SCHEMA = "id bigint, town string, label int"
GRADES = ["b", "b", "b", "B", "a", "a", "", None, "é"]


@pytest.mark.parametrize("max_listed", [256, 2], ids=["listed", "joined"])
@pytest.mark.parametrize(
    ("order", "mllib_order"),
    [("sorted", "alphabetAsc"), ("frequency", "frequencyDesc")],
)
def test_saved_codebook_matches_mllib_string_indexer(
    spark, tmp_path, monkeypatch, max_listed, order, mllib_order
):
    monkeypatch.setattr(encoding, "MAX_LISTED_CATEGORIES", max_listed)
    grades = create_local_df(spark, [(grade,) for grade in GRADES], "grade string")
    Codebook.fit(grades, ["grade"], order).save(spark, str(tmp_path / "codes"))
    labels = (
        StringIndexer(inputCol="grade", outputCol="code", stringOrderType=mllib_order)
        .fit(grades)
        .labels
    )

    new_grades = create_local_df(
        spark, [(grade,) for grade in [*GRADES, "unseen"]], "grade string"
    )
    encoded = Codebook.load(spark, str(tmp_path / "codes")).encode(new_grades, "_code")
    assert_same_rows(
        encoded.collect(),
        [(g, labels.index(g) if g in labels else None) for g in [*GRADES, "unseen"]],
    )


def test_scaler_uses_population_stddev_and_handles_constant_and_empty_columns(spark):
    rows = [(1.0, 0.1, None), (3.0, 0.1, math.nan), (math.inf, 0.1, None)]
    df = create_local_df(spark, rows, "varied double, constant double, empty double")
    scaled = Scaler.fit(df, df.columns).transform(df)
    assert_same_rows(
        scaled.collect(), [(-1.0, 0.0, None), (1.0, 0.0, None), (None, 0.0, None)]
    )


def test_signature_reorders_upcasts_and_drops_columns_but_rejects_downcasts(spark):
    df = create_local_df(
        spark, [("A", 5, True)], "grade string, amount int, extra boolean"
    )
    aligned = Signature({"amount": "double", "grade": "string"}).align(df)
    assert (aligned.dtypes, collect_sorted_rows(aligned)) == (
        [("amount", "double"), ("grade", "string")],
        [(5.0, "A")],
    )
    with pytest.raises(
        SignatureError, match="amount is double, expected int; term is missing"
    ):
        Signature({"amount": "int", "term": "string"}).check(aligned)


def test_unsupported_column_types_must_be_excluded(spark):
    df = create_local_df(
        spark, [], "grade string, amount int, joint boolean, issued date"
    )
    assert split_by_type(df, exclude=["issued"]) == (["amount", "joint"], ["grade"])
    with pytest.raises(TypeError, match="issued"):
        split_by_type(df)


@pytest.mark.parametrize(
    "settings", [LogisticSettings(standardize=True), ForestSettings(n_estimators=5)]
)
def test_reloaded_model_gives_same_single_row_and_batch_scores(
    spark, trainer, tmp_path, settings
):
    model = trainer.fit(settings)
    test_df = part(trainer.rows, "test")
    model.save(spark, str(tmp_path / "model"))
    reloaded = PackagedModel.load(spark, str(tmp_path / "model"))
    scored = model.score(test_df).collect()
    assert_same_rows(reloaded.score(test_df).collect(), scored)
    assert_same_rows([row[:-2] for row in scored], test_df.collect())

    single_row_df = test_df.filter(col("row_id") == scored[0].row_id)
    assert reloaded.score(single_row_df).collect() == scored[:1]
    assert (
        reloaded.score(single_row_df.withColumn("grade", lit("unseen")))
        .first()
        .prediction
        is None
    )
    with pytest.raises(SignatureError):
        reloaded.score(single_row_df.drop("dti"))


@pytest.mark.parametrize(
    "settings", [LogisticSettings(standardize=True), ForestSettings(n_estimators=5)]
)
def test_predict_column_matches_score_output(spark, small_dir, trainer, settings):
    model = trainer.fit(settings)
    scored = model.score(read_table(spark, small_dir, "loans"))
    renamed = scored.withColumnsRenamed(
        {name: f"input_{name}" for name in trainer.features}
    )
    pairs = renamed.select(
        "prediction", model.predict(*(f"input_{name}" for name in trainer.features))
    )
    assert collect_sorted_rows(pairs.distinct()) == [(0, 0), (1, 1), (None, None)]


def test_predict_column_supports_models_over_broadcast_limits(spark):
    towns = create_local_df(
        spark,
        [(n, f"town {n % 300:03}", int(n % 300 >= 150)) for n in range(900)],
        TOWNS_SCHEMA,
    )
    trainer = Trainer(
        split_at_random(towns, TRAIN_ONLY, 1),
        ["town"],
        "label",
        Codebook.fit(towns, ["town"]),
        (),
        300,
    )
    model = trainer.fit(ForestSettings(n_estimators=9))
    df = towns.union(
        create_local_df(spark, [(0, "unseen", None), (0, None, None)], TOWNS_SCHEMA)
    )
    with support.settings(
        spark, {MAX_BROADCAST_NODES.setting: 5, MAX_BROADCAST_KEYS.setting: 128}
    ):
        assert collect_sorted_rows(
            df.select("label", model.predict("town")).distinct()
        ) == [(0, 0), (1, 1), (None, None)]


def test_metrics_match_mllib_evaluators(spark, small_dir):
    predictions = (
        read_table(spark, small_dir, "holdout_predictions")
        .filter(metrics.is_binary("loan_status"))
        .dropna()
    )
    mllib_df = predictions.select(
        col("loan_status").alias("label"), col("prediction").cast("double"), "score"
    )
    weighted_metrics = metrics.class_weighted_metrics(
        predictions, "loan_status"
    ).first()
    for name, mllib_name in {
        "f1": "f1",
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
    }.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
            mllib_df
        )
        assert weighted_metrics[f"weighted_{name}"] == pytest.approx(expected)
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(mllib_df)
    assert metrics.exact_roc_area(
        predictions, "loan_status"
    ).first().roc_auc == pytest.approx(expected_auc)

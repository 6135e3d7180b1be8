"""Tests for manual run logging, nested runs and autologging."""

import math

import pytest
from pyspark.sql import functions as F

from riskflow.models.forest import ForestSettings
from riskflow.sources.csv_files import read_report
from riskflow.sources.documents import read_document
from riskflow.sources.tables import create_local_df
from riskflow.stores.autolog import fit_and_log
from tests import brute_force
from tests.support import collect_sorted_rows


def test_run_persists_params_metrics_and_artifacts(spark, workspace):
    notes = [(' padded, "quoted"\nand broken ', 1), ("", 2), (None, 3)]
    with workspace.runs.start_run("fit", "risk") as run:
        run.log_params(max_depth=5)
        run.log_metrics(f1_score=0.5, auc=None)
        config_path = run.log_document({"max_depth": 5}, "config.json")
        report_path = run.log_table(
            create_local_df(spark, notes, "note string, place int"), "notes", ["place"]
        )

    logged_run = workspace.runs.get_run(run.run_id)
    assert (logged_run.status, logged_run.params) == ("FINISHED", {"max_depth": "5"})
    assert (logged_run.metrics, logged_run.artifacts) == (
        {"f1_score": 0.5, "auc": None},
        ["config.json", "notes"],
    )
    assert read_document(spark, config_path) == {"max_depth": 5}
    assert [
        tuple(row) for row in read_report(spark, report_path).orderBy("place").collect()
    ] == notes


def test_failed_child_run_is_logged_under_parent(workspace):
    run_log = workspace.runs
    with run_log.start_run("parent", "risk") as parent, pytest.raises(
        OverflowError
    ), run_log.start_run("child", parent=parent):
        math.exp(1_000)
    runs = collect_sorted_rows(
        run_log.read("risk").select("run_name", "status", "parent_run_id")
    )
    assert runs == [("child", "FAILED", parent.run_id), ("parent", "FINISHED", None)]
    assert run_log.last_finished("risk").run_id == parent.run_id
    assert run_log.read("other").isEmpty()
    with pytest.raises(LookupError):
        run_log.get_run("unknown")


def test_autolog_records_params_and_training_metrics(spark, workspace, trainer):
    with workspace.runs.start_run("auto") as run:
        fit_and_log(run, trainer, ForestSettings(n_estimators=5, max_depth=3))
    scored = workspace.load_model(f"runs:/{run.run_id}/model").score(trainer.train)
    labels, predictions, scores = zip(
        *scored.select("loan_status", "prediction", "probability").collect()
    )

    logged_run = workspace.runs.get_run(run.run_id)
    assert logged_run.params["n_estimators"] == "5"
    assert logged_run.metrics["training_rows"] == len(labels)
    assert logged_run.metrics["training_f1"] == pytest.approx(
        brute_force.weighted_f1(labels, predictions)
    )
    assert logged_run.metrics["training_roc_auc"] == pytest.approx(
        brute_force.roc_auc(labels, scores)
    )
    assert logged_run.metrics["training_recall"] == pytest.approx(
        logged_run.metrics["training_accuracy"]
    )
    confusion_matrix = read_report(
        spark, f"{run.artifact_uri}/training_confusion_matrix"
    )
    assert confusion_matrix.agg(F.sum("n_rows")).first()[0] == len(labels)

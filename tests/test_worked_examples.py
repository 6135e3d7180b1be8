"""Small test cases with hand-calculated expected results that validate both the jobs and their SQL."""

import math
from datetime import UTC, datetime

import pytest

from riskflow.operators import registry as feed
from riskflow.operators.drift import measure_drift
from riskflow.plans import JOBS
from riskflow.sources.tables import read_table, create_local_df
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_sorted_rows


def make_utc_datetime(day, month=1):
    return datetime(2025, month, day, tzinfo=UTC)


def build_change_events(*changes):
    fields = ("event_type", "model_version", "to_stage", "archive_existing")
    base_events = (
        {
            "event_id": n,
            "event_ts": make_utc_datetime(n),
            "model_name": "default-risk-lr",
        }
        for n in range(1, len(changes) + 1)
    )
    return [
        event | dict(zip(fields, change)) for event, change in zip(base_events, changes)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, *columns, **tables):
        return collect_sorted_rows(
            JOBS[job_name](spark, write_tables(tmp_path / job_name, tables)).select(
                *columns
            )
        )

    return run_job


def test_classification_metrics_match_hand_calculated_values(run):
    predictions = [(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.4), (0, 0, 0.1), (0, 1, 0.6)]
    rows = [
        {"run_id": "r", "loan_status": label, "prediction": prediction, "score": score}
        for label, prediction, score in predictions
    ]
    assert_same_rows(
        run("binary_metrics", "accuracy", "f1_score", holdout_predictions=rows),
        [(3 / 5, 1 / 2)],
    )
    assert_same_rows(
        run("weighted_f1", "weighted_f1", holdout_predictions=rows),
        [(2 / 5 * 1 / 2 + 3 / 5 * 2 / 3,)],
    )
    assert_same_rows(run("roc_auc", "roc_auc", holdout_predictions=rows), [(4.5 / 6,)])


def test_promotion_archives_previous_production_version(run):
    events = build_change_events(
        (feed.CREATED, "9"),
        (feed.TRANSITIONED, "9", "Production"),
        (feed.CREATED, "10"),
        (feed.TRANSITIONED, "10", "Production", True),
        (feed.VERSION_DELETED, "10"),
        (feed.TRANSITIONED, "10", "Staging"),
    )
    states = run(
        "registry_state", "model_version", "stage", "is_deleted", registry_events=events
    )
    assert states == [("10", "Production", True), ("9", "Archived", False)]
    assert run("unarchived_deletes", "event_id", "stage", registry_events=events) == [
        (5, "Production")
    ]


def test_promotion_uses_common_scorable_rows_and_breaks_ties_by_highest_version(run):
    def make_model(version, feature):
        inputs = [{"feature": feature, "data_type": "double", "weight": 1.0}]
        return {
            "model_uri": f"models:/default-risk-lr/{version}",
            "intercept": -5.0,
            "inputs": inputs,
        }

    stages = {"9": "Production", "10": "Staging", "11": "Production"}
    transitions = [
        (feed.TRANSITIONED, version, stage) for version, stage in stages.items()
    ]
    loan_rows = [
        (9.0, 1.0, 1),
        (1.0, 9.0, 1),
        (1.0, 1.0, 0),
        (9.0, None, 1),
        (9.0, 9.0, 2),
    ]
    tables = {
        "registry_events": build_change_events(
            *((feed.CREATED, version) for version in stages), *transitions
        ),
        "linear_models": [make_model(9, "dti"), make_model(10, "int_rate")],
        "loans": [
            dict(zip(("dti", "int_rate", "loan_status"), row)) for row in loan_rows
        ],
    }
    expected = [
        ("9", "Production", 3, 2, "Archived"),
        ("10", "Staging", 3, 2, "Production"),
        ("11", "Production", None, None, "Archived"),
    ]
    assert_same_rows(run("evaluate_and_promote", "*", **tables), expected)


def test_measures_drift_for_numeric_and_categorical_features(spark, any_size):
    baseline_df = create_local_df(
        spark,
        [(1.0, "a"), (2.0, "a"), (3.0, "b"), (4.0, "b")],
        "rate double, grade string",
    )
    rows = [
        ("May", 3.5, "a"),
        ("May", 9.0, "c"),
        ("May", math.inf, "c"),
        ("June", None, "b"),
    ]
    observed_df = create_local_df(
        spark, rows, "month string, rate double, grade string"
    )
    expected = [
        ("May", "rate", 3, 2, 4, 3 / 4),
        ("May", "grade", 3, 3, 4, 2 / 3),
        ("June", "rate", 1, 0, 4, None),
        ("June", "grade", 1, 1, 4, 1 / 2),
    ]
    assert_same_rows(
        measure_drift(observed_df, baseline_df, "month", ["rate"], ["grade"]).collect(),
        expected,
    )


def test_registration_is_idempotent_for_run_id_with_slash(spark, workspace, tmp_path):
    finished_runs = [
        {"run_id": "a/b", "status": "FINISHED", "registered_model_name": "m"}
    ]
    runs_df = read_table(
        spark,
        write_tables(tmp_path, {"experiment_runs": finished_runs}),
        "experiment_runs",
    )
    assert collect_sorted_rows(workspace.registry.register_pending(runs_df)) == [
        ("a/b", "m", "1")
    ]
    assert workspace.registry.register_pending(runs_df).isEmpty()

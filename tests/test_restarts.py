"""Tests that jobs restarted after a failure produce the same result as an uninterrupted run."""

import random
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskflow.plans import JOBS, end_to_end, promotion
from riskflow.plans.evaluation_sql import STREAM_RUNNING_METRICS
from riskflow.plans.ingestion_sql import STREAM_CSV_INGEST
from riskflow.plans.promotion_sql import EVALUATE_AND_PROMOTE
from riskflow.plans.registry_sql import STREAM_STAGE_TRIGGERS, STREAM_VERSION_STAGE
from riskflow.plans.serving_sql import STREAM_REQUEST_VOLUME, STREAM_SCORE_REQUESTS
from riskflow.plans.tracking_sql import RUN_LOG_APPEND
from tests import brute_force
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stopping_at_commit,
)

AT_LEAST_ONCE_FEEDS = (
    "loan_updates",
    "experiment_runs",
    "registry_events",
    "score_requests",
)


def test_end_to_end_pipeline_recovers_from_failure_after_each_commit(
    spark, medium_dir, workspace
):
    scores, n_attempts = None, 0
    while scores is None and n_attempts < 12:
        n_attempts += 1
        with stopping_at_commit(1, committed=True), suppress(SimulatedJobFailure):
            scores = end_to_end.csv_to_scores_end_to_end(
                spark, medium_dir, workspace.root
            ).collect()

    assert n_attempts > 5
    assert_same_rows(
        scores, end_to_end.csv_to_scores_end_to_end(spark, medium_dir).collect()
    )
    assert workspace.runs.read().count() == 1
    assert collect_sorted_rows(
        workspace.registry.versions().select("model_version", "stage")
    ) == [("1", "Production")]
    assert len({row.member_id for row in scores}) == len(scores)
    held_out = [
        (row.loan_status, row.probability) for row in scores if row.split_name == "test"
    ]
    assert brute_force.roc_auc(*zip(*held_out)) > 0.75


def test_hook_retrains_exactly_once_across_restarts(spark, small_dir, workspace):
    rows, n_attempts = None, 0
    while rows is None and n_attempts < 12:
        n_attempts += 1
        with stopping_at_commit(3, committed=True), suppress(
            SimulatedJobFailure, StreamingQueryException
        ):
            rows = sorted(
                promotion.hook_create_and_fire(
                    spark, small_dir, workspace.root
                ).collect()
            )

    assert n_attempts > 4
    assert [row[:4] for row in rows] == [
        (1, "1", "None", 0),
        (2, "1", "Staging", 0),
        (3, "1", "Staging", 0),
        (4, "1", "Production", 1),
        (4, "2", "None", 1),
        (5, "1", "Production", 1),
        (5, "2", "None", 1),
    ]
    assert {(row.run_id,) for row in rows} == set(
        collect_sorted_rows(workspace.runs.read().select("run_id"))
    )
    assert all(row.acc_score == row.n_correct / row.n_test for row in rows)
    assert collect_sorted_rows(
        workspace.registry.hooks().select("status", "job_spec.token")
    ) == [("Active", None)]


def test_restarted_evaluation_promotes_exactly_once(spark, medium_dir, workspace):
    with stopping_at_commit(2, committed=True), pytest.raises(SimulatedJobFailure):
        promotion.evaluate_and_promote(spark, medium_dir, workspace.root)
    event_id_before_restart = workspace.registry.last_event_id()
    result = promotion.evaluate_and_promote(spark, medium_dir, workspace.root)
    assert_matches_sql(result, medium_dir, EVALUATE_AND_PROMOTE)
    assert workspace.registry.last_event_id() == event_id_before_restart

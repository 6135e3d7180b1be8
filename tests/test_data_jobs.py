"""Invariant checks for jobs with random, approximate or free-form output."""

import bisect
import json
import math
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from riskflow.plans import evaluation, ingestion, scoring, tracking
from riskflow.plans.evaluation_sql import ROC_AUC
from riskflow.plans.loans_sql import CLEANED_LOANS, IS_COMPLETE
from riskflow.plans.tuning_sql import BEST_TRIAL_PER_SEARCH
from riskflow.schemas import FEATURES, LABEL
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, fetch_sql_rows


def test_approximate_roc_auc_is_within_tolerance(spark, any_dir):
    estimates = sorted(evaluation.roc_auc_approx(spark, any_dir).collect())
    exact = sorted(fetch_sql_rows(any_dir, ROC_AUC))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], abs=0.005
    )


def test_json_records_preserve_loan_values(spark, any_dir):
    rows = ingestion.rows_to_json_records(spark, any_dir).collect()
    assert_same_rows(
        [(row.member_id, *row[3:]) for row in rows],
        fetch_sql_rows(any_dir, CLEANED_LOANS),
    )
    for row in rows:
        non_null = [
            (name, row[name]) for name in (*FEATURES, LABEL) if row[name] is not None
        ]
        expected = [
            (k, json.dumps(v) if isinstance(v, float) and not math.isfinite(v) else v)
            for k, v in non_null
        ]
        assert list(json.loads(row.json_record).items()) == expected
        assert row.n_fields == len(expected) and "\n" not in row.json_record


def test_config_json_preserves_run_params(spark, odd_tables, odd_dir):
    params_by_run = {
        run["run_id"]: run["params"] or {} for run in odd_tables["experiment_runs"]
    }
    parsed_ints = {"5": 5, "5.0": 5, "3.9": 3, "150": 150}
    rows = tracking.run_config_json(spark, odd_dir).collect()
    assert {row.run_id: json.loads(row.config_json) for row in rows} == params_by_run
    for row in rows:
        run_params = params_by_run[row.run_id]
        hyperparams = (
            parsed_ints.get(run_params.get(name))
            for name in ("n_estimators", "max_depth", "max_iter")
        )
        assert row[2:] == (len(run_params), run_params.get("note"), *hyperparams)


def test_forest_attributions_match_brute_force_shapley_values(
    spark, odd_tables, odd_dir
):
    trees = [
        tree["nodes"]
        for tree in odd_tables["forest_trees"]
        if tree["model_uri"] == scoring.FOREST_URI
    ]
    predict = partial(brute_force.forest_probability, trees)
    complete_sql = f"FROM (SELECT *, count(member_id) OVER (PARTITION BY member_id) AS n FROM loans) WHERE {IS_COMPLETE}"
    loans = run_sql(odd_dir, f"{complete_sql} ORDER BY member_id").to_pylist()
    unique_key_loans = [loan for loan in loans if loan["n"] == 1]

    rows = collect_sorted_rows(scoring.forest_attributions(spark, odd_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(loan["member_id"], name) for loan in loans for name in FEATURES],
    )
    attributions = defaultdict(dict)
    for member_id, feature, *values in rows:
        attributions[member_id][feature] = values
    base_value = np.mean([predict(loan) for loan in unique_key_loans[:5]])
    for loan in unique_key_loans[3:9]:
        for name, value in brute_force.shapley_values(
            predict, loan, unique_key_loans[:5], FEATURES
        ).items():
            assert attributions[loan["member_id"]][name] == pytest.approx(
                [value, predict(loan), base_value], abs=1e-9
            )

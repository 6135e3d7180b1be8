"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from riskflow.operators.splits import TRAIN_TEST, split_at_random
from riskflow.plans import JOBS
from riskflow.plans.loans import read_cleaned_loans
from riskflow.session import SHARED_DIR_SETTING, get_shared_dir
from riskflow.sources.csv_files import read_lines
from riskflow.sources.tables import read_table
from riskflow.stores.ledger import filter_new_rows
from tests.support import get_physical_plan


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("name", ["score_linear_batch", "linear_attributions"])
def test_linear_scoring_and_attributions_avoid_shuffles_and_python_udfs(
    spark, small_dir, name
):
    assert not re.search(
        "Exchange|Python",
        " ".join(extract_operators(get_physical_plan(JOBS[name](spark, small_dir)))),
    )


def test_retry_outcomes_prunes_payload_column(spark, small_dir):
    assert "payload" not in extract_scanned_columns(
        get_physical_plan(JOBS["request_retry_outcomes"](spark, small_dir))
    )


def test_http_status_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(http_status,200)" in get_physical_plan(
        JOBS["signature_violations"](spark, small_dir)
    )


def test_registry_replay_uses_one_shuffle_without_skew(spark, small_dir):
    assert (
        extract_operators(
            get_physical_plan(JOBS["registry_state"](spark, small_dir))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("name", ["latest_run_metrics", "experiment_leaderboard"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    operators = extract_operators(get_physical_plan(JOBS[name](spark, small_dir)))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "roc_auc",
        "compare_model_versions",
        "request_served_versions",
        "score_forest_batch",
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(spark, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(JOBS[name](spark, small_dir)),
    )


def test_random_split_plan_has_only_scan_and_projection(spark, small_dir):
    split = split_at_random(read_cleaned_loans(spark, small_dir), TRAIN_TEST, seed=42)
    assert set(extract_operators(get_physical_plan(split))) == {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
    assert "loans.parquet" in get_physical_plan(split)


def test_forest_batch_scoring_scans_loans_once(spark, small_dir):
    assert (
        extract_operators(
            get_physical_plan(JOBS["score_forest_batch"](spark, small_dir))
        ).count("Scan")
        == 1
    )


def test_csv_files_are_scanned_once(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("rate\n1\n")
    assert (
        extract_operators(
            get_physical_plan(read_lines(spark, str(tmp_path), ["rate"]))
        ).count("Scan")
        == 1
    )


def test_history_is_prefiltered_by_broadcast_semi_join_on_batch_keys(
    spark, small_dir, workspace, as_if_huge
):
    runs = read_table(spark, small_dir, "experiment_runs")
    log_table = workspace.table("log")
    log_table.create(runs)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        filter_new_rows(log_table, runs.filter("status = 'FAILED'"), ["run_id"])
    )


def test_small_training_set_uses_default_parallelism(spark, trainer):
    assert trainer.rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_cluster_requires_shared_dir_setting():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=spark_context, conf={SHARED_DIR_SETTING: "/shared/"}
            )
        )
        == "/shared"
    )

"""Jobs that maintain and query the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, create_map, size, to_json

from riskflow.functions.numeric import parse_integer_param
from riskflow.operators import runs
from riskflow.operators.hierarchy import find_roots
from riskflow.operators.skew import lookup_join
from riskflow.session import write_through
from riskflow.sources.json_files import read_records, write_records
from riskflow.sources.tables import read_table, stream_table
from riskflow.stores.workspace import Workspace
from riskflow.streaming.ingest import log_closed_runs

MAIN_EXPERIMENT = "7100000000"
LEADERBOARD_SIZE = 3


def run_log_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each terminated run to the run log exactly once, then summarise the log by experiment."""
    workspace = Workspace(spark, work_dir)
    stream = stream_table(spark, data_dir, "experiment_runs")
    log_closed_runs(
        stream, workspace.runs, workspace.checkpoint("run_log")
    ).awaitTermination()
    return runs.summarise_experiments(workspace.runs.read())


def experiment_run_listing(
    spark: SparkSession, data_dir: str, experiment_id: str = MAIN_EXPERIMENT
) -> DataFrame:
    """List the runs of one experiment, newest first."""
    return runs.list_runs(_read_runs(spark, data_dir), experiment_id)


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the metrics of each experiment's latest run."""
    latest_runs = runs.get_latest_runs(_read_runs(spark, data_dir))
    metrics = runs.explode_metrics(latest_runs, "experiment_id", "run_id", "start_time")
    return metrics.select(
        "experiment_id", "metric_name", "run_id", "start_time", "metric_value"
    )


def latest_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artifacts of each experiment's latest run with their URIs."""
    return runs.explode_artifacts(runs.get_latest_runs(_read_runs(spark, data_dir)))


def run_comparison_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all runs in wide format, normalising inconsistent metric names."""
    return runs.compare_runs(_read_runs(spark, data_dir))


def run_config_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each run's parameters as a JSON config, and read them back as typed columns."""
    params = col("params")
    path = Workspace(spark, work_dir).new_export("run_configs")
    configs = _read_runs(spark, data_dir).select(
        "run_id", coalesce(params, create_map()).alias("params")
    )
    write_records(configs, path)
    return read_records(spark, path, configs.schema).select(
        "run_id",
        to_json(params).alias("config_json"),
        size(params).alias("n_params"),
        params["note"].alias("note"),
        *(
            parse_integer_param(params[name]).alias(name)
            for name in ("n_estimators", "max_depth", "max_iter")
        ),
    )


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top three finished runs, ranked by F1 score."""
    return runs.build_leaderboard(
        _read_runs(spark, data_dir), "f1_score", LEADERBOARD_SIZE
    )


def nested_run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the direct children of every parent run."""
    return runs.summarise_child_runs(_read_runs(spark, data_dir))


def run_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every run to its root run, and count the runs in each tree."""
    run_roots = write_through(
        find_roots(_read_runs(spark, data_dir), "run_id", "parent_run_id")
    )
    tree_sizes = run_roots.groupBy("root").agg(count("*").alias("tree_size"))
    return lookup_join(run_roots, tree_sizes, ["root"]).select(
        "run_id",
        col("root").alias("root_run_id"),
        col("depth").alias("nesting_depth"),
        "is_orphaned",
        "tree_size",
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")

"""Queries over the run log, which has one row per run with ``params`` and ``metrics`` maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    row_number,
    size,
    substring_index,
    when,
)

from riskflow.functions.model_uris import run_uri
from riskflow.functions.numeric import finite_or_null, is_finite
from riskflow.functions.times import seconds_between
from riskflow.operators.ordered import with_row_number

FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"

# Maps each canonical metric name to the aliases it is logged under, in order of preference.
METRIC_NAMES = {
    "accuracy": ("acc_score", "score", "score_model_1", "score_model_2"),
    "f1_score": ("f1_score",),
    "weighted_f1": ("f1",),
    "auc_roc_score": ("auc_roc_score",),
    "log_loss": ("Log_loss", "log_loss", "loss"),
}


def coalesce_metrics(*metric_names: str) -> Column:
    """Return a run's first non-null metric among ``metric_names``, matching names exactly."""
    return coalesce(*(col("metrics")[name] for name in metric_names))


def size_or_zero(column_name: str) -> Column:
    """Return the size of a map or array column, or 0 if it is null."""
    return when(isnull(column_name), 0).otherwise(size(column_name))


def filter_finished_with_metric(runs: DataFrame, name: str) -> DataFrame:
    """Return finished runs with a finite value for the metric ``name``, adding it as a column."""
    return runs.withColumn(name, coalesce_metrics(name)).filter(
        (col("status") == FINISHED) & is_finite(col(name))
    )


def list_runs(runs: DataFrame, experiment_id: str) -> DataFrame:
    """List an experiment's runs, with ``list_position`` starting at 1 for the most recent."""
    listing = runs.filter(col("experiment_id") == experiment_id).select(
        "run_id",
        "run_name",
        "status",
        "start_time",
        "end_time",
        seconds_between(col("start_time"), col("end_time")).alias("duration_seconds"),
        size_or_zero("params").alias("n_params"),
        size_or_zero("metrics").alias("n_metrics"),
    )
    numbered = with_row_number(listing, [desc("start_time"), "run_id"], "list_position")
    return numbered.select("run_id", "list_position", *listing.columns[1:])


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run per experiment, breaking ties by lowest ``run_id``."""
    return _get_top_runs_per_experiment(
        runs, [desc("start_time"), asc("run_id")], 1
    ).drop("place")


def explode_metrics(runs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per run and metric; a run without metrics yields one row with null metric columns."""
    return runs.select(
        *passthrough_cols, explode_outer("metrics").alias("metric_name", "metric_value")
    )


def explode_artifacts(runs: DataFrame) -> DataFrame:
    """Return one row per run and distinct artifact, with its full URI and the run URI used to load it."""
    path = col("artifact_path")
    return runs.withColumn(
        "artifact_path", explode_outer(array_distinct(array_compact("artifacts")))
    ).select(
        "experiment_id",
        "artifact_path",
        "run_id",
        concat("artifact_uri", lit("/"), path).alias("full_uri"),
        run_uri(col("run_id"), substring_index(path, "/", 1)).alias("run_reference"),
    )


def compare_runs(runs: DataFrame) -> DataFrame:
    """Return one row per run and one column per canonical metric, coalescing its aliases."""
    metric_cols = (
        coalesce_metrics(*aliases).alias(name) for name, aliases in METRIC_NAMES.items()
    )
    return runs.select(
        "run_id", "experiment_id", "parent_run_id", "run_name", *metric_cols
    )


def build_leaderboard(runs: DataFrame, name: str, top_n: int) -> DataFrame:
    """Return each experiment's ``top_n`` finished runs by the metric ``name``, breaking ties by earliest start."""
    eligible = filter_finished_with_metric(runs, name).select(
        "experiment_id", "run_id", "run_name", "start_time", name
    )
    top_runs = _get_top_runs_per_experiment(
        eligible, [desc(name), asc("start_time"), asc("run_id")], top_n
    )
    run_counts = eligible.groupBy("experiment_id").agg(count("*").alias("n_competing"))
    leaderboard = top_runs.join(run_counts, "experiment_id")
    return leaderboard.select(
        "experiment_id", "place", "run_id", "run_name", name, "n_competing"
    )


def summarise_child_runs(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, failure counts and losses over each parent run's direct children."""
    loss = finite_or_null(coalesce_metrics(*METRIC_NAMES["log_loss"]))
    child_stats = runs.groupBy(col("parent_run_id").alias("run_id")).agg(
        count("*").alias("n_children"),
        count_if(col("status") == FAILED).alias("n_failed"),
        F.min(loss).alias("min_loss"),
        avg(loss).alias("mean_loss"),
        F.max("end_time").alias("last_child_end"),
    )
    return runs.select("run_id", "experiment_id", "run_name").join(
        child_stats, "run_id"
    )


def summarise_experiments(runs: DataFrame) -> DataFrame:
    """Return each experiment's run, param, metric and artifact counts, and the time range of its runs."""
    return runs.groupBy("experiment_id").agg(
        count("*").alias("n_runs"),
        count_if(col("status") == FINISHED).alias("n_finished"),
        count("parent_run_id").alias("n_nested"),
        *(
            F.sum(size_or_zero(name)).alias(f"n_{name}")
            for name in ("params", "metrics", "artifacts")
        ),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def upsert_metrics(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``metrics`` entries from ``updates`` by ``run_id``, leaving other entries and columns unchanged."""
    old, new = col("metrics"), col("_new_metrics")
    merged = map_concat(
        map_filter(old, lambda name, _: ~map_contains_key(new, name)), new
    )
    return (
        runs.join(updates.select("run_id", old.alias("_new_metrics")), "run_id", "left")
        .withColumn("metrics", coalesce(merged, new, old))
        .select(*runs.columns)
    )


def _get_top_runs_per_experiment(
    runs: DataFrame, order: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the ``top_n`` runs per experiment. Skew-safe: Spark applies the rank limit per task before shuffling."""
    rank = row_number().over(Window.partitionBy("experiment_id").orderBy(*order))
    return runs.withColumn("place", rank).filter(col("place") <= top_n)

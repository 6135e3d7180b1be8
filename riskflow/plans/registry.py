"""Jobs that process the model registry's event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskflow.functions.model_uris import model_uri
from riskflow.operators import registry as feed
from riskflow.sources.tables import read_table, stream_table
from riskflow.stores.workspace import Workspace
from riskflow.streaming.registry import fire_triggers, newest_stage, track_stages


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stage, description and deletion status of every model version from the events."""
    return feed.get_version_states(_events(spark, data_dir))


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each registered model's latest version, overall and in Production and Staging."""
    return feed.summarise_models(_events(spark, data_dir))


def stage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each model version entered and left each stage."""
    return feed.get_stage_intervals(_events(spark, data_dir)).drop("to_event_id")


def unarchived_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model versions that were deleted without being archived first."""
    return feed.find_unarchived_deletes(_events(spark, data_dir))


def version_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every live model version to its source run and that run's metrics."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return feed.join_source_runs(
        _events(spark, data_dir), runs, "acc_score", "f1_score"
    )


def promotion_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion to Production with the previous one to detect accuracy regressions."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return feed.compare_promotions(_events(spark, data_dir), runs, "acc_score")


def register_pending_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register each finished run that is pending registration as the next version of its model."""
    registry = Workspace(spark, work_dir).registry
    registry.import_history(_events(spark, data_dir))
    registered = registry.register_pending(
        read_table(spark, data_dir, "experiment_runs")
    )
    return registered.withColumn(
        "model_uri", model_uri(col("model_name"), col("model_version"))
    )


def stream_version_stage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each model version's latest stage using only its own events, which may arrive out of order."""
    workspace = Workspace(spark, work_dir)
    stages = workspace.table("version_stages", newest_stage)
    events = stream_table(spark, data_dir, "registry_events")
    track_stages(
        events, stages, workspace.checkpoint("version_stages")
    ).awaitTermination()
    return stages.read()


def stream_stage_triggers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """For each streamed stage transition, emit one job trigger per active hook on the model, exactly once."""
    workspace = Workspace(spark, work_dir)
    triggers = workspace.table("stage_triggers")
    events = stream_table(spark, data_dir, "registry_events")
    hooks = read_table(spark, data_dir, "registry_hooks")
    fire_triggers(
        events, hooks, triggers, workspace.checkpoint("stage_triggers")
    ).awaitTermination()
    return triggers.read()


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_events")

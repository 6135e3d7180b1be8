"""Jobs that evaluate each run's predictions on the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, map_contains_key, when

from riskflow.operators import metrics
from riskflow.operators.skew import lookup_join
from riskflow.schemas import KEY, LABEL
from riskflow.session import materialize
from riskflow.sources.tables import read_table, stream_table
from riskflow.stores.workspace import Workspace
from riskflow.streaming.monitoring import fullest_metrics, track_metrics

ROC_TOLERANCE = 0.005

_RUN_KEY = ["run_id"]
_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's holdout rows by true and predicted label."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), LABEL, _RUN_KEY)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, positive-class (loan default) F1 and ROC AUC from its 0/1 predictions."""
    summary = metrics.binary_summary(
        _read_predictions(spark, data_dir), LABEL, _RUN_KEY
    )
    return summary.select(
        "run_id", "n_rows", *_CONFUSION_COLUMNS, "accuracy", "f1_score", "auc_roc_score"
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's multiclass F1, weighted by class support."""
    weighted_metrics = metrics.class_weighted_metrics(
        _read_predictions(spark, data_dir), LABEL, _RUN_KEY
    )
    return weighted_metrics.select("run_id", "n_rows", "n_classes", "weighted_f1")


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1 to show which classes it misclassifies."""
    return metrics.class_report(_read_predictions(spark, data_dir), LABEL, _RUN_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC from its scores, counting tied pairs as 0.5."""
    return metrics.exact_roc_area(_read_predictions(spark, data_dir), LABEL, _RUN_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.005 without sorting its scores."""
    auc_by_run = metrics.approximate_roc_area(
        _read_predictions(spark, data_dir), LABEL, _RUN_KEY, ROC_TOLERANCE
    )
    return auc_by_run.withColumnRenamed("roc_auc", "approx_roc_auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's true and false positive rates at thresholds from 0 to 100 percent."""
    points = metrics.roc_points(
        _read_predictions(spark, data_dir), LABEL, _RUN_KEY, n_steps=100
    )
    return points.withColumnRenamed("step", "threshold_pct")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall for loan defaults at thresholds from 0 to 100 percent."""
    points = metrics.precision_recall_points(
        _read_predictions(spark, data_dir), LABEL, _RUN_KEY, n_steps=100
    )
    return points.withColumnRenamed("step", "threshold_pct")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's clipped log loss, from its 0/1 predictions and from its scores."""
    return metrics.clipped_log_loss(_read_predictions(spark, data_dir), LABEL, _RUN_KEY)


def metrics_by_segment(
    spark: SparkSession, data_dir: str, segment: str = "file_depth"
) -> DataFrame:
    """Compute each run's default rate, accuracy and F1, segmented by a credit bureau feature."""
    segments = read_table(spark, data_dir, "bureau_features").select(KEY, segment)
    predictions = lookup_join(
        _read_binary_predictions(spark, data_dir), segments, [KEY]
    )
    default_rate = ((col("tp") + col("fn")) / col("n_rows")).alias("default_rate")
    summary = metrics.binary_summary(predictions, LABEL, [*_RUN_KEY, segment])
    return summary.select(
        "run_id", segment, "n_rows", default_rate, "accuracy", "f1_score"
    )


def stream_running_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's accuracy and F1 from a stream of labelled predictions."""
    workspace = Workspace(spark, work_dir)
    table = workspace.table("running_metrics", fullest_metrics)
    predictions = stream_table(spark, data_dir, "holdout_predictions")
    track_metrics(
        predictions, LABEL, table, workspace.checkpoint("running_metrics")
    ).awaitTermination()
    return table.read().select("run_id", *_CONFUSION_COLUMNS, "accuracy", "f1_score")


def log_evaluation_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each run's holdout accuracy and F1 into the run log, and return all metrics with their merge action."""
    workspace = Workspace(spark, work_dir)
    run_log = workspace.runs
    run_log.append(read_table(spark, data_dir, "experiment_runs"))
    old_metrics = run_log.read().select("run_id", col("metrics").alias("old_metrics"))

    metrics_map = create_map(
        lit("acc_score"), "accuracy", lit("f1_score"), "f1_score"
    ).alias("metrics")
    summary = metrics.binary_summary(
        _read_binary_predictions(spark, data_dir), LABEL, _RUN_KEY
    )
    new_metrics = materialize(summary.select("run_id", "n_rows", metrics_map))
    unknown_runs = new_metrics.join(old_metrics, "run_id", "left_anti").withColumn(
        "reason", lit("unknown_run")
    )
    workspace.quarantine("run_metrics").overwrite(unknown_runs)
    run_log.set_metrics(new_metrics)

    metric_name = col("metric_name")
    action = when(map_contains_key("old_metrics", metric_name), "updated").otherwise(
        "inserted"
    )
    changes = new_metrics.withColumnRenamed("metrics", "new_metrics").join(
        old_metrics, "run_id"
    )
    return (
        run_log.read()
        .join(changes, "run_id", "left")
        .select("*", explode("metrics").alias("metric_name", "metric_value"))
        .withColumn(
            "merge_action",
            when(map_contains_key("new_metrics", metric_name), action).otherwise(
                "kept"
            ),
        )
        .select("run_id", "metric_name", "metric_value", "merge_action")
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def _read_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(
        metrics.is_binary(LABEL, "prediction")
    )

"""Autologging: fit a model and log its parameters, metrics and artifacts in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskflow.models.forest import Forest, ForestSettings
from riskflow.models.linear import LogisticSettings
from riskflow.models.packaged import PackagedModel
from riskflow.models.training import Trainer
from riskflow.operators import metrics
from riskflow.session import materialize
from riskflow.sources.csv_files import read_report
from riskflow.stores.run_log import Run


def fit_and_log(
    run: Run, trainer: Trainer, settings: LogisticSettings | ForestSettings
) -> PackagedModel:
    """Fit a model and log it with its hyperparameters, training metrics and evaluation curves.

    The metrics and curves are in-sample, so their names are prefixed with ``training_``.
    """
    model = trainer.fit(settings)
    label = trainer.label
    run.log_model(model, trainer.input_example())
    scored_df = materialize(
        model.score(trainer.train).select(
            label, "prediction", col("probability").alias("score")
        )
    )
    summary = trainer.summarise(scored_df)
    weighted_metrics = metrics.class_weighted_metrics(scored_df, label).first()
    run.log_metrics(
        training_rows=summary.n_rows,
        training_accuracy=summary.accuracy,
        training_precision=weighted_metrics.weighted_precision,
        training_recall=weighted_metrics.weighted_recall,
        training_f1=weighted_metrics.weighted_f1,
        training_log_loss=metrics.clipped_log_loss(scored_df, label)
        .first()
        .log_loss_score,
        training_roc_auc=metrics.exact_roc_area(scored_df, label).first().roc_auc,
    )
    run.log_table(
        metrics.confusion_matrix(scored_df, label),
        "training_confusion_matrix",
        [label, "prediction"],
    )
    run.log_table(metrics.roc_points(scored_df, label), "training_roc_curve", ["step"])
    run.log_table(
        metrics.precision_recall_points(scored_df, label),
        "training_precision_recall_curve",
        ["step"],
    )
    if isinstance(model.predictor, Forest):
        log_importances(run, model.predictor)
    return model


def log_importances(run: Run, forest: Forest) -> DataFrame:
    """Log a forest's ranked feature importances to the run and return them as read from the saved artifact."""
    importances_df = forest.importances()
    path = run.log_table(importances_df, "feature_importances", ["importance_rank"])
    return read_report(run.spark, path, importances_df.schema.toDDL())

"""Job registry. Each job takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist data also take a ``work_dir``. Rerunning with the same directory resumes or updates the
stored output; the default is a new directory under the session's shared directory. The ``*_sql`` module
next to a job module is a plain SQL reference implementation that the tests compare results against.
"""

from riskflow.plans import (
    end_to_end,
    evaluation,
    ingestion,
    promotion,
    registry,
    scoring,
    serving,
    tracking,
    tuning,
)

_ORDERED_JOBS = (
    ingestion.csv_to_versioned_table,
    ingestion.csv_typed_load,
    ingestion.csv_rejected_lines,
    ingestion.stream_csv_ingest,
    ingestion.rows_to_json_records,
    promotion.hook_create_and_fire,
    promotion.evaluate_and_promote,
    end_to_end.csv_to_scores_end_to_end,
    scoring.score_linear_batch,
    scoring.score_forest_batch,
    scoring.score_by_key,
    scoring.score_production_model,
    scoring.compare_model_versions,
    scoring.saved_forest_importances,
    scoring.linear_attributions,
    scoring.forest_attributions,
    scoring.attribution_ranking,
    evaluation.confusion_counts,
    evaluation.binary_metrics,
    evaluation.weighted_f1,
    evaluation.class_precision_recall,
    evaluation.roc_auc,
    evaluation.roc_auc_approx,
    evaluation.roc_curve,
    evaluation.precision_recall_curve,
    evaluation.log_loss,
    evaluation.metrics_by_segment,
    evaluation.stream_running_metrics,
    evaluation.log_evaluation_metrics,
    tracking.run_log_append,
    tracking.experiment_run_listing,
    tracking.latest_run_metrics,
    tracking.latest_run_artifacts,
    tracking.run_comparison_wide,
    tracking.run_config_json,
    tracking.experiment_leaderboard,
    tracking.nested_run_rollup,
    tracking.run_tree_roots,
    tuning.search_space_draws,
    tuning.best_trial_per_search,
    tuning.parameter_effects,
    tuning.guided_search_proposals,
    registry.registry_state,
    registry.latest_model_version,
    registry.stage_intervals,
    registry.unarchived_deletes,
    registry.version_run_metrics,
    registry.promotion_metric_changes,
    registry.register_pending_runs,
    registry.stream_version_stage,
    registry.stream_stage_triggers,
    serving.loan_request_payloads,
    serving.signature_align,
    serving.signature_violations,
    serving.stream_score_requests,
    serving.resolve_model_references,
    serving.request_served_versions,
    serving.request_retry_outcomes,
    serving.request_feature_drift,
    serving.stream_request_volume,
)

JOBS = {job.__name__: job for job in _ORDERED_JOBS}

"""Reference SQL for the run log jobs (DuckDB dialect)."""

_LATEST_RUNS = """
SELECT * FROM experiment_runs
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) = 1
"""
_LOSS = "coalesce(metrics['Log_loss'], metrics['log_loss'], metrics['loss'])"

RUN_LOG_APPEND = """
SELECT experiment_id, count(*) AS n_runs, count(*) FILTER (status = 'FINISHED') AS n_finished,
       count(parent_run_id) AS n_nested,
       sum(coalesce(cardinality(params), 0))::BIGINT AS n_params,
       sum(coalesce(cardinality(metrics), 0))::BIGINT AS n_metrics,
       sum(coalesce(len(artifacts), 0))::BIGINT AS n_artifacts,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM experiment_runs WHERE end_time IS NOT NULL GROUP BY experiment_id
"""

EXPERIMENT_RUN_LISTING = """
SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id) AS list_position,
       run_name, status, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       coalesce(cardinality(params), 0)::INT AS n_params, coalesce(cardinality(metrics), 0)::INT AS n_metrics
FROM experiment_runs WHERE experiment_id = '7100000000'
"""

LATEST_RUN_METRICS = f"""
SELECT experiment_id, metric_name, run_id, start_time, metric_value
FROM ({_LATEST_RUNS}) LEFT JOIN (
    SELECT run_id, unnest(map_keys(metrics)) AS metric_name, unnest(map_values(metrics)) AS metric_value
    FROM experiment_runs
) USING (run_id)
"""

LATEST_RUN_ARTIFACTS = f"""
SELECT experiment_id, artifact_path, run_id, artifact_uri || '/' || artifact_path AS full_uri,
       'runs:/' || run_id || '/' || regexp_extract(artifact_path, '^[^/]*') AS run_reference
FROM ({_LATEST_RUNS}) LEFT JOIN (
    SELECT DISTINCT * FROM (SELECT run_id, unnest(artifacts) AS artifact_path FROM experiment_runs)
    WHERE artifact_path IS NOT NULL
) USING (run_id)
"""

RUN_COMPARISON_WIDE = f"""
SELECT run_id, experiment_id, parent_run_id, run_name,
       coalesce(metrics['acc_score'], metrics['score'], metrics['score_model_1'], metrics['score_model_2'])
       AS accuracy,
       metrics['f1_score'] AS f1_score, metrics['f1'] AS weighted_f1,
       metrics['auc_roc_score'] AS auc_roc_score, {_LOSS} AS log_loss
FROM experiment_runs
"""

EXPERIMENT_LEADERBOARD = """
SELECT experiment_id,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY metrics['f1_score'] DESC, start_time, run_id))::INT
       AS place,
       run_id, run_name, metrics['f1_score'] AS f1_score, count(*) OVER (PARTITION BY experiment_id) AS n_competing
FROM experiment_runs WHERE status = 'FINISHED' AND isfinite(metrics['f1_score'])
QUALIFY place <= 3
"""

NESTED_RUN_ROLLUP = f"""
SELECT parent.run_id, parent.experiment_id, parent.run_name, count(*) AS n_children,
       count(*) FILTER (child.status = 'FAILED') AS n_failed,
       min(loss) FILTER (isfinite(loss)) AS min_loss, avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       max(child.end_time) AS last_child_end
FROM experiment_runs parent
JOIN (SELECT *, {_LOSS} AS loss FROM experiment_runs) child ON child.parent_run_id = parent.run_id
GROUP BY ALL
"""

RUN_TREE_ROOTS = """
WITH RECURSIVE descent AS (
    SELECT run_id, run_id AS root_run_id, 0 AS nesting_depth, parent_run_id IS NOT NULL AS is_orphaned
    FROM experiment_runs run
    WHERE NOT EXISTS (SELECT 1 FROM experiment_runs parent WHERE parent.run_id = run.parent_run_id)
    UNION ALL
    SELECT child.run_id, root_run_id, nesting_depth + 1, is_orphaned
    FROM descent JOIN experiment_runs child ON child.parent_run_id = descent.run_id
)
SELECT run_id, root_run_id, nesting_depth, is_orphaned, tree_size
FROM experiment_runs
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_run_id) AS tree_size FROM descent) USING (run_id)
"""

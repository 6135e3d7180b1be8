"""Reference SQL for the hyperparameter search analysis jobs (DuckDB dialect)."""

_PARAM_NAMES = ("n_estimators", "max_depth", "min_samples_leaf", "min_samples_split")
_PARAM_COLUMNS = ", ".join(
    rf"nullif(regexp_extract(params['{name}'], '^([0-9]{{1,9}})(\.[0-9]+)?$', 1), '')::INT AS {name}"
    for name in _PARAM_NAMES
)
_TRIALS = f"""
SELECT parent_run_id, run_id, start_time, metrics['loss'] AS loss, {_PARAM_COLUMNS}
FROM experiment_runs WHERE parent_run_id IS NOT NULL AND status = 'FINISHED' AND isfinite(metrics['loss'])
"""

BEST_TRIAL_PER_SEARCH = f"""
SELECT parent_run_id, count(*) OVER (PARTITION BY parent_run_id) AS n_trials, run_id, loss, {", ".join(_PARAM_NAMES)}
FROM ({_TRIALS})
QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY loss, start_time, run_id) = 1
"""

PARAMETER_EFFECTS = f"""
SELECT param_name, param_value, count(*) AS n_trials, avg(loss) AS mean_loss, avg(gap) AS mean_gap,
       count(*) FILTER (gap = 0) AS n_best
FROM (
    UNPIVOT (SELECT *, loss - min(loss) OVER (PARTITION BY parent_run_id) AS gap FROM ({_TRIALS}))
    ON {", ".join(_PARAM_NAMES)} INTO NAME param_name VALUE param_value
)
GROUP BY param_name, param_value
"""

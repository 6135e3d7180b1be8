"""Reference SQL (DuckDB dialect) for the expected output of the evaluation jobs."""

_BINARY_PREDICTIONS = "SELECT * FROM holdout_predictions WHERE loan_status IN (0, 1) AND prediction IN (0, 1)"
_NON_NULL_PREDICTIONS = "SELECT * FROM holdout_predictions WHERE loan_status IS NOT NULL AND prediction IS NOT NULL"
# Check for NaN explicitly: Parquet statistics exclude NaN, so DuckDB may skip the range check as always true.
_IS_SCORED = "loan_status IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"
_SCORED_PREDICTIONS = f"SELECT * FROM holdout_predictions WHERE {_IS_SCORED}"

_CONFUSION_AGGREGATES = """
    count(*) FILTER (loan_status = 1 AND prediction = 1) AS tp,
    count(*) FILTER (loan_status = 0 AND prediction = 1) AS fp,
    count(*) FILTER (loan_status = 1 AND prediction = 0) AS fn,
    count(*) FILTER (loan_status = 0 AND prediction = 0) AS tn,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
"""

CONFUSION_COUNTS = f"""
SELECT run_id, loan_status, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, loan_status) AS label_share
FROM ({_NON_NULL_PREDICTIONS}) GROUP BY run_id, loan_status, prediction
"""

BINARY_METRICS = f"""
SELECT run_id, tp + fp + fn + tn AS n_rows, tp, fp, fn, tn, accuracy, f1_score,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_roc_score
FROM (SELECT run_id, {_CONFUSION_AGGREGATES} FROM holdout_predictions GROUP BY run_id)
"""

WEIGHTED_F1 = f"""
WITH counted AS ({_NON_NULL_PREDICTIONS}),
labelled AS (
    SELECT run_id, loan_status AS class, count(*) AS support, count(*) FILTER (prediction = loan_status) AS hits
    FROM counted GROUP BY ALL
),
predicted AS (SELECT run_id, prediction AS class, count(*) AS guesses FROM counted GROUP BY ALL)
SELECT run_id, sum(support)::BIGINT AS n_rows, count(*) AS n_classes,
       sum(support * 2 * hits / (support + coalesce(guesses, 0))) / sum(support) AS weighted_f1
FROM labelled LEFT JOIN predicted USING (run_id, class) GROUP BY run_id
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT run_id, loan_status, rank() OVER (PARTITION BY run_id ORDER BY score)
           + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS middle_rank
    FROM ({_SCORED_PREDICTIONS})
)
SELECT run_id, count(*) FILTER (loan_status = 1) AS n_positive, count(*) FILTER (loan_status = 0) AS n_negative,
       (sum(middle_rank) FILTER (loan_status = 1) - n_positive * (n_positive + 1) / 2)
       / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (SELECT DISTINCT run_id FROM holdout_predictions) LEFT JOIN ranked USING (run_id) GROUP BY run_id
"""

ROC_CURVE = f"""
SELECT run_id, threshold_pct::INT AS threshold_pct,
       count(*) FILTER (loan_status = 1 AND score >= threshold_pct / 100) AS tp,
       count(*) FILTER (loan_status = 0 AND score >= threshold_pct / 100) AS fp,
       tp / nullif(count(*) FILTER (loan_status = 1), 0) AS true_positive_rate,
       fp / nullif(count(*) FILTER (loan_status = 0), 0) AS false_positive_rate
FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM ({_SCORED_PREDICTIONS})) GROUP BY run_id, threshold_pct
"""

PRECISION_RECALL_CURVE = f"""
SELECT run_id, threshold_pct::INT AS threshold_pct, count(*) FILTER (flagged) AS n_flagged,
       avg(loan_status) FILTER (flagged) AS precision, avg(flagged::INT) FILTER (loan_status = 1) AS recall
FROM (SELECT *, score >= threshold_pct / 100 AS flagged
      FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM ({_SCORED_PREDICTIONS})))
GROUP BY run_id, threshold_pct
"""

CLASS_PRECISION_RECALL = f"""
SELECT run_id, class_label,
       count(*) FILTER (loan_status = class_label) AS n_labelled,
       count(*) FILTER (prediction = class_label) AS n_predicted,
       coalesce(avg((loan_status = prediction)::INT) FILTER (prediction = class_label), 0) AS precision,
       coalesce(avg((loan_status = prediction)::INT) FILTER (loan_status = class_label), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (SELECT *, unnest(list_distinct([loan_status, prediction])) AS class_label FROM ({_NON_NULL_PREDICTIONS}))
GROUP BY run_id, class_label
"""

LOG_LOSS = f"""
SELECT run_id, count(hard) AS n_hard, avg(hard) AS log_loss_hard,
       count(soft) AS n_scored, avg(soft) AS log_loss_score
FROM (
    SELECT run_id,
           CASE WHEN loan_status IN (0, 1) AND prediction IN (0, 1)
                THEN if(loan_status = prediction, 0, -ln(1e-15)) END AS hard,
           CASE WHEN {_IS_SCORED}
                THEN -ln(greatest(if(loan_status = 1, score, 1 - score), 1e-15)) END AS soft
    FROM holdout_predictions
)
GROUP BY run_id
"""

METRICS_BY_SEGMENT = f"""
SELECT run_id, file_depth, n_rows, default_rate, accuracy, f1_score
FROM (
    SELECT run_id, file_depth, count(*) AS n_rows, avg(loan_status) AS default_rate, {_CONFUSION_AGGREGATES}
    FROM ({_BINARY_PREDICTIONS}) LEFT JOIN bureau_features USING (member_id) GROUP BY run_id, file_depth
)
"""

STREAM_RUNNING_METRICS = f"SELECT run_id, {_CONFUSION_AGGREGATES} FROM ({_BINARY_PREDICTIONS}) GROUP BY run_id"

LOG_EVALUATION_METRICS = f"""
WITH logged AS (
    SELECT run_id, unnest(map_keys(metrics)) AS metric_name, unnest(map_values(metrics)) AS old, true AS existed
    FROM experiment_runs
),
evaluated AS (
    SELECT run_id, unnest(['acc_score', 'f1_score']) AS metric_name, unnest([accuracy, f1_score]) AS new
    FROM ({STREAM_RUNNING_METRICS}) SEMI JOIN experiment_runs USING (run_id)
)
SELECT run_id, metric_name, coalesce(new, old) AS metric_value,
       CASE WHEN new IS NULL THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS merge_action
FROM logged FULL JOIN evaluated USING (run_id, metric_name)
"""

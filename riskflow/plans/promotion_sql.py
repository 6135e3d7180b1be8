"""Reference SQL (DuckDB dialect) for the expected output of the champion/challenger promotion job."""

from riskflow.plans.registry_sql import REGISTRY_STATE
from riskflow.plans.scoring_sql import with_linear_scores

EVALUATE_AND_PROMOTE = f"""
WITH versions AS MATERIALIZED (
    SELECT model_version, stage, 'models:/default-risk-lr/' || model_version AS model_uri
    FROM ({REGISTRY_STATE}) WHERE model_name = 'default-risk-lr' AND NOT is_deleted
),
competitors AS (
    SELECT * FROM versions SEMI JOIN linear_models USING (model_uri) WHERE stage IN ('Staging', 'Production')
),
answers AS (
    SELECT * FROM (
        {with_linear_scores("SELECT * FROM loans WHERE loan_status IN (0, 1)")}
        SELECT row_no, model_uri, prediction = loan_status AS is_right FROM scores JOIN numbered USING (row_no)
    ) SEMI JOIN competitors USING (model_uri)
    QUALIFY bool_and(is_right IS NOT NULL) OVER (PARTITION BY row_no)
),
results AS (
    SELECT model_version, count(row_no) AS n_rows, count(*) FILTER (is_right) AS n_correct
    FROM competitors LEFT JOIN answers USING (model_uri) GROUP BY model_version
),
outcome AS (
    SELECT arg_max(model_version, (n_correct, length(model_version), model_version)) AS winner
    FROM results WHERE n_rows > 0
)
SELECT model_version, stage AS stage_before, n_rows, n_correct,
       CASE WHEN model_version = winner THEN 'Production'
            WHEN winner IS NOT NULL AND stage = 'Production' THEN 'Archived'
            ELSE stage END AS stage_after
FROM versions LEFT JOIN results USING (model_version), outcome
"""

"""Reference SQL for the scoring jobs (DuckDB dialect)."""

from riskflow.plans.loans_sql import FEATURE_LIST, IS_COMPLETE, UNIQUE_KEY_LOANS
from riskflow.plans.registry_sql import LATEST_MODEL_VERSION
from riskflow.schemas import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_LINEAR_URI_LITERAL = "'models:/default-risk-lr/1'"
_NUMERIC_VALUE = f"CASE feature {' '.join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in NUMERIC_FEATURES)} END"
_TEXT_VALUE = f"CASE feature {' '.join(f"WHEN '{name}' THEN {name}" for name in TEXT_FEATURES)} END"


def with_linear_scores(source_query: str) -> str:
    """Build the CTEs that score ``source_query`` with every linear model.

    ``terms`` has one row per source row, model and feature; ``scores`` has one per source row and model.
    """
    return f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({source_query})),
    inputs AS (SELECT model_uri, intercept, unnest(inputs, max_depth := 2) FROM linear_models),
    terms AS (
        SELECT row_no, model_uri, intercept, feature, weight,
               if(isfinite({_NUMERIC_VALUE}), {_NUMERIC_VALUE}, list_position(categories, {_TEXT_VALUE}) - 1) AS value
        FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM numbered) JOIN inputs USING (feature)
    ),
    scores AS (
        SELECT row_no, model_uri, if(count(value) = count(*), any_value(intercept) + sum(weight * value), NULL) AS z,
               1 / (1 + exp(-z)) AS probability, (z > 0)::INT AS prediction
        FROM terms GROUP BY row_no, model_uri
    ),
    attributions AS (
        SELECT *, weight * avg(value) OVER (PARTITION BY model_uri, feature) AS mean_part,
               weight * value - mean_part AS attribution
        FROM terms JOIN scores USING (row_no, model_uri) WHERE z IS NOT NULL
    )
    """


_SCORED_LOANS = with_linear_scores("SELECT * FROM loans")

SCORE_LINEAR_BATCH = f"""{_SCORED_LOANS}
SELECT member_id, loan_status, probability, prediction
FROM numbered LEFT JOIN (SELECT * FROM scores WHERE model_uri = {_LINEAR_URI_LITERAL}) USING (row_no)
"""

SCORE_BY_KEY = f"""{with_linear_scores(UNIQUE_KEY_LOANS)}
SELECT member_id, row_no IS NOT NULL AS found, {FEATURE_LIST}, probability, prediction
FROM bureau_features LEFT JOIN numbered USING (member_id)
LEFT JOIN (SELECT * FROM scores WHERE model_uri = {_LINEAR_URI_LITERAL}) USING (row_no)
"""

SCORE_PRODUCTION_MODEL = f"""{_SCORED_LOANS}
SELECT member_id, production_version AS model_version, probability, prediction
FROM ({LATEST_MODEL_VERSION}) JOIN scores ON model_uri = 'models:/default-risk-lr/' || production_version
JOIN numbered USING (row_no)
WHERE model_name = 'default-risk-lr'
"""

COMPARE_MODEL_VERSIONS = f"""{_SCORED_LOANS}
SELECT model_uri, count(prediction) AS n_scored, count(*) - count(prediction) AS n_skipped,
       avg((prediction = loan_status)::INT) AS accuracy,
       coalesce(2 * sum(prediction * loan_status) / nullif(sum(prediction + loan_status), 0), 0) AS f1_score,
       count(*) FILTER (prediction <> champion) AS n_flipped
FROM scores JOIN numbered USING (row_no)
LEFT JOIN (SELECT row_no, prediction AS champion FROM scores WHERE model_uri = {_LINEAR_URI_LITERAL}) USING (row_no)
WHERE loan_status IN (0, 1) GROUP BY model_uri
"""

LINEAR_ATTRIBUTIONS = f"""{_SCORED_LOANS}
SELECT member_id, feature, attribution, intercept + sum(mean_part) OVER (PARTITION BY row_no) AS base_value
FROM attributions JOIN numbered USING (row_no) WHERE model_uri = {_LINEAR_URI_LITERAL}
"""

ATTRIBUTION_RANKING = f"""{_SCORED_LOANS}
SELECT model_uri, feature, count(*) AS n_rows, avg(abs(attribution)) AS mean_abs_attribution,
       (row_number() OVER (PARTITION BY model_uri ORDER BY mean_abs_attribution DESC, feature))::INT AS feature_rank
FROM attributions GROUP BY model_uri, feature
"""

_NODES_CTE = """
nodes AS MATERIALIZED (
    SELECT model_uri, tree_id, unnest(range(len(nodes)))::INT AS node, unnest(nodes, max_depth := 2)
    FROM forest_trees
)
"""

SCORE_FOREST_BATCH = f"""
WITH RECURSIVE {_NODES_CTE},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, member_id, {FEATURE_LIST}, {IS_COMPLETE} AS is_complete FROM loans
),
walk AS (
    SELECT row_no, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node FROM numbered
    UNION ALL
    SELECT row_no, tree_id, if({_NUMERIC_VALUE} <= threshold OR list_contains(categories, {_TEXT_VALUE}), left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN numbered USING (row_no) WHERE feature IS NOT NULL
)
SELECT model_uri, member_id, if(is_complete, avg(n1 / (n0 + n1)), NULL) AS probability,
       (probability > 0.5)::INT AS prediction
FROM walk JOIN nodes USING (tree_id, node) JOIN numbered USING (row_no) WHERE feature IS NULL
GROUP BY model_uri, row_no, member_id, is_complete
"""

SAVED_FOREST_IMPORTANCES = f"""
WITH {_NODES_CTE},
impurities AS (SELECT *, 2 * n0 * n1 / (n0 + n1) AS impurity FROM nodes),
splits AS (
    SELECT p.model_uri, p.tree_id, p.feature, p.impurity - l.impurity - r.impurity AS gain
    FROM impurities p
    JOIN impurities l ON l.tree_id = p.tree_id AND l.node = p.left_node
    JOIN impurities r ON r.tree_id = p.tree_id AND r.node = p.right_node
),
useful AS (
    SELECT tree_id, sum(gain) AS total, count(*) OVER (PARTITION BY model_uri) AS n_trees
    FROM splits GROUP BY model_uri, tree_id HAVING total > 0
),
shares AS (
    SELECT model_uri, feature, sum(gain / total / n_trees) AS share
    FROM splits JOIN useful USING (tree_id) GROUP BY ALL
)
SELECT model_uri, feature, coalesce(share, 0) AS importance,
       (row_number() OVER (PARTITION BY model_uri ORDER BY importance DESC, feature))::INT AS importance_rank
FROM (SELECT DISTINCT model_uri, unnest({list(FEATURES)}) AS feature FROM forest_trees)
LEFT JOIN shares USING (model_uri, feature)
"""

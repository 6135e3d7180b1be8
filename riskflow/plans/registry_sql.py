"""Reference SQL (DuckDB dialect) for the expected output of the registry jobs, using sequential event replay."""

# ``trace`` holds the state of every version of a model after each of that model's events.
REPLAY_CTE = """
WITH RECURSIVE feed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY event_ts, event_id) AS step
    FROM (SELECT DISTINCT * FROM registry_events)
),
trace AS (
    SELECT DISTINCT model_name, 0::BIGINT AS step, model_version, false AS was_live, NULL::VARCHAR AS old_stage,
           false AS is_live, NULL::VARCHAR AS stage, NULL::BIGINT AS created_in, NULL::VARCHAR AS description
    FROM feed WHERE model_version IS NOT NULL
    UNION ALL
    SELECT model_name, step, model_version, is_live, stage,
           creates OR (is_live AND event_type <> 'REGISTERED_MODEL_DELETED'
                       AND NOT (is_own AND event_type = 'MODEL_VERSION_DELETED')),
           CASE WHEN creates THEN 'None'
                WHEN moves AND is_own THEN to_stage
                WHEN moves AND archive_existing AND is_live AND stage = to_stage THEN 'Archived'
                ELSE stage END,
           if(creates, step, created_in),
           CASE WHEN creates THEN NULL
                WHEN is_own AND is_live AND event_type = 'MODEL_VERSION_DESCRIBED' THEN new_description
                ELSE description END
    FROM (
        SELECT t.* REPLACE (e.step AS step), e.event_type, e.to_stage, e.archive_existing,
               e.description AS new_description, e.model_version IS NOT DISTINCT FROM t.model_version AS is_own,
               is_own AND e.event_type = 'MODEL_VERSION_CREATED' AS creates,
               e.event_type = 'MODEL_VERSION_TRANSITIONED_STAGE' AND e.to_stage IS NOT NULL
               AND bool_or(is_own AND t.is_live) OVER (PARTITION BY t.model_name) AS moves
        FROM trace t JOIN feed e ON e.model_name = t.model_name AND e.step = t.step + 1
    )
),
states AS MATERIALIZED (
    SELECT t.*, e.event_id, e.event_ts, e.event_type, c.event_ts AS created_at, c.source_uri,
           nullif(regexp_extract(c.source_uri, '^runs:/([^/]+)/', 1), '') AS run_id,
           (length(t.model_version), t.model_version) AS version_order,
           t.step = max(t.step) OVER (PARTITION BY t.model_name) AS is_final
    FROM trace t
    JOIN feed e ON e.model_name = t.model_name AND e.step = t.step
    JOIN feed c ON c.model_name = t.model_name AND c.step = t.created_in
),
live AS (SELECT * FROM states WHERE is_final AND is_live)
"""

REGISTRY_STATE = f"""{REPLAY_CTE}
SELECT model_name, model_version, created_at, source_uri, stage, description, NOT is_live AS is_deleted
FROM states WHERE is_final
"""

LATEST_MODEL_VERSION = f"""{REPLAY_CTE}
SELECT model_name, count(*) AS n_versions, arg_max(model_version, version_order) AS latest_version,
       arg_max(model_version, version_order) FILTER (stage = 'Production') AS production_version,
       arg_max(model_version, version_order) FILTER (stage = 'Staging') AS staging_version,
       (SELECT if(event_type = 'REGISTERED_MODEL_DESCRIBED', description, NULL) FROM feed
        WHERE feed.model_name = live.model_name
          AND event_type IN ('REGISTERED_MODEL_DESCRIBED', 'REGISTERED_MODEL_DELETED')
        ORDER BY step DESC LIMIT 1) AS description
FROM live GROUP BY model_name
"""

STAGE_INTERVALS = f"""{REPLAY_CTE}
SELECT model_name, model_version, event_id AS from_event_id, stage, event_ts AS valid_from,
       lead(event_ts) OVER (PARTITION BY model_name, model_version ORDER BY step) AS valid_to
FROM states WHERE step = created_in OR stage <> old_stage OR was_live <> is_live
QUALIFY is_live
"""

UNARCHIVED_DELETES = f"""{REPLAY_CTE}
SELECT event_id, model_version, model_name, event_type, event_ts, stage
FROM states WHERE was_live AND NOT is_live AND stage <> 'Archived'
"""

VERSION_RUN_METRICS = f"""{REPLAY_CTE}
SELECT model_name, model_version, 'models:/' || model_name || '/' || model_version AS model_uri, stage, run_id,
       experiment_id, metrics['acc_score'] AS acc_score, metrics['f1_score'] AS f1_score
FROM live LEFT JOIN experiment_runs USING (run_id)
"""

PROMOTION_METRIC_CHANGES = f"""{REPLAY_CTE}
SELECT event_id, model_name, model_version,
       if(isfinite(metrics['acc_score']), metrics['acc_score'], NULL) AS acc_score,
       lag(model_version) OVER in_order AS previous_version, lag(acc_score) OVER in_order AS previous_acc_score,
       acc_score < previous_acc_score AS is_worse
FROM states LEFT JOIN experiment_runs USING (run_id)
WHERE stage = 'Production' AND old_stage <> 'Production'
WINDOW in_order AS (PARTITION BY model_name ORDER BY step)
"""

REGISTER_PENDING_RUNS = """
WITH creations AS (SELECT * FROM registry_events WHERE event_type = 'MODEL_VERSION_CREATED'),
pending AS (
    SELECT run_id, end_time, registered_model_name AS model_name FROM experiment_runs
    WHERE status = 'FINISHED' AND registered_model_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM creations
        WHERE creations.model_name = registered_model_name AND starts_with(source_uri, 'runs:/' || run_id || '/'))
),
bases AS (
    SELECT model_name, max(try_cast(model_version AS BIGINT)) AS base FROM creations
    WHERE regexp_full_match(model_version, '[0-9]{1,18}') GROUP BY model_name
)
SELECT run_id, model_name,
       (coalesce(base, 0) + row_number() OVER (PARTITION BY model_name ORDER BY end_time NULLS LAST, run_id))::VARCHAR
       AS model_version,
       'models:/' || model_name || '/' || model_version AS model_uri
FROM pending LEFT JOIN bases USING (model_name)
"""

STREAM_VERSION_STAGE = """
SELECT model_name, model_version,
       CASE event_type WHEN 'MODEL_VERSION_CREATED' THEN 'None' WHEN 'MODEL_VERSION_DELETED' THEN 'Deleted'
                       WHEN 'MODEL_VERSION_TRANSITIONED_STAGE' THEN to_stage END AS stage,
       event_id, event_ts
FROM registry_events WHERE model_version IS NOT NULL AND stage IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY event_ts DESC, event_id DESC) = 1
"""

STREAM_STAGE_TRIGGERS = """
SELECT DISTINCT event_id, hook_id, model_name, model_version, to_stage, event_ts, job_spec.job_id
FROM registry_events JOIN registry_hooks USING (model_name)
WHERE event_type = 'MODEL_VERSION_TRANSITIONED_STAGE' AND list_contains(event_types, event_type)
  AND lower(status) = 'active' AND created_at <= event_ts
"""

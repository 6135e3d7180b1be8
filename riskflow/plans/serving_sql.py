"""Reference SQL for the scoring gateway jobs (DuckDB dialect)."""

from riskflow.plans.registry_sql import REPLAY_CTE, STAGE_INTERVALS
from riskflow.schemas import FEATURE_TYPES, FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_TYPES = {"int": _INTEGER_TYPES, "double": _NUMBER_TYPES, "string": "('VARCHAR')"}

REQUEST_RECORDS_CTE = """
WITH attempts AS MATERIALIZED (
    SELECT * EXCLUDE (payload), if(json_valid(payload), payload, NULL) -> 'dataframe_records' AS elements
    FROM (SELECT DISTINCT * FROM score_requests WHERE http_status = 200)
),
elements AS MATERIALIZED (
    SELECT attempt_id, request_id, model_uri, unnest(range(json_array_length(elements)::INT))::INT AS record_no,
           unnest(elements ->> '$[*]') AS text
    FROM attempts WHERE json_type(elements) = 'ARRAY'
),
records AS MATERIALIZED (
    SELECT * EXCLUDE (text),
           CASE WHEN NOT json_valid(text) THEN NULL WHEN json_type(text) = 'OBJECT' THEN text END AS record
    FROM elements
),
terms AS (
    SELECT attempt_id, record_no, intercept, term.*,
           coalesce(json_type(record -> term.feature), 'NULL') AS kind, record ->> term.feature AS given
    FROM (SELECT *, unnest(inputs) AS term FROM records JOIN linear_models USING (model_uri))
)
"""
_TYPED_COLUMNS = ", ".join(
    f"if(json_type(record -> '{name}') IN {_JSON_TYPES[dtype]}, try_cast(record ->> '{name}' AS {dtype}), NULL)"
    f" AS {name}"
    for name, dtype in FEATURE_TYPES.items()
)

SIGNATURE_ALIGN = f"""{REQUEST_RECORDS_CTE}
SELECT * FROM (SELECT attempt_id, record_no, {_TYPED_COLUMNS} FROM records)
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
"""

SIGNATURE_VIOLATIONS = f"""{REQUEST_RECORDS_CTE}
SELECT attempt_id, NULL::INT AS record_no, NULL::VARCHAR AS feature, 'bad_payload' AS violation
FROM attempts SEMI JOIN linear_models USING (model_uri) WHERE json_type(elements) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT attempt_id, record_no, NULL, 'not_an_object'
FROM records SEMI JOIN linear_models USING (model_uri) WHERE record IS NULL
UNION ALL
SELECT attempt_id, record_no, feature,
       CASE WHEN kind = 'NULL' THEN 'missing'
            WHEN NOT CASE data_type WHEN 'string' THEN kind = 'VARCHAR' WHEN 'double' THEN kind IN {_NUMBER_TYPES}
                                    ELSE kind IN {_INTEGER_TYPES} END THEN 'wrong_type'
            WHEN NOT list_contains(categories, given) THEN 'unseen_category' END AS violation
FROM terms JOIN records USING (attempt_id, record_no) WHERE record IS NOT NULL AND violation IS NOT NULL
"""

STREAM_SCORE_REQUESTS = f"""{REQUEST_RECORDS_CTE},
weighed AS (
    SELECT *, weight * CASE WHEN data_type = 'string' AND kind = 'VARCHAR' THEN list_position(categories, given) - 1
                            WHEN data_type <> 'string' AND kind IN {_NUMBER_TYPES} THEN given::DOUBLE END AS part
    FROM terms
),
sums AS (
    SELECT attempt_id, record_no, if(count(part) = count(*), any_value(intercept) + sum(part), NULL) AS z,
           if(z IS NULL, 'skipped', 'scored') AS outcome
    FROM weighed GROUP BY attempt_id, record_no
)
SELECT attempt_id, record_no, request_id, coalesce(outcome, 'no_model') AS outcome,
       1 / (1 + exp(-z)) AS probability, (z > 0)::INT AS prediction
FROM records LEFT JOIN sums USING (attempt_id, record_no)
"""

RESOLVE_MODEL_REFERENCES = f"""{REPLAY_CTE},
asked AS (
    SELECT DISTINCT model_uri, string_split(model_uri, '/') AS parts FROM score_requests WHERE model_uri IS NOT NULL
)
SELECT model_uri, model_name, model_version, if(starts_with(model_uri, 'runs:/'), model_uri, source_uri) AS source_uri
FROM asked LEFT JOIN live
  ON len(parts) = 3 AND parts[1] = 'models:' AND parts[2] = model_name
 AND if(regexp_full_match(parts[3], '[0-9]+'), parts[3] = model_version, parts[3] IN ('latest', stage))
QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY version_order DESC) = 1
"""

REQUEST_SERVED_VERSIONS = f"""
SELECT attempt_id, sent_at, call.model_name, call.stage, model_version
FROM (
    SELECT DISTINCT attempt_id, sent_at, split_part(model_uri, '/', 2) AS model_name,
           split_part(model_uri, '/', 3) AS stage
    FROM score_requests
    WHERE http_status = 200 AND regexp_full_match(model_uri, 'models:/[^/]+/(Production|Staging)')
) call
LEFT JOIN ({STAGE_INTERVALS}) stay
  ON stay.model_name = call.model_name AND stay.stage = call.stage
 AND valid_from <= sent_at AND (valid_to IS NULL OR sent_at < valid_to)
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY length(model_version) DESC, model_version DESC) = 1
"""

REQUEST_RETRY_OUTCOMES = """
WITH judged AS (
    SELECT *, count(*) OVER request AS n_attempts,
           (epoch_us(sent_at) - epoch_us(min(sent_at) OVER request)) / 1e6 AS elapsed,
           CASE WHEN http_status = 200 THEN 'ok' WHEN elapsed > 300 THEN 'timeout'
                WHEN http_status IS DISTINCT FROM 503 THEN 'failed' END AS verdict
    FROM (SELECT DISTINCT * FROM score_requests)
    WINDOW request AS (PARTITION BY request_id)
)
SELECT request_id, n_attempts, coalesce(verdict, 'waiting') AS outcome,
       if(verdict IS NULL, NULL, attempt_id) AS deciding_attempt_id,
       if(verdict IS NULL, NULL, elapsed) AS elapsed_seconds
FROM judged
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY verdict IS NULL, sent_at, attempt_id) = 1
"""

STREAM_REQUEST_VOLUME = """
SELECT model_uri, sent_at - to_microseconds(epoch_us(sent_at) % 3600000000) AS hour_start,
       count(*) AS n_attempts, count(*) FILTER (http_status = 200) AS n_accepted,
       count(*) FILTER (http_status = 503) AS n_unavailable, n_attempts - n_accepted - n_unavailable AS n_failed
FROM (SELECT DISTINCT * FROM score_requests) GROUP BY model_uri, hour_start
"""

_BASELINE_VALUES = " UNION ALL ".join(
    [
        f"SELECT '{n}' AS feature, {n}::DOUBLE AS number, NULL::VARCHAR AS word FROM loans"
        for n in NUMERIC_FEATURES
    ]
    + [f"SELECT '{n}', NULL, {n} FROM loans" for n in TEXT_FEATURES]
)

REQUEST_FEATURE_DRIFT = f"""{REQUEST_RECORDS_CTE},
sent AS MATERIALIZED (
    SELECT strftime(timezone('UTC', sent_at), '%Y-%m') AS request_month, feature,
           if(feature IN {NUMERIC_FEATURES} AND json_type(record -> feature) IN {_NUMBER_TYPES},
              try_cast(record ->> feature AS DOUBLE), NULL) AS number,
           if(feature IN {TEXT_FEATURES} AND json_type(record -> feature) = 'VARCHAR', record ->> feature, NULL) AS word
    FROM (SELECT sent_at, record, unnest({list(FEATURES)}) AS feature
          FROM records JOIN attempts USING (attempt_id) WHERE record IS NOT NULL)
),
known AS MATERIALIZED (SELECT * FROM ({_BASELINE_VALUES}) WHERE isfinite(number) OR word IS NOT NULL),
sizes AS (
    SELECT request_month, feature, count(*) AS n_records,
           count(*) FILTER (isfinite(number) OR word IS NOT NULL) AS n_values,
           (SELECT count(*) FROM known WHERE known.feature = sent.feature) AS n_baseline
    FROM sent GROUP BY request_month, feature
),
steps AS (
    SELECT request_month, feature, number, word, sum(share) AS step FROM (
        SELECT request_month, feature, number, word, 1 / n_values AS share
        FROM sent JOIN sizes USING (request_month, feature) WHERE isfinite(number) OR word IS NOT NULL
        UNION ALL
        SELECT request_month, feature, number, word, -1 / n_baseline FROM known JOIN sizes USING (feature)
    ) GROUP BY ALL
),
distances AS (
    SELECT request_month, feature, if(feature IN {TEXT_FEATURES}, sum(abs(step)) / 2, max(abs(gap))) AS distance
    FROM (SELECT *, sum(step) OVER (PARTITION BY request_month, feature ORDER BY number) AS gap FROM steps)
    GROUP BY request_month, feature
)
SELECT sizes.*, if(n_values > 0 AND n_baseline > 0, distance, NULL) AS distance
FROM sizes LEFT JOIN distances USING (request_month, feature)
"""

"""Reference SQL for the versioning jobs (DuckDB dialect)."""

from riskflow.plans.loans_sql import FEATURE_LIST
from riskflow.schemas import FEATURES

_VERSIONS_CTE = f"""
WITH updates AS (
    SELECT *, strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m') AS month
    FROM loan_updates WHERE member_id IS NOT NULL
),
months AS (
    SELECT month AS data_month, (row_number() OVER (ORDER BY month) - 1)::INT AS table_version
    FROM updates GROUP BY month
),
versions AS (
    SELECT table_version, member_id, update_id, updated_at, {FEATURE_LIST}
    FROM months JOIN updates ON month <= data_month
    QUALIFY row_number() OVER (
        PARTITION BY table_version, member_id ORDER BY updated_at DESC, update_id DESC) = 1
)
"""
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{n} IS DISTINCT FROM b.{n} THEN '{n}' END" for n in FEATURES
)

VERSIONED_TIME_TRAVEL = f"""{_VERSIONS_CTE}
SELECT * FROM versions WHERE table_version IN (0, (SELECT max(table_version) FROM months))
"""

HISTORY_WITHOUT_TIMESTAMPS = f"""{_VERSIONS_CTE}
SELECT table_version, data_month, if(table_version = 0, 'create', 'overwrite') AS write_mode,
       count(*) AS row_count
FROM versions JOIN months USING (table_version) GROUP BY ALL
"""

VERSION_CHANGES = f"""{_VERSIONS_CTE}
SELECT b.member_id, if(a.member_id IS NULL, 'added', 'changed') AS change_type,
       CASE WHEN a.member_id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_features
FROM versions b LEFT JOIN versions a ON a.member_id = b.member_id AND a.table_version = 0
WHERE b.table_version = (SELECT max(table_version) FROM months) AND changed_features IS DISTINCT FROM ''
"""

"""Reference SQL (DuckDB dialect) for the expected output of the feature table jobs."""

from riskflow.plans.loans_sql import FEATURE_LIST, UNIQUE_KEY_LOANS, LATEST_UPDATES

FEATURE_TABLE_PUBLISH = (
    f"SELECT member_id, {FEATURE_LIST}, loan_status FROM ({UNIQUE_KEY_LOANS})"
)

FEATURE_TABLE_MERGE = f"""
WITH keyed AS ({UNIQUE_KEY_LOANS}), newest AS ({LATEST_UPDATES})
SELECT newest.* EXCLUDE (update_id, updated_at), keyed.loan_status,
       if(keyed.member_id IS NULL, 'inserted', 'updated') AS merge_action
FROM newest LEFT JOIN keyed ON keyed.member_id = newest.member_id
UNION ALL
SELECT member_id, {FEATURE_LIST}, loan_status, 'kept' FROM keyed ANTI JOIN newest USING (member_id)
"""

STREAM_FEATURE_UPSERT = LATEST_UPDATES

PRIMARY_KEY_VIOLATIONS = """
SELECT member_id, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_variants,
       CASE WHEN member_id IS NULL THEN 'null_key' WHEN count(*) = 1 THEN 'repeated_row'
            ELSE 'conflict' END AS violation
FROM (SELECT *, count(*) AS n_copies FROM loans GROUP BY ALL)
GROUP BY member_id HAVING member_id IS NULL OR n_rows > 1
"""

TRAINING_SET_LOOKUP = """
SELECT open_acc, total_acc, inq_last_6mths, tot_cur_bal, file_depth, loan_status
FROM loans LEFT JOIN bureau_features USING (member_id)
"""

TRAINING_SET_MULTI_LOOKUP = """
SELECT member_id, loan_amnt, int_rate, inq_last_6mths, tot_cur_bal, channel, fee_rate, loan_status
FROM loans LEFT JOIN bureau_features USING (member_id) LEFT JOIN batch_features USING (batch_enrolled)
"""

LOOKUP_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS feature_table,
           count(*) FILTER (asked IS NULL) AS n_null_key,
           count(found) AS n_matched,
           count(asked) FILTER (found IS NULL) AS n_unmatched,
           count(DISTINCT asked) FILTER (found IS NULL) AS n_unmatched_keys,
           (SELECT count(*) FROM {table} ANTI JOIN loans USING ({key})) AS n_unused_keys
    FROM (SELECT l.{key} AS asked, t.{key} AS found FROM loans l LEFT JOIN {table} t ON l.{key} = t.{key})
    """
    for table, key in {
        "bureau_features": "member_id",
        "batch_features": "batch_enrolled",
    }.items()
)

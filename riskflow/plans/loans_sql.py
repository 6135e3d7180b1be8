"""SQL fragments (DuckDB dialect) for the loan views shared across jobs."""

from riskflow.schemas import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

FEATURE_LIST = ", ".join(FEATURES)
NUMERIC_LIST = ", ".join(NUMERIC_FEATURES)

IS_COMPLETE = " AND ".join(
    [f"coalesce(isfinite({name}::DOUBLE), false)" for name in NUMERIC_FEATURES]
    + [f"{name} IS NOT NULL" for name in TEXT_FEATURES]
)

CLEANED_LOANS = f"SELECT member_id, {FEATURE_LIST}, loan_status FROM loans"

USABLE_LOANS = f"{CLEANED_LOANS} WHERE loan_status IN (0, 1) AND {IS_COMPLETE}"

UNIQUE_KEY_LOANS = """
SELECT * FROM (SELECT DISTINCT * FROM loans WHERE member_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY member_id) = 1
"""

LATEST_UPDATES = f"""
SELECT member_id, update_id, updated_at, {FEATURE_LIST}
FROM loan_updates WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

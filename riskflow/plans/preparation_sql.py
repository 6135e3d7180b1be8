"""Reference SQL (DuckDB dialect) for the expected output of the preparation jobs."""

from riskflow.plans.loans_sql import NUMERIC_LIST
from riskflow.schemas import (
    DROPPED_COLUMNS,
    FEATURES,
    LOAN_TYPES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)

_NAMED_ROLES = {
    "member_id": "key",
    "loan_status": "label",
    **dict.fromkeys(DROPPED_COLUMNS, "dropped"),
}
_TEXT_COLUMNS = [name for name, dtype in LOAN_TYPES.items() if dtype == "string"]
_NUMERIC_COLUMNS = [
    name
    for name in LOAN_TYPES
    if name not in ("member_id", "loan_status", *_TEXT_COLUMNS)
]

COLUMN_ROLES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{dtype}' AS data_type,
           '{_NAMED_ROLES.get(name, "categorical" if dtype == "string" else "numeric")}' AS column_role,
           count(*) - count({name}) AS n_null,
           count(*) FILTER ({f"NOT isfinite({name})" if dtype == "double" else "false"}) AS n_non_finite,
           (n_null + n_non_finite) / nullif(count(*), 0) AS missing_share
    FROM loans
    """ for position, (name, dtype) in enumerate(LOAN_TYPES.items(), 1))

CATEGORY_CODES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows,
           row_number() OVER (ORDER BY {name}) - 1 AS sorted_code,
           row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS frequency_code
    FROM loans WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in _TEXT_COLUMNS)

_WITH_CODES = f"WITH codes AS MATERIALIZED ({CATEGORY_CODES})"
_JOIN_CODES = " ".join(
    f"LEFT JOIN codes {name}_codes ON {name}_codes.column_name = '{name}' AND {name}_codes.category = t.{name}"
    for name in TEXT_FEATURES
)
_SORTED_CODES = ", ".join(
    f"{name}_codes.sorted_code::INT AS {name}" for name in TEXT_FEATURES
)

TRANSFORMED_TABLE_BUILD = f"""{_WITH_CODES}
SELECT member_id, {NUMERIC_LIST}, {_SORTED_CODES}, loan_status FROM loans t {_JOIN_CODES}
"""

ENCODE_NEW_ROWS = f"""{_WITH_CODES}
SELECT update_id, member_id, {_SORTED_CODES},
       {" + ".join(f"(t.{c} IS NOT NULL AND {c}_codes.category IS NULL)::INT" for c in TEXT_FEATURES)}
       AS n_unseen
FROM (SELECT DISTINCT * FROM loan_updates) t {_JOIN_CODES}
"""

ASSEMBLE_FEATURE_VECTORS = f"""{_WITH_CODES}
SELECT member_id, loan_status, {", ".join(f"t.{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)},
       {", ".join(f"{name}_codes.frequency_code::DOUBLE AS {name}_si" for name in TEXT_FEATURES)}
FROM loans t {_JOIN_CODES}
WHERE {" AND ".join(f"NOT isnan(t.{name}::DOUBLE)" for name in NUMERIC_FEATURES)}
  AND {" AND ".join(f"t.{name} IS NOT NULL" for name in TEXT_FEATURES)}
"""

_INVALID_VALUE_CHECKS = " UNION ALL ".join(
    [
        f"SELECT update_id, '{c}', {c} IS NULL, NOT isfinite({c}::DOUBLE), false FROM u"
        for c in NUMERIC_FEATURES
    ]
    + [
        f"""SELECT update_id, '{c}', {c} IS NULL, false,
                   {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loans WHERE loans.{c} = u.{c}) FROM u"""
        for c in TEXT_FEATURES
    ]
)

INVALID_ROW_REPORT = f"""
WITH u AS (SELECT DISTINCT * FROM loan_updates),
faults(update_id, feature, is_null, is_non_finite, is_unseen) AS ({_INVALID_VALUE_CHECKS})
SELECT feature, count(update_id) AS n_rows, count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (is_non_finite) AS n_non_finite, count(*) FILTER (is_unseen) AS n_unseen,
       count(*) FILTER (is_null OR is_non_finite OR is_unseen) AS n_invalid
FROM (
    SELECT * FROM faults
    UNION ALL
    SELECT update_id, 'any', bool_or(is_null), bool_or(is_non_finite), bool_or(is_unseen)
    FROM faults GROUP BY update_id
)
RIGHT JOIN (SELECT unnest({[*FEATURES, "any"]}) AS feature) USING (feature)
GROUP BY feature
"""

SCALER_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_values, avg({name}::DOUBLE) AS mean_value,
           if(min({name}) = max({name}), 0, stddev_pop({name})) AS std_value,
           if(std_value = 0, 1, std_value) AS scale_value
    FROM loans WHERE isfinite({name}::DOUBLE)
    """ for name in _NUMERIC_COLUMNS)

_STANDARDISED_COLUMNS = ", ".join(
    f"""(SELECT (t.{name} - mean_value) / scale_value FROM stats
         WHERE column_name = '{name}' AND isfinite(t.{name}::DOUBLE)) AS {name}"""
    for name in NUMERIC_FEATURES
)

STANDARDIZE_FEATURES = f"""
WITH stats AS MATERIALIZED ({SCALER_STATS})
SELECT origin, update_id, member_id, {_STANDARDISED_COLUMNS}
FROM (
    SELECT DISTINCT 'loan_updates' AS origin, update_id, member_id, {NUMERIC_LIST} FROM loan_updates
    UNION ALL
    SELECT 'loans', NULL, member_id, {NUMERIC_LIST} FROM loans
) t
"""

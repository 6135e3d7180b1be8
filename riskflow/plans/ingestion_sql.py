"""Reference SQL (DuckDB dialect) for the expected output of the ingestion jobs."""

from riskflow.schemas import LOAN_TYPES

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_COLUMNS = ", ".join(
    f"({i}, '{name}', '{dtype}')"
    for i, (name, dtype) in enumerate(LOAN_TYPES.items(), 1)
)
_TYPED_COLUMNS = ", ".join(
    f"fields[{i}]::{dtype} AS {name}"
    for i, (name, dtype) in enumerate(LOAN_TYPES.items(), 1)
)

_VALIDATED_LINES_CTE = rf"""
WITH columns(column_position, column_name, declared) AS (VALUES {_COLUMNS}),
split AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AS is_sound,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS fields
    FROM loan_csv_lines WHERE line_no <> 0
),
cells AS (
    SELECT line_id, column_position, column_name, declared, fields[column_position] AS cell,
           regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL AS fits_int,
           regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL AS fits_bigint,
           regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') AS fits_double
    FROM split JOIN columns ON column_position <= len(fields)
    WHERE is_sound AND len(fields) = 25
),
misfits AS (
    SELECT line_id, arg_min(column_name, column_position) AS column_name FROM cells
    WHERE cell IS NOT NULL AND NOT CASE declared WHEN 'int' THEN fits_int WHEN 'bigint' THEN fits_bigint
                                                 WHEN 'double' THEN fits_double ELSE true END
    GROUP BY line_id
),
screened AS MATERIALIZED (
    SELECT *, CASE WHEN line_text = '' THEN 'blank' WHEN NOT is_sound THEN 'bad_quoting'
                   WHEN len(fields) <> 25 THEN 'field_count'
                   WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
    FROM split LEFT JOIN misfits USING (line_id)
)
"""

CSV_TO_VERSIONED_TABLE = f"""{_VALIDATED_LINES_CTE},
profile AS (
    SELECT column_name, column_position,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN count(cell) = count_if(fits_int) THEN 'int'
                WHEN count(cell) = count_if(fits_bigint) THEN 'bigint'
                WHEN count(cell) = count_if(fits_double) THEN 'double' ELSE 'string' END AS data_type,
           count(*) AS row_count, count(*) - count(cell) AS null_count
    FROM cells GROUP BY column_name, column_position
)
SELECT 0 AS table_version, * FROM profile
UNION ALL
SELECT 1, * REPLACE (column_position - 1 AS column_position) FROM profile WHERE column_name <> 'member_id'
"""

CSV_TYPED_LOAD = f"{_VALIDATED_LINES_CTE} SELECT file_name, {_TYPED_COLUMNS} FROM screened WHERE reason IS NULL"

CSV_REJECTED_LINES = f"""{_VALIDATED_LINES_CTE}
SELECT line_id, file_name, line_no, reason, column_name FROM screened WHERE reason IS NOT NULL
"""

STREAM_CSV_INGEST = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, count(*) - count(reason) AS n_loaded, count(reason) AS n_rejected,
       coalesce(sum(try_cast(fields[2] AS INT)) FILTER (reason IS NULL), 0)::BIGINT AS total_loan_amnt
FROM screened GROUP BY file_name
"""

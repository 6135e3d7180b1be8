"""Reference queries (DuckDB dialect) for the parts of the corpus job outputs that can be expressed in SQL."""

from riskflow.llm.jobs import RECORD_OVERHEAD_BYTES, URL_RULES

URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
tails AS (SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS tail FROM pages),
addresses AS (SELECT page_id, split_part(split_part(tail, '?', 1), '#', 1) AS address FROM tails),
urls AS (
    SELECT page_id, address[length(split_part(address, '/', 1)) + 1:] AS path,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM addresses
)
SELECT page_id, urls.host, urls.path,
       arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule,
       arg_max(verdict, length(rules.host || rules.path)) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY page_id, urls.host, urls.path
"""

RECORD_SIZES_SQL = f"SELECT doc_id, coalesce(strlen(text), 0) + {RECORD_OVERHEAD_BYTES} AS size FROM documents"

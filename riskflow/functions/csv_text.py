"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes and missing fields. These expressions detect such
malformed lines first, then parse the valid lines with ``from_csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, from_csv, lit

from riskflow.schemas import to_ddl, quote_identifier

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}

TYPES_NARROWEST_FIRST = ("int", "bigint", "double", "string")


def is_valid_csv_line(line: Column, n_fields: int | None = None) -> Column:
    """Check that ``line`` is well-formed CSV, with exactly ``n_fields`` fields if specified."""
    quantifier = "*+" if n_fields is None else f"{{{n_fields - 1}}}+"
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")


def split_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse a correctly quoted line into a struct of untrimmed strings. Empty fields become null."""
    # Append a dummy field, because the parser misreads a quoted NUL at the very end of its input.
    return from_csv(
        concat(line, lit(",end")),
        to_ddl(dict.fromkeys(names, "string")),
        {"escape": '"'},
    )


def cast_field(name: str, data_type: str) -> Column:
    """Cast the string column ``name`` to ``data_type``. Malformed or out-of-range values become null."""
    if data_type == "string":
        return col(quote_identifier(name))
    field = quote_identifier(name)
    return expr(
        f"try_cast(IF({field} RLIKE r'{_PATTERNS_BY_TYPE[data_type]}', {field}, NULL) AS {data_type})"
    )


def narrowest_type_index(name: str) -> Column:
    """Return the index in ``TYPES_NARROWEST_FIRST`` of the first type that fits each string in column ``name``."""
    field = quote_identifier(name)
    return expr(f"""CASE WHEN {field} IS NULL THEN NULL
                 WHEN NOT {field} RLIKE r'{_DECIMAL_PATTERN}' THEN 3
                 WHEN contains({field}, '.') OR try_cast({field} AS bigint) IS NULL THEN 2
                 WHEN try_cast({field} AS bigint) NOT BETWEEN {-(2**31)} AND {2**31 - 1} THEN 1
                 ELSE 0 END""")

"""Row content hashes, used for all deterministic randomness in the library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from riskflow.schemas import quote_identifier


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``, treating null as equal to null and NaN as equal to NaN.

    Spark's hash skips nulls, so each value is hashed with its null flag. Otherwise ``(1, null)`` and
    ``(null, 1)`` would collide.
    """
    hash_args = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
        for name in columns
    )
    return expr(f"xxhash64({int(seed)}L, {hash_args})")


def fingerprint(columns: Sequence[str], seed: int = 0) -> dict[str, Column]:
    """Return two named hash columns that form a 128-bit fingerprint for sorting or comparing rows."""
    return {"_hash": row_hash(columns, seed), "_second_hash": row_hash(columns, ~seed)}


def deterministic_uniform(*key_columns: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``key_columns`` and ``seed``."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *key_columns), 11
    ) / float(1 << 53)

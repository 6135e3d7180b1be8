"""Primary key validation, deduplication and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, isnull, lit, struct, when

from riskflow.functions.hashing import fingerprint
from riskflow.operators.ordered import with_row_number
from riskflow.operators.skew import is_broadcastable, lookup_join
from riskflow.schemas import quote_identifier
from riskflow.session import write_through


class PrimaryKeyError(ValueError):
    """Raised when a key column is missing, or a key is null or duplicated."""


class KeyValidationResult(NamedTuple):
    """One ``accepted`` row per valid key, and the ``rejected`` rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when any key column is null."""
    return expr(" OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys))


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``PrimaryKeyError`` if any key is null or duplicated. Only the key columns are read."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    if violation := key_counts.filter(has_null_key(keys) | (col("n_rows") > 1)).first():
        raise PrimaryKeyError(
            f"the primary key is null or repeated, for instance {violation.asDict()}"
        )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are null, shared by exact duplicates, or shared by differing rows (``conflict``).

    Rows are compared by a 128-bit fingerprint to avoid shuffling their full contents.
    """
    hashes = fingerprint(df.columns)
    violation = (
        when(has_null_key(keys), "null_key")
        .when(col("n_variants") == 1, "repeated_row")
        .otherwise("conflict")
    )
    return (
        df.withColumns(hashes)
        .groupBy(*keys, *hashes)
        .agg(count("*").alias("n_copies"))
        .groupBy(*keys)
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_variants"))
        .filter(has_null_key(keys) | (col("n_rows") > 1))
        .withColumn("violation", violation)
    )


def validate_and_deduplicate(df: DataFrame, keys: Sequence[str]) -> KeyValidationResult:
    """Deduplicate identical rows; reject null keys (``null_key``) and all rows of conflicting keys (``conflict``).

    Duplicate keys are detected from the key columns alone. Only rows with those keys are compared,
    and full rows are shuffled at most once.
    """
    key_counts = (
        df.filter(~has_null_key(keys)).groupBy(*keys).agg(count("*").alias("_n_rows"))
    )
    duplicate_keys = write_through(key_counts.filter(col("_n_rows") > 1))
    flagged_df = lookup_join(df, duplicate_keys, keys)
    if not is_broadcastable(duplicate_keys):
        flagged_df = write_through(flagged_df)
    has_unique_key = isnull("_n_rows") & ~has_null_key(keys)
    violations_df = write_through(
        flagged_df.filter(~has_unique_key).select(*df.columns)
    )

    duplicates_df = violations_df.filter(~has_null_key(keys))
    deduplicated_df = _deduplicate_by_key(duplicates_df, keys)
    conflict_free_df = deduplicated_df.filter(~col("_in_conflict"))
    conflicts_df = lookup_join(
        duplicates_df,
        deduplicated_df.filter("_in_conflict").select(*keys),
        keys,
        "left_semi",
    )
    return KeyValidationResult(
        accepted=flagged_df.filter(has_unique_key)
        .select(*df.columns)
        .union(conflict_free_df.select(*df.columns)),
        rejected=get_null_key_rows(violations_df, keys).unionByName(
            conflicts_df.withColumn("reason", lit("conflict"))
        ),
    )


def get_null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column, with ``reason`` set to ``null_key``."""
    return df.filter(has_null_key(keys)).withColumn("reason", lit("null_key"))


def with_surrogate_key(df: DataFrame, key_col: str, seed: int = 0) -> DataFrame:
    """Add a sequential surrogate key starting at 1, ordered by a seeded hash of each row's contents.

    Keys are deterministic regardless of input order and partitioning, so DataFrames derived from
    the result stay consistent. Identical rows get consecutive keys.
    """
    hashes = fingerprint(df.columns, seed)
    return with_row_number(df.withColumns(hashes), list(hashes), key_col).select(
        key_col, *df.columns
    )


def _deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_hash = struct(*fingerprint(df.columns).values())
    first_values = (first(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("_in_conflict"), *first_values
    )

"""Reproducible random splits. Unlike ``randomSplit`` they do not depend on how rows are partitioned."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from riskflow.functions.hashing import row_hash, deterministic_uniform
from riskflow.functions.literals import is_in_index_set
from riskflow.operators.keys import with_surrogate_key

SPLIT = "split_name"
ROW_ID = "row_id"

TRAIN_ONLY = {"train": 1}
TRAIN_TEST = {"test": 1, "train": 4}
TRAIN_VALIDATION_TEST = {"test": 1, "validation": 1, "train": 3}

_DUPLICATE_HASH_BUCKETS = 1 << 16


def split_by_key(
    df: DataFrame, keys: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add ``split_name`` from a hash of ``keys``, without a shuffle.

    Rows with the same key get the same split, which is stable when other rows are added or removed.
    Split sizes match ``weights`` only in expectation.
    """
    return df.withColumn(
        SPLIT,
        _assign_split(
            deterministic_uniform(*keys, seed=seed) * sum(weights.values()), weights
        ),
    )


def split_at_random(
    df: DataFrame, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add ``row_id`` and ``split_name`` from a hash of each row's content, without shuffling the full dataset.

    Small groups of duplicates stay in one split. Heavy duplication would skew the proportions, so oversized
    hash buckets are detected first, and only their rows get surrogate keys to distinguish them.
    """
    content_hash = row_hash(df.columns, seed)
    bucket = pmod(content_hash, _DUPLICATE_HASH_BUCKETS)
    buckets, counts = (
        column.to_numpy() for column in df.groupBy(bucket).count().toArrow().columns
    )
    mean_count = counts.sum() / _DUPLICATE_HASH_BUCKETS
    keyed = df.select(content_hash.alias(ROW_ID), "*")
    if hot_buckets := buckets[
        counts > mean_count + 6 * math.sqrt(mean_count) + 3
    ].tolist():
        is_hot = is_in_index_set(bucket, hot_buckets)
        keyed = keyed.filter(~is_hot).union(
            with_surrogate_key(df.filter(is_hot), ROW_ID, seed)
        )
    return split_by_key(keyed, [ROW_ID], weights, seed)


def split_exactly(df: DataFrame, weights: Mapping[str, int], seed: int) -> DataFrame:
    """Shuffle the rows and assign splits by weighted round-robin, adding ``row_id`` and ``split_name``.

    With ``{"test": 1, "train": 4}`` the first of every five rows goes to ``test``: exactly a fifth,
    rounded up. Every row is assigned a split, and duplicate rows are distributed in the same proportions.
    """
    if not all(isinstance(weight, int) for weight in weights.values()):
        raise ValueError("an exact split takes whole numbers as shares")
    position = pmod(col(ROW_ID) - 1, lit(sum(weights.values())))
    return with_surrogate_key(df, ROW_ID, seed).withColumn(
        SPLIT, _assign_split(position, weights)
    )


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to ``split_name``."""
    return df.filter(col(SPLIT) == split_name)


def _assign_split(position: Column, weights: Mapping[str, float]) -> Column:
    if min(weights.values()) <= 0:
        raise ValueError("every split needs a positive share")
    *leading, final = weights
    upper_bounds = itertools.accumulate(weights.values())
    return coalesce(
        *(when(position < bound, name) for name, bound in zip(leading, upper_bounds)),
        lit(final),
    )

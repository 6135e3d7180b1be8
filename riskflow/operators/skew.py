"""Data skew handling: hot key detection and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from riskflow.functions.hashing import row_hash
from riskflow.functions.literals import is_in_index_set
from riskflow.limits import MIN_HOT_GROUP_ROWS
from riskflow.schemas import quote_identifier
from riskflow.sources.tables import create_local_df

_SMALL_BYTES_PER_CORE = 32 << 20
_BUCKETS_PER_TASK = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to process with one task per core."""
    return (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * _SMALL_BYTES_PER_CORE
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hash bucket of ``keys`` that exceeds one task's share of ``df`` to the number of tasks it needs.

    Counting a few buckets per task instead of every key bounds both the shuffle and the data sent to the driver.
    """
    bucket_counts = dict(df.groupBy(_bucket(df.sparkSession, keys)).count().collect())
    rows_per_task = sum(bucket_counts.values()) / get_shuffle_partitions(
        df.sparkSession
    )
    threshold = max(rows_per_task, MIN_HOT_GROUP_ROWS.of(df.sparkSession))
    return {
        bucket: math.ceil(count / rows_per_task)
        for bucket, count in bucket_counts.items()
        if count > threshold
    }


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Return a predicate matching rows in the buckets from ``find_hot_buckets``, or False if there are none."""
    hot_buckets = find_hot_buckets(df, keys)
    return (
        is_in_index_set(_bucket(df.sparkSession, keys), hot_buckets)
        if hot_buckets
        else False
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on any key (including null), to a ``lookup`` table with few rows per key.

    A lookup table under the session's broadcast threshold is joined directly, since Spark will not shuffle.
    Otherwise hot keys are salted and their lookup rows are replicated for each salt value.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``keys`` is an optional DataFrame with
    the same join keys as ``df`` that is cheaper to count.
    """
    spark = df.sparkSession
    if is_broadcastable(lookup):
        return df.join(lookup, list(on), how)

    # Cast the join keys to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*on).union(lookup.select(*on)).schema
    cast_keys = {
        f"_key_{field.name}": col(field.name).cast(field.dataType)
        for field in key_schema
    }
    if not (
        hot_buckets := find_hot_buckets(
            (df if keys is None else keys).withColumns(cast_keys), list(cast_keys)
        )
    ):
        return df.join(lookup, list(on), how)

    # There are fewer hot buckets than shuffle partitions, which bounds the size of this broadcast.
    salt_counts = broadcast(
        create_local_df(spark, hot_buckets.items(), "_bucket bigint, _n_lanes int")
    )
    n_salts = coalesce("_n_lanes", lit(1))

    def with_salt_count(join_side: DataFrame) -> DataFrame:
        bucketed = join_side.withColumns(cast_keys).withColumn(
            "_bucket", _bucket(spark, list(cast_keys))
        )
        return bucketed.join(salt_counts, "_bucket", "left").drop("_bucket", *cast_keys)

    # Derive the salt from row content and partition ID; a random salt could change when a task is retried.
    salt_hash = xxhash64(spark_partition_id(), *_choose_salt_columns(df, on))
    salted = with_salt_count(df).withColumn(
        "_lane", pmod(salt_hash, n_salts).cast("int")
    )
    replicated = with_salt_count(lookup).withColumn(
        "_lane", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_n_lanes")
        .join(replicated.drop("_n_lanes"), [*on, "_lane"], how)
        .drop("_lane")
    )


def _choose_salt_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Select non-key numeric and timestamp columns, plus costlier string and binary ones if no bigint ID exists."""

    def flatten(column: Column, data_type: DataType) -> list[tuple[Column, DataType]]:
        if isinstance(data_type, StructType):
            return [
                leaf
                for field in data_type
                for leaf in flatten(column[field.name], field.dataType)
            ]
        return [(column, data_type)]

    non_key_fields = [field for field in df.schema if field.name not in keys]
    leaves = [
        leaf
        for field in non_key_fields
        for leaf in flatten(col(quote_identifier(field.name)), field.dataType)
    ]
    has_id = any(isinstance(data_type, LongType) for _, data_type in leaves)
    salt_types = (
        (NumericType, TimestampType)
        if has_id
        else (NumericType, TimestampType, StringType, BinaryType)
    )
    return [column for column, data_type in leaves if isinstance(data_type, salt_types)]


def _bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    return pmod(row_hash(keys), _BUCKETS_PER_TASK * get_shuffle_partitions(spark))

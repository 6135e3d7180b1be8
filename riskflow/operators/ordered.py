"""Order-dependent operations that scale to groups of any size.

A window function processes each group in a single task. Groups too large for that are instead
range-partitioned into sorted partitions (slices). Each slice is scanned independently, and one
summary row per slice carries the running state over to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from riskflow.functions.literals import constant_array
from riskflow.operators.skew import (
    build_hot_key_predicate,
    is_small,
    get_shuffle_partitions,
)
from riskflow.session import materialize

Order = Sequence[Column | str]


def newest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``recency`` columns, pre-aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*recency)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(*df.columns)


def with_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add column ``name`` with a global one-based row number, sorted by ``order``."""
    sorted_df = _sort_into_partitions(df, order)
    slice_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * get_shuffle_partitions(df.sparkSession)
    next_row_number = 1
    for slice_id, first_position, n_rows in sorted(slice_stats):
        offsets[slice_id] = next_row_number - first_position
        next_row_number += n_rows
    row_number = col("_position") + constant_array(offsets, "bigint")[col("_slice")]
    return sorted_df.withColumn(name, row_number).drop("_slice", "_position")


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    *,
    sliced: Column | bool | None = None,
) -> DataFrame:
    """Add column ``name`` with a zero-based row number within each group, sorted by ``order``."""
    return look_back(df, keys, order, total={name: lit(1)}, sliced=sliced)


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    last: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    sliced: Column | bool | None = None,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows in each group. A descending ``order`` looks ahead.

    Each entry of ``last`` adds a column with the last preceding non-null value of an expression;
    each entry of ``total`` adds the sum of its preceding values, or 0 if there are none. ``sliced``
    selects the groups that are too large for one task: all (True), none (False), or those matching
    a predicate. By default, they are detected from row counts.
    """
    last, total = last or {}, total or {}
    if sliced is None:
        sliced = build_hot_key_predicate(df, keys)
    if isinstance(sliced, Column):
        scan = partial(look_back, keys=keys, order=order, last=last, total=total)
        return scan(df.filter(~sliced), sliced=False).unionByName(
            scan(df.filter(sliced), sliced=True)
        )
    if not sliced:
        return df.withColumns(
            _running_aggregates(_preceding_rows_window(keys, order), last, total)
        )

    sorted_df = _sort_into_partitions(df, [*keys, *order]).withColumn(
        "_group", struct(*keys)
    )
    partitioned_df = sorted_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    partial_df = partitioned_df.withColumns(
        _running_aggregates(
            _preceding_rows_window(["_slice", *keys], ["_position"]), last, total
        )
    )
    carry_over = col("_carried")
    return (
        partial_df.join(
            broadcast(_slice_carry_over(sorted_df, last, total)),
            ["_slice", "_group"],
            "left",
        )
        .withColumns(
            {name: coalesce(name, carry_over[name]) for name in last}
            | {name: col(name) + coalesce(carry_over[name], lit(0)) for name in total}
        )
        .drop("_slice", "_position", "_group", "_carried")
    )


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregates(
    window: WindowSpec, last: Mapping[str, Column], total: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        name: F.last(value, ignorenulls=True).over(window)
        for name, value in last.items()
    } | {
        name: coalesce(F.sum(value).over(window), lit(0))
        for name, value in total.items()
    }


def _slice_carry_over(
    sorted_df: DataFrame, last: Mapping[str, Column], total: Mapping[str, Column]
) -> DataFrame:
    """Compute the aggregate state each group carries into a slice from preceding slices.

    Only a slice's first group can have started in an earlier slice, so there is at most one row per slice.
    """
    summaries = sorted_df.groupBy("_slice", "_group").agg(
        *(
            max_by(v, when(v.isNotNull(), col("_position"))).alias(name)
            for name, v in last.items()
        ),
        *(F.sum(value).alias(name) for name, value in total.items()),
    )
    window = _preceding_rows_window(["_group"], ["_slice"])
    state = _running_aggregates(
        window, {name: col(name) for name in last}, {name: col(name) for name in total}
    )
    carry_over = when(
        count("*").over(window) > 0,
        struct(*(v.alias(name) for name, v in state.items())),
    )
    return summaries.select("_slice", "_group", carry_over.alias("_carried")).dropna(
        subset="_carried"
    )


def _sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort ``df``, adding a ``_slice`` ID and consecutive ``_position`` values per partition.

    Ties are broken by source partition ID, so long runs of equal rows are also split. Range boundaries
    are sampled, so the result is materialized to ensure every consumer sees the same partitioning.
    """
    # Fix the partition count: size-based coalescing would leave cores idle during downstream training.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    if is_small(df):
        n_partitions = min(
            n_partitions, df.sparkSession.sparkContext.defaultParallelism
        )
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(n_partitions, *order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )

"""Reproducibly shuffle rows into shards using only Spark SQL functions.

Global row numbers are permuted by a keyed Feistel network with cycle walking (Black and Rogaway, 2002). Shard and
slot are derived arithmetically from the permuted number, so any row can be mapped to its slot, and any slot to its
row, without another sort. A new seed gives a new epoch order from the same row numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    raise_error,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskflow.llm.frames import nest_columns, unnest_columns
from riskflow.operators.ordered import with_row_number

_FEISTEL_ROUNDS = 8
# Cycle walking visits each out-of-range value at most once. If there are more such values than this limit, each
# step lands out of range with probability below 1/16.
_MAX_CYCLE_WALK_STEPS = 64


def permute(index: Column, count: int, seed: int, *, inverse: bool = False) -> Column:
    """Map ``index`` through a pseudo-random permutation of 0 to ``count - 1``, or its inverse if ``inverse`` is set.

    The Feistel domain size is the smallest perfect square of at least ``count``. Out-of-range results are
    re-encrypted until they are in range (cycle walking), which keeps the mapping bijective. Nulls are preserved.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1
    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))

    def round_function(half: Column, round_number: Column) -> Column:
        return pmod(xxhash64(lit(seed).cast("long"), round_number, half), radix)

    def apply_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        return right * radix + (left + round_function(right, round_number)) % radix

    def invert_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        return pmod(right - round_function(left, round_number), radix) * radix + left

    def apply_feistel(value: Column) -> Column:
        return (
            aggregate(reverse(rounds), value, invert_round)
            if inverse
            else aggregate(rounds, value, apply_round)
        )

    max_steps_error = raise_error("the walk did not return; try another seed")
    return aggregate(
        array_repeat(lit(0), min(radix * radix - count, _MAX_CYCLE_WALK_STEPS)),
        apply_feistel(index.cast("long")),
        lambda value, _: when(value >= count, apply_feistel(value)).otherwise(value),
        lambda value: when(value >= count, max_steps_error).otherwise(value),
    )


def assign_shards(
    df: DataFrame, order: Sequence[Column | str], n_shards: int, *, seed: int = 0
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 in each shard) and ``row_number`` (0-based position in ``order``).

    Shard sizes differ by at most one row, regardless of data skew. The result does not depend on partitioning; rows
    that tie in ``order`` get distinct slots, but their relative order is nondeterministic. Nulls sort first, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered = with_row_number(
        nest_columns(df, order=struct(*order)), ["order"], "number"
    )
    shuffled = numbered.withColumn("row_number", col("number") - 1).withColumn(
        "position", permute(col("row_number"), numbered.count(), seed)
    )
    position = col("position")
    shard_columns = {
        "shard": (position % n_shards).cast("int"),
        "slot": _integer_divide(position, n_shards),
    }
    return unnest_columns(
        shuffled.withColumns(shard_columns), "shard", "slot", "row_number"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to ``path``, which must not already exist.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))

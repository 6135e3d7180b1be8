"""Point-in-time maximums over overlapping intervals, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    isnull,
    struct,
    when,
    zeroifnull,
)

from riskflow.operators.ordered import look_back, rank_in_group
from riskflow.operators.skew import lookup_join
from riskflow.session import materialize


def greatest_over_time(
    intervals: DataFrame, keys: Sequence[str], id_cols: Sequence[str], value: Column
) -> DataFrame:
    """Build a per-key timeline (``since, greatest``) of the maximum ``value`` among active intervals.

    Intervals are half-open, ``[valid_from, valid_to)``, with a null ``valid_to`` meaning unbounded.
    ``id_cols`` identifies an interval within its key. Any number of intervals may overlap, so a
    segment tree is used instead of a range join: each key's endpoints are ranked, each interval is
    split into at most two aligned power-of-two blocks per level, and each endpoint looks up the
    block containing it at each level. This produces O(n log n) rows for n intervals.
    """
    endpoints = materialize(
        intervals.select(
            *keys,
            struct(*id_cols).alias("interval"),
            value.alias("value"),
            expr("stack(2, valid_from, true, valid_to, false) AS (since, opens)"),
        ).dropna(subset="since")
    )
    # Rank newest first so that unbounded intervals start at slot 1 regardless of the key's row count.
    newest_first = [desc("since"), asc("opens"), asc("interval")]
    endpoints = rank_in_group(endpoints, keys, newest_first, "slot").withColumn(
        "slot", col("slot") + 1
    )

    slot_ranges = endpoints.groupBy(*keys, "interval", "value").agg(
        (zeroifnull(F.max(when(~col("opens"), col("slot")))) + 1).alias("low"),
        (F.max("slot") + 1).alias("high"),
    )
    blocks = (
        slot_ranges.withColumn("level", explode(_levels("high")))
        .withColumns(
            {
                "low": expr("-shiftright(-low, level)"),
                "high": expr("shiftright(high, level)"),
            }
        )
        .filter("low < high")
        .withColumn(
            "block",
            expr(
                "explode(array(IF(low & 1 = 1, low, NULL), IF(high & 1 = 1, high - 1, NULL)))"
            ),
        )
        .dropna(subset="block")
        .groupBy(*keys, "level", "block")
        .agg(F.max("value").alias("value"))
    )
    probes = (
        endpoints.groupBy(*keys, "since")
        .agg(F.min("slot").alias("slot"))
        .withColumn("level", explode(_levels("slot")))
        .withColumn("block", expr("shiftright(slot, level)"))
    )
    joined_df = lookup_join(probes, blocks, [*keys, "level", "block"])
    return joined_df.groupBy(*keys, "since").agg(F.max("value").alias("greatest"))


def as_of_join(
    df: DataFrame, timeline: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Join each row to the latest ``timeline`` entry for its key with ``since <= timestamp_col``.

    Both inputs are unioned and sorted, then timeline values are forward-filled to avoid a range join.
    """
    value_cols = [name for name in timeline.columns if name not in (*keys, "since")]
    entries = timeline.select(
        *keys, col("since").alias(timestamp_col), struct(*value_cols).alias("_entry")
    )
    combined_df = materialize(df.unionByName(entries, allowMissingColumns=True))
    is_left_row = isnull("_entry")
    filled_df = look_back(
        combined_df,
        keys,
        [timestamp_col, is_left_row],
        last={"_current": col("_entry")},
    )
    return filled_df.filter(is_left_row).select(*df.columns, "_current.*")


def _levels(slot_col: str) -> Column:
    return expr(f"sequence(0, length(bin({slot_col})) - 1)")

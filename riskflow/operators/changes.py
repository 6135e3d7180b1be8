"""Upserts and snapshot diffs for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when


def upsert_by_key(
    current: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current``; keys must be unique in both.

    Columns present in ``updates`` are overwritten, even with nulls. Other columns keep their value, and
    are null for inserted keys.
    """
    if unknown := [name for name in updates.columns if name not in current.columns]:
        raise ValueError(f"the table has no columns {', '.join(unknown)}")
    update = col("_update")
    merged_columns = {
        name: when(update.isNotNull(), update[name]).otherwise(col(name))
        for name in updates.columns
        if name not in keys
    }
    packed_df = updates.select(*keys, struct(*updates.columns).alias("_update"))
    return (
        current.join(packed_df, list(keys), "full")
        .withColumns(merged_columns)
        .select(*current.columns)
    )


def diff_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, listing the differing columns for changed keys."""
    old, new = col("_old"), col("_new")
    joined_df = before.select(*keys, struct(*columns).alias("_old")).join(
        after.select(*keys, struct(*columns).alias("_new")), list(keys), "full"
    )
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in columns)
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *keys,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )

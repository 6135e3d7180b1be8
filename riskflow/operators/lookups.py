"""Key-based feature lookups shared by training and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from riskflow.operators.keys import has_null_key
from riskflow.operators.skew import lookup_join


def as_column_list(names: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


class KeyedTable(NamedTuple):
    """A DataFrame and its primary key columns."""

    rows: DataFrame
    primary_keys: Sequence[str]


@dataclass(frozen=True)
class FeatureLookup:
    """The features to fetch from a table (all by default) and the spine columns to join on."""

    table_name: str
    lookup_key: str | Sequence[str]
    feature_names: str | Sequence[str] | None = None


def look_up_features(
    spine: DataFrame, lookups: Sequence[FeatureLookup], tables: Mapping[str, KeyedTable]
) -> DataFrame:
    """Left join the requested features to ``spine``. Null or unmatched keys yield null features."""
    result = spine
    for lookup in lookups:
        table = tables[lookup.table_name]
        available_cols = [
            name for name in table.rows.columns if name not in table.primary_keys
        ]
        feature_cols = (
            available_cols
            if lookup.feature_names is None
            else as_column_list(lookup.feature_names)
        )
        if missing_cols := [
            name for name in feature_cols if name not in available_cols
        ]:
            raise ValueError(
                f"{lookup.table_name} has no features {', '.join(missing_cols)}"
            )
        output_cols = [name.lower() for name in result.columns + feature_cols]
        if duplicate_cols := [
            name for name in feature_cols if output_cols.count(name.lower()) > 1
        ]:
            raise ValueError(
                f"features of {lookup.table_name} clash with other columns: {', '.join(duplicate_cols)}"
            )
        if feature_cols:
            join_keys = as_column_list(lookup.lookup_key)
            keys_df = spine if set(join_keys) <= set(spine.columns) else result
            joined_df = lookup_join(
                result,
                _alias_to_lookup_key(table, join_keys, feature_cols),
                join_keys,
                keys=keys_df,
            )
            result = joined_df.select(*result.columns, *feature_cols)
    return result


def build_training_set(
    spine: DataFrame,
    lookups: Sequence[FeatureLookup],
    tables: Mapping[str, KeyedTable],
    label: str,
    exclude_columns: str | Sequence[str] = (),
) -> DataFrame:
    """Join features to ``spine``, drop ``exclude_columns`` and move the label column to the end."""
    training_df = look_up_features(spine, lookups, tables).drop(
        *as_column_list(exclude_columns)
    )
    return training_df.select(
        *(name for name in training_df.columns if name != label), label
    )


def measure_coverage(
    spine: DataFrame, lookup: FeatureLookup, table: KeyedTable
) -> DataFrame:
    """Return one row counting matched, unmatched and null-key spine rows, plus unmatched and unused keys.

    The spine is aggregated by key before the join, so hot keys cannot cause skew.
    """
    join_keys = as_column_list(lookup.lookup_key)
    key_counts = spine.groupBy(*join_keys).agg(count("*").alias("_n_rows"))
    table_keys = _alias_to_lookup_key(table, join_keys, []).withColumn(
        "_offered", lit(True)
    )
    is_matched = col("_offered").isNotNull()
    is_unmatched = ~is_matched & ~has_null_key(join_keys)
    conditions = {
        "n_null_key": has_null_key(join_keys),
        "n_matched": is_matched,
        "n_unmatched": is_unmatched,
    }
    return key_counts.join(table_keys, join_keys, "full").agg(
        lit(lookup.table_name).alias("feature_table"),
        *(
            zeroifnull(F.sum(when(cond, col("_n_rows")))).alias(name)
            for name, cond in conditions.items()
        ),
        count_if(is_unmatched).alias("n_unmatched_keys"),
        count_if(isnull("_n_rows")).alias("n_unused_keys"),
    )


def _alias_to_lookup_key(
    table: KeyedTable, join_keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    if len(join_keys) != len(table.primary_keys):
        raise ValueError(
            f"the lookup key {list(join_keys)} does not match the primary key {list(table.primary_keys)}"
        )
    return table.rows.select(
        *(col(key).alias(name) for key, name in zip(table.primary_keys, join_keys)),
        *features,
    )

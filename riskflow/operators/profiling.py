"""Column profiling for training data. Each profile takes a single scan and does not shuffle input rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskflow.functions.literals import constant_array
from riskflow.functions.numeric import finite_or_null, is_finite
from riskflow.operators.columns import (
    FLOATING_TYPES,
    aggregate_per_column,
    split_by_type,
)
from riskflow.operators.encoding import Codebook
from riskflow.schemas import quote_identifier

# 2^14 registers give a relative standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Per-task sketches are merged into this many groups before the final single-task merge.
_SKETCH_MERGE_GROUPS = 1_024
# Each of the two quantile estimation stages has a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Number of first-stage groups. Together with the accuracy, this bounds the second stage's input size per column.
_QUANTILE_MERGE_GROUPS = 256


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null and non-finite (NaN or infinite) counts."""
    types = dict(df.dtypes)
    positions = {name: position for position, name in enumerate(types, start=1)}

    def build_stats(name: str) -> dict[str, Column]:
        n_non_finite = (
            count_if(~is_finite(col(name)))
            if types[name] in FLOATING_TYPES
            else expr("0L")
        )
        return {
            "column_position": lit(positions[name]),
            "data_type": lit(types[name]),
            "n_rows": expr("count(*)"),
            "n_null": expr(f"count(*) - count({quote_identifier(name)})"),
            "n_non_finite": n_non_finite,
        }

    return aggregate_per_column(df, df.columns, build_stats)


def assign_roles(df: DataFrame, role_overrides: Mapping[str, str]) -> dict[str, str]:
    """Map each column to its role in ``role_overrides``, defaulting to ``numeric`` or ``categorical`` by type."""
    numeric_cols, string_cols = split_by_type(df, exclude=role_overrides)
    return (
        dict.fromkeys(numeric_cols, "numeric")
        | dict.fromkeys(string_cols, "categorical")
        | dict(role_overrides)
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_sketch(name: str) -> Column:
        # HLL sketches do not support doubles and ignore empty strings, so hash every column to a common type.
        hashed = expr(
            f"IF({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        )
        sketch = hll_sketch_agg(hashed, _HLL_LOG_REGISTERS)
        return struct(count(hashed).alias("n"), sketch.alias("hll")).alias(name)

    def merge_sketches(name: str) -> dict[str, Column]:
        partial_agg = col(quote_identifier(name))
        estimate = hll_sketch_estimate(hll_union_agg(partial_agg["hll"]))
        return {
            "n_values": zeroifnull(F.sum(partial_agg["n"])),
            "approx_distinct": estimate,
        }

    sketches = df.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        *map(build_sketch, df.columns)
    )
    return aggregate_per_column(sketches, df.columns, merge_sketches)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    n_parts: int,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate the ``n_parts - 1`` quantile boundaries of each column as ``feature, part, n_values, cut_value``.

    Only finite values are used; columns without any produce no rows. Per-task sketches are merged in groups.
    Each group emits ``accuracy`` evenly spaced quantiles, weighted by its value count, and the boundaries
    are read from their cumulative weights.
    """
    probabilities = constant_array(
        [step / accuracy for step in range(1, accuracy + 1)], "double"
    )

    def build_summary(name: str) -> Column:
        values = finite_or_null(col(quote_identifier(name)))
        quantiles = percentile_approx(values, probabilities, accuracy)
        return struct(
            lit(name).alias("feature"),
            count(values).alias("weight"),
            quantiles.alias("points"),
        )

    merge_group = spark_partition_id() % _QUANTILE_MERGE_GROUPS
    feature_window = Window.partitionBy("feature")
    return (
        df.groupBy(merge_group)
        .agg(array(*map(build_summary, columns)).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("cut_value", explode("points"))
        .groupBy("feature", "cut_value")
        .agg(F.sum(col("weight").cast("decimal(20)")).alias("weight"))
        .withColumn(
            "reached", F.sum("weight").over(feature_window.orderBy("cut_value"))
        )
        .withColumn("total", F.sum("weight").over(feature_window))
        .withColumn("first_part", expr(f"(reached - weight) * {n_parts} DIV total + 1"))
        .withColumn(
            "last_part", expr(f"least(reached * {n_parts} DIV total, {n_parts - 1})")
        )
        .filter("first_part <= last_part")
        .withColumn("part", explode(sequence("first_part", "last_part")))
        .selectExpr(
            "feature",
            "int(part) AS part",
            f"total DIV {accuracy} AS n_values",
            "cut_value",
        )
    )


def count_invalid_values(
    df: DataFrame, features: Sequence[str], codebook: Codebook
) -> DataFrame:
    """Count rows a model would skip for null, non-finite or unseen values, per feature and overall (``any``)."""
    types = dict(df.dtypes)
    always_false = lit(False)
    checks: dict[str, dict[str, Column]] = {}
    for name in features:
        value = col(name)
        checks[name] = {
            "n_null": value.isNull(),
            "n_non_finite": (
                ~is_finite(value) if types[name] in FLOATING_TYPES else always_false
            ),
            "n_unseen": (
                value.isNotNull() & isnull(f"{name}_code")
                if name in codebook.columns
                else always_false
            ),
        }
    metrics = ("n_null", "n_non_finite", "n_unseen")
    checks["any"] = {
        metric: reduce(operator.or_, (checks[name][metric] for name in features))
        for metric in metrics
    }

    def build_counts(name: str) -> dict[str, Column]:
        conditions = checks[name] | {
            "n_invalid": reduce(operator.or_, checks[name].values())
        }
        return {"n_rows": count("*")} | {
            metric: count_if(cond) for metric, cond in conditions.items()
        }

    return aggregate_per_column(
        codebook.encode(df, "_code"), list(checks), build_counts, "feature"
    )

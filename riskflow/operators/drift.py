"""Feature drift against a baseline, computed exactly from counts per distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskflow.functions.numeric import finite_or_null
from riskflow.operators.ordered import look_back
from riskflow.operators.skew import lookup_join
from riskflow.session import write_through

_VALUE_COLUMNS = ["feature", "number", "text"]


def measure_drift(
    observed: DataFrame,
    baseline: DataFrame,
    period: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return ``n_records``, ``n_values``, ``n_baseline`` and ``distance`` per observed ``period`` and feature.

    The distance is the Kolmogorov-Smirnov statistic for numeric features and total variation for categorical ones.
    Null and non-finite values are ignored; the distance is null if either side has no valid values. Both metrics
    only need evaluating at values present in the period, so the baseline is sorted once, not once per period.
    """
    observed_counts = write_through(
        _value_counts(observed, [period], numeric, categorical, "n")
    )
    baseline_counts = write_through(
        _value_counts(baseline, [], numeric, categorical, "n_known").filter(
            _has_value()
        )
    )
    sizes = observed_counts.groupBy(period, "feature").agg(
        F.sum("n").alias("n_records"),
        zeroifnull(F.sum(when(_has_value(), col("n")))).alias("n_values"),
    )
    baseline_sizes = baseline_counts.groupBy("feature").agg(
        F.sum("n_known").alias("n_baseline")
    )
    sizes = write_through(
        sizes.join(baseline_sizes, "feature", "left").fillna(0, ["n_baseline"])
    )

    values = (
        observed_counts.filter(_has_value())
        .unionByName(baseline_counts, allowMissingColumns=True)
        .groupBy(*_VALUE_COLUMNS)
    )
    period_counts = collect_list(when(isnotnull("n"), struct(period, "n"))).alias(
        "sightings"
    )
    values = write_through(
        values.agg(zeroifnull(F.sum("n_known")).alias("n_known"), period_counts)
    )
    order_by = ["number", "text"]
    cumulative_counts = look_back(
        values, ["feature"], order_by, total={"known_below": col("n_known")}
    )
    points = write_through(
        cumulative_counts.select(
            *_VALUE_COLUMNS, "n_known", "known_below", inline("sightings")
        )
    )
    points = look_back(points, [period, "feature"], order_by, total={"below": col("n")})

    def proportion_diff(observed_count: Column, baseline_count: Column) -> Column:
        return observed_count / col("n_values") - try_divide(
            baseline_count, "n_baseline"
        )

    below, baseline_below, n, baseline_n = map(
        col, ("below", "known_below", "n", "n_known")
    )
    ks_statistic = F.max(
        greatest(
            F.abs(proportion_diff(below, baseline_below)),
            F.abs(proportion_diff(below + n, baseline_below + baseline_n)),
        )
    )
    total_variation = F.sum(
        (proportion_diff(n, baseline_n) + F.abs(proportion_diff(n, baseline_n))) / 2
    )
    distance = (
        when(col("feature").isin(*categorical), total_variation)
        .otherwise(ks_statistic)
        .alias("distance")
    )
    distances = (
        lookup_join(points, sizes, [period, "feature"], "inner")
        .groupBy(period, "feature")
        .agg(distance)
    )
    return sizes.join(distances, [period, "feature"], "left")


def _has_value() -> Column:
    return isnotnull("number") | isnotnull("text")


def _value_counts(
    df: DataFrame,
    group_by: list[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    count_column: str,
) -> DataFrame:
    def build_entry(
        feature: str, number: Column | None, category: Column | None
    ) -> Column:
        values = (
            lit(feature),
            lit(number).cast("double"),
            lit(category).cast("string"),
        )
        return struct(
            *(value.alias(field) for value, field in zip(values, _VALUE_COLUMNS))
        )

    entries = [build_entry(n, finite_or_null(col(n)), None) for n in numeric] + [
        build_entry(n, None, col(n)) for n in categorical
    ]
    return (
        df.select(*group_by, inline(array(*entries)))
        .groupBy(*group_by, *_VALUE_COLUMNS)
        .agg(count("*").alias(count_column))
    )

"""Standardisation by mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from riskflow.functions.numeric import finite_or_null
from riskflow.operators.columns import aggregate_per_column


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population standard deviation and scale of each column's finite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        stddev = when(F.min(name) == F.max(name), 0.0).otherwise(stddev_pop(name))
        return {"n_values": count(name), "mean_value": avg(name), "std_value": stddev}

    finite_values = df.select(
        *(finite_or_null(col(name)).alias(name) for name in columns)
    )
    scale = when(col("std_value") == 0, 1.0).otherwise(col("std_value"))
    return aggregate_per_column(finite_values, columns, build_aggregates).withColumn(
        "scale_value", scale
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each column's mean and scale; both are None for a column with no finite values."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler on ``df`` in a single scan."""
        return cls.from_moments(compute_column_moments(df, columns).collect())

    @classmethod
    def from_moments(cls, moments: Sequence[Row]) -> Scaler:
        """Build a scaler from the collected rows of ``compute_column_moments``."""
        return cls(
            {row.column_name: row.mean_value for row in moments},
            {row.column_name: row.scale_value for row in moments},
        )

    def standardized(self, column_name: str, value: Column) -> Column:
        """Standardise ``value`` with the statistics of ``column_name``; null, NaN and infinite values become null."""
        return (finite_or_null(value) - self.means[column_name]) / self.scales[
            column_name
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its standardised values."""
        return df.withColumns(
            {name: self.standardized(name, col(name)) for name in self.means}
        )

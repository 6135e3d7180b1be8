"""Feature binning with deterministic bin edges that do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, posexplode, when

# Values are counted on a fixed logarithmic grid. Values that differ by one part in this many never share a cell.
_GRID_RESOLUTION = 4_096


def find_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[list[float]]:
    """Return the inclusive upper edges of up to ``max_bins`` quantile bins for each finite numeric feature.

    A feature with at most ``max_bins`` distinct values gets one bin per value, regardless of frequency.
    """
    exploded = df.select(
        posexplode(array(*(col(name).cast("double") for name in features)))
    )
    grid_cell = expr(
        f"signum(col) * (floor(ln(abs(col)) * {_GRID_RESOLUTION}) + {1_000 * _GRID_RESOLUTION})"
    )
    cell_counts = exploded.groupBy("pos", grid_cell).agg(
        F.max("col").alias("cut"), count("*").alias("n_rows")
    )

    feature_window = Window.partitionBy("pos")
    rows_below = F.sum("n_rows").over(feature_window.orderBy("cut")) - col("n_rows")
    quantile = floor(rows_below * max_bins / F.sum("n_rows").over(feature_window))
    binned = cell_counts.withColumn(
        "bin",
        when(count("*").over(feature_window) <= max_bins, rows_below).otherwise(
            quantile
        ),
    )
    edge_rows = binned.groupBy("pos", "bin").agg(F.max("cut").alias("cut")).collect()
    return [
        sorted(row.cut + 0.0 for row in edge_rows if row.pos == position)
        for position in range(len(features))
    ]


def to_bins(
    df: DataFrame, features: Sequence[str], bin_edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Replace each feature value with the index of the first bin edge at or above it, as a tinyint or smallint."""
    bin_type = "tinyint" if max(map(len, bin_edges)) <= 128 else "smallint"
    # MLlib's buckets include their lower edge, so negate the values to make the upper edge inclusive.
    negated = df.withColumns(
        {name: 0.0 - col(name).cast("double") for name in features}
    )
    splits = [
        [
            float("-inf"),
            *(0.0 - edge for edge in reversed(edges or [0.0])),
            float("inf"),
        ]
        for edges in bin_edges
    ]
    bucket_cols = [f"_bucket{position}" for position in range(len(features))]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=bucket_cols
    ).transform(negated)
    bins = (
        (len(edges) - col(bucket_col)).cast(bin_type)
        for edges, bucket_col in zip(bin_edges, bucket_cols)
    )
    return bucketed.withColumns(dict(zip(features, bins))).drop(*bucket_cols)

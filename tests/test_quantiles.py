"""Tests that quantile estimates stay accurate on skewed partitions."""

import pytest

from riskflow.operators.profiling import estimate_quantiles
from riskflow.sources.tables import create_local_df
from tests.support import collect_sorted_rows


def test_skewed_sorted_partitions_are_weighted_by_row_count(spark):
    df = spark.range(0, 90_000, numPartitions=1).union(
        spark.range(90_000, 100_000, numPartitions=9)
    )
    quantiles = collect_sorted_rows(estimate_quantiles(df, ["id"], n_parts=100))
    assert [row[:3] for row in quantiles] == [("id", i, 100_000) for i in range(1, 100)]
    assert [row[3] for row in quantiles] == pytest.approx(
        range(1_000, 100_000, 1_000), abs=60
    )


def test_single_value_gives_constant_quantiles_and_empty_input_gives_no_rows(spark):
    df = create_local_df(
        spark,
        [(7.0, None), (float("nan"), float("inf"))],
        "weight double, total double",
    )
    assert collect_sorted_rows(estimate_quantiles(df, df.columns, 4)) == [
        ("weight", i, 1, 7.0) for i in (1, 2, 3)
    ]
    assert estimate_quantiles(df.limit(0), df.columns, 4).isEmpty()

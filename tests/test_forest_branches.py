"""Tests that subtrees are trained in tasks of bounded size and that large nodes build histograms without sorting."""

import numpy as np

from riskflow.models.forest import growth, splitting
from riskflow.sources.tables import create_local_df
from tests.support import settings
from tests.test_forests import SCHEMA, grow, make_synthetic_rows, collect_subtrees


def test_large_nodes_build_same_histogram_without_sorting(monkeypatch):
    rng = np.random.default_rng(1)
    sample = splitting.TrainingSample(
        rng.integers(0, 100, (4, 500), np.uint8), rng.integers(1, 9, 500, np.uint8), 50
    )
    args = (
        sample,
        np.arange(100, 500),
        rng.integers(0, 3, 400),
        np.array([[0, 1], [3, 1], [2, 0]]),
    )
    expected = splitting._histogram_by_sorting(*args)
    monkeypatch.delattr(splitting, "_histogram_by_sorting")
    assert [array.tolist() for array in splitting.histogram(*args)] == [
        array.tolist() for array in expected
    ]


def test_partitioning_samples_across_more_tasks_trains_same_trees(spark, monkeypatch):
    df = create_local_df(spark, make_synthetic_rows(900, seed=1), SCHEMA)
    expected = collect_subtrees(grow(df, n_estimators=20, max_depth=7))
    monkeypatch.setattr(growth, "_DRAWS_PER_TASK", 600, raising=False)
    forest = grow(df, n_estimators=20, max_depth=7)
    assert len(forest.pieces.inputFiles()) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_subtrees(forest) == expected


def test_samples_are_streamed_to_workers_in_bounded_arrow_batches(spark, monkeypatch):
    original_regroup = growth._whole_stems
    n_bytes, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))

    def record_batch_size(batch):
        n_bytes.add(batch.nbytes)
        n_oversized.add(batch.nbytes > 5 << 20)
        return batch

    monkeypatch.setattr(
        growth,
        "_whole_stems",
        lambda batches: original_regroup(map(record_batch_size, batches)),
    )
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        grow(
            create_local_df(spark, make_synthetic_rows(40_000, seed=3), SCHEMA),
            n_estimators=90,
            max_depth=7,
        )
    assert n_bytes.value > 10 << 20 and n_oversized.value == 0

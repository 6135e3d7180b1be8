"""Tests for connected components on path, star and random graphs, and for scratch table cleanup."""

import random
from pathlib import Path
from urllib.parse import urlparse

from riskflow.llm.components import connected_components
from riskflow.llm.frames import keep, scratch_tables
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import find_connected_components, min_ids_by_component
from tests.support import settings


def test_finds_connected_components_with_small_arrow_batches(spark, as_if_huge):
    rng = random.Random(1)
    edges = {(n, n + 1) for n in range(150)} | {(399, n) for n in range(200, 399)}
    edges |= {
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    } | {(700, 700)}
    nodes = sorted({node for edge in edges for node in edge})
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        actual = sorted(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), keep
            ).collect()
        )
    expected = find_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert [row.node for row in actual] == nodes
    assert min_ids_by_component(
        nodes, [row.component for row in actual]
    ) == min_ids_by_component(nodes, expected)


def test_scratch_tables_are_deleted_on_exit_and_persisted_tables_remain(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        persisted_df = keep(scratch_df)
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert all(path.exists() for path in files)
    assert files and not any(path.exists() for path in files)
    assert persisted_df.count() == 5

"""Test neighbour graph edges and connected components against brute-force cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskflow.llm import jobs, nn_descent
from riskflow.llm.components import min_component_labels
from riskflow.llm.embeddings import cluster_by_embedding
from riskflow.llm.frames import keep
from riskflow.llm.nn_descent import DescentSettings
from riskflow.llm.vectors import count_links_across, count_links_within
from riskflow.sources.tables import create_local_df
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(rng, sizes, noise, dim=32):
    return np.vstack(
        [rng.normal(size=dim) + noise * rng.normal(size=(size, dim)) for size in sizes]
    )


def reference_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_job_finds_pairs_small_clusters_and_one_large_cluster(spark, corpus):
    rng = np.random.default_rng(1)
    parts = [
        make_clustered_vectors(rng, [1] * 400, 0),
        make_clustered_vectors(rng, [2] * 60 + [5, 12, 20], 0.25),
        make_clustered_vectors(rng, [300], 0.1),
    ]
    vectors = rng.permutation(
        np.vstack([*parts, make_clustered_vectors(rng, [40], 0), parts[2][:5]])
    ).astype(np.float32)
    adjacency = reference_adjacency_matrix(vectors.astype(np.float64))
    component_ids = min_component_labels(*np.nonzero(adjacency), len(adjacency))

    rows = jobs.embedding_near_dedup(
        spark, corpus(embeddings=list(enumerate(vectors.tolist())))
    ).collect()
    assert_same_rows(
        rows,
        [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n, 1.0)
            for n in range(len(adjacency))
        ],
    )


def test_nn_descent_recovers_links_missed_by_trees_and_audit_reports_recall(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(nn_descent, "_trees_needed", lambda *_: 2)
    vectors = make_clustered_vectors(np.random.default_rng(2), [14] * 25, 0.28)
    true_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)

    def measure_recall(max_passes):
        descent_settings = DescentSettings(
            k=4, leaf_size=16, max_passes=max_passes, max_descents=1
        )
        _, degrees, _, _, audited_recall = np.array(
            sorted(cluster_by_embedding(df, descent_settings).collect()), float
        ).T
        assert (degrees <= true_degrees).all() and audited_recall[0] == pytest.approx(
            np.mean(degrees[true_degrees > 0] / true_degrees[true_degrees > 0])
        )
        return audited_recall[0]

    assert measure_recall(max_passes=0) < 0.85 and "audited recall" in caplog.text
    assert measure_recall(max_passes=4) > 0.97


def test_tiled_link_counts_are_exact_within_a_loose_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=32) + rng.uniform(0.05, 0.4, (150, 1)) * rng.normal(
        size=(150, 32)
    )
    weights = rng.integers(1, 4, len(vectors))
    rows = zip(range(len(vectors)), vectors.tolist(), weights.tolist())
    nodes_df = create_local_df(
        spark, rows, "node long, vector array<double>, weight long"
    ).withColumn("component", lit(0))
    actual = dict(
        count_links_within(nodes_df, 0.9, keep, tile_side=40)
        .groupBy("node")
        .sum("weight")
        .collect()
    )
    assert [actual.get(node, 0) for node in range(len(vectors))] == (
        reference_adjacency_matrix(vectors) @ weights
    ).tolist()


def test_bridge_edge_merges_two_clusters_with_full_neighbour_lists(spark):
    angles = np.concatenate(
        [np.linspace(-0.02, 0, 50), math.acos(0.9) - 1e-4 + np.linspace(0, 0.02, 50)]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = sorted(
        cluster_by_embedding(
            create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
        ).collect()
    )
    assert [row[1:3] for row in rows] == [(49 + (n in (49, 50)), 0) for n in range(100)]


@pytest.mark.parametrize("sizes", [(400, 400), (600, 5)])
def test_nearby_dense_clusters_are_fully_connected(spark, sizes):
    centres = np.pad([[1, 0], [0.92, math.sqrt(1 - 0.92**2)]], ((0, 0), (0, 30)))
    vectors = np.repeat(centres, sizes, axis=0) + 1e-6 * np.random.default_rng(
        4
    ).normal(size=(sum(sizes), 32))
    rows = cluster_by_embedding(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    ).collect()
    assert {(row.n_links, row.component_id) for row in rows} == {(len(vectors) - 1, 0)}
    assert len(rows) == len(vectors) and sum(row.kept for row in rows) == 1


def test_tiled_link_counts_are_exact_across_clusters(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.normal(size=(120, 3)), [[0, 0, 1], [0, 0, -1]]])
    # Four clusters around two axes and one with a zero centroid; the remaining vectors are unassigned.
    projections = np.hstack([vectors[:, :2], -vectors[:, :2]]) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    component_ids = np.append(
        np.where(projections.max(axis=1) > 0.75, projections.argmax(axis=1), -1)[:-2],
        [4, 4],
    )
    weights = rng.integers(1, 4, len(vectors))
    rows = zip(
        range(len(vectors)), vectors.tolist(), weights.tolist(), component_ids.tolist()
    )
    nodes_df = create_local_df(
        spark, rows, "node long, vector array<double>, weight long, component long"
    )
    counts_df = count_links_across(
        nodes_df.filter("component >= 0"),
        nodes_df.drop("component"),
        0.9,
        keep,
        tile_side=4,
    )
    actual = dict(counts_df.groupBy("node").sum("weight").collect())
    expected = (
        reference_adjacency_matrix(vectors) & (component_ids[:, None] != component_ids)
    ) @ weights
    assert [actual.get(node, 0) for node in range(len(vectors))] == expected.tolist()


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
        (22, [3.0, 4.0, 0.0]),
    ]
    df = create_local_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (23, [-3.0, -4.0])], SCHEMA
    )
    extra_columns = {name: lit(name) for name in ("node", "vector", "weight", "kept")}
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 23)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        [
            row[:4]
            for row in cluster_by_embedding(df.withColumns(extra_columns)).collect()
        ],
        expected,
    )

"""Near-duplicate detection for embeddings, using connected components of a recall-audited nearest-neighbour graph."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from riskflow.functions.hashing import fingerprint
from riskflow.llm.components import connected_components, with_component_ids
from riskflow.llm.frames import Materializer, keep, scratch_tables
from riskflow.llm.nn_descent import DescentSettings, NeighbourGraph
from riskflow.llm.vectors import (
    UnitVectors,
    count_links_across,
    count_links_within,
    is_valid_vector,
)
from riskflow.operators.skew import lookup_join

logger = logging.getLogger(__name__)

_AUDIT_BLOCK_SIZE = 1024


def cluster_by_embedding(
    embeddings: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``) by cosine similarity and count each row's matches.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the cluster), ``kept`` (whether the row has
    that id) and ``audited_recall`` (mean recall on a sample, measured against brute-force search). No match is below
    the threshold. If a vector's neighbour list fills up with matches, all its matches are found by exact search.

    Vectors that are null, empty or zero, or contain null or non-finite elements, match nothing. Vectors of different
    dimensions never match. Identical vectors, including duplicate rows, match each other and are deduplicated before
    the search. ``component_id`` is null only if all ids in the cluster are null. Other columns are ignored.
    """
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    df = embeddings.select(
        "vec_id", col("embedding").cast(f"array<{element_type}>").alias("vector")
    )
    hash_cols = fingerprint(["vector"])
    df = df.withColumns({"usable": is_valid_vector(col("vector")), **hash_cols})
    valid_df = df.filter("usable")
    with scratch_tables(embeddings.sparkSession) as materialize:
        deduped = valid_df.groupBy(*hash_cols).agg(
            first("vector").alias("vector"), count("*").alias("weight")
        )
        nodes = materialize(
            deduped.withColumns(
                {"node": monotonically_increasing_id(), "draw": xxhash64(*hash_cols)}
            )
        )
        components, neighbour_weights, recall = _search_with_recall_audit(
            nodes, settings, materialize
        )

        match_counts = nodes.join(neighbour_weights, "node", "left").fillna(
            0, ["partners"]
        )
        match_counts = match_counts.select(
            *hash_cols, "node", expr("partners + weight - 1").alias("n_links")
        )
        joined = lookup_join(
            valid_df.select("vec_id", *hash_cols), match_counts, list(hash_cols)
        ).drop(*hash_cols)
        clusters = with_component_ids(joined, components, "vec_id", materialize).select(
            "vec_id", "n_links", "component_id"
        )
        clusters = clusters.union(
            df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id")
        )
        return keep(
            clusters.withColumns(
                {"kept": expr("vec_id <=> component_id"), "audited_recall": lit(recall)}
            )
        )


def _search_with_recall_audit(
    nodes: DataFrame, settings: DescentSettings, materialize: Materializer
) -> tuple[DataFrame, DataFrame, float]:
    sample = (
        nodes.select("node", "vector", "draw")
        .orderBy("draw")
        .limit(settings.audit_size)
        .toArrow()
    )
    expected = _exact_neighbour_weights(nodes, sample, settings.threshold)
    graph = NeighbourGraph(nodes, sample, settings, materialize)
    for seed in range(settings.max_descents):
        graph.descend(seed)
        components, neighbour_weights = _resolve_components(
            nodes, graph.edges, settings.threshold, materialize
        )
        actual = dict(
            neighbour_weights.filter(col("node").isin(list(expected))).collect()
        )
        recall = float(
            np.mean(
                [actual.get(node, 0) / weight for node, weight in expected.items()]
                or [1]
            )
        )
        if recall >= settings.recall:
            break
    else:
        logger.warning(
            "audited recall is %.4f after %d descents, below %s",
            recall,
            seed + 1,
            settings.recall,
        )
    return components, neighbour_weights, recall


def _resolve_components(
    nodes: DataFrame, edges: DataFrame, threshold: float, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the connected components of all matches, and each matched node's total neighbour weight (``partners``).

    The search stops early for dense nodes, so their matches are recounted, which may merge existing components.
    """
    matches = edges.filter("linked").select("node", "other")
    components = connected_components(matches, materialize)
    nodes = nodes.select("node", "vector", "weight")
    dense = materialize(
        nodes.join(edges.filter("rank = 1 AND dense"), "node", "left_semi").join(
            components, "node"
        )
    )

    undirected = matches.union(matches.select("other", "node")).distinct()
    sparse = nodes.join(dense, "node", "left_anti").selectExpr(
        "node AS other", "weight"
    )
    knn_weights = (
        lookup_join(undirected, sparse, ["other"], "inner")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = knn_weights.join(dense, "node", "left_anti")
    if not dense.isEmpty():
        cross_counts = materialize(
            count_links_across(dense, nodes, threshold, materialize)
        )
        weights = weights.union(
            count_links_within(dense, threshold, materialize)
        ).union(cross_counts.select("node", "weight"))
        new_edges = cross_counts.select("node", "component").subtract(components)
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges), materialize)
    return components, materialize(
        weights.groupBy("node").agg(F.sum("weight").alias("partners"))
    )


def _exact_neighbour_weights(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> dict[int, int]:
    """Compute each sampled node's total neighbour weight by brute force, omitting nodes with no matches."""
    query_ids = sample["node"].to_numpy()
    max_dim = nodes.agg(F.max(size("vector"))).first()[0] or 1
    queries = UnitVectors.of(sample["vector"], max_dim)

    def sum_match_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_SIZE):
                block = batch.slice(start, _AUDIT_BLOCK_SIZE)
                is_match = (
                    queries.cosines(UnitVectors.of(block["vector"], max_dim))
                    >= threshold
                )
                weights += (
                    is_match & (query_ids[:, None] != block["node"].to_numpy())
                ) @ block["weight"].to_numpy()
        yield pa.record_batch({"node": query_ids, "weight": weights}).filter(
            weights > 0
        )

    partial_sums = nodes.select("node", "vector", "weight").mapInArrow(
        sum_match_weights, "node long, weight long"
    )
    return dict(partial_sums.groupBy("node").sum("weight").collect())

"""Distributed connected components over edge lists of any size, and component id assignment for rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, xxhash64

from riskflow.llm.frames import Materializer, scratch_tables, coalesce_for_row_count
from riskflow.operators.skew import lookup_join


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``, an arbitrary representative node.

    Each iteration contracts the edges within every batch to stars around randomly chosen centres. A node that is
    in several stars connects their centres in the next, smaller graph. Even a path graph converges in a logarithmic
    number of iterations, and a high-degree node is sent to a task once per batch rather than once per edge.
    """
    with scratch_tables(edges.sparkSession) as materialize_temp:
        edges, levels = materialize_temp(edges.toDF("node", "other")), []
        n_edges = n_remaining = edges.count()
        labels = edges.toDF("node", "component")
        while n_remaining:
            centres = (
                _contract_to_stars(edges, len(levels))
                .groupBy("node")
                .agg(collect_set("other").alias("centres"))
            )
            levels.append(
                materialize_temp(coalesce_for_row_count(centres, n_remaining))
            )
            edges = levels[-1].selectExpr(
                "centres[0] AS node",
                "explode(slice(centres, 2, size(centres))) AS other",
            )
            n_remaining = edges.count()

        for depth, level in enumerate(reversed(levels)):
            level_labels = level.select("node", col("centres")[0].alias("component"))
            if depth:
                relabelled = lookup_join(
                    level_labels, labels.toDF("component", "label"), ["component"]
                )
                level_labels = relabelled.select(
                    "node", coalesce("label", "component").alias("component")
                )
            labels = level_labels
        return materialize(coalesce_for_row_count(labels, n_edges))


def with_component_ids(
    df: DataFrame, components: DataFrame, id_column: str, materialize: Materializer
) -> DataFrame:
    """Join ``component`` onto ``df`` by ``node`` and add ``component_id``, the minimum row id in each component.

    A node missing from ``components`` is a singleton. The id is null only if all ids in the component are null.
    """
    labelled = materialize(
        lookup_join(df, components, ["node"]).withColumn(
            "component", coalesce("component", "node")
        )
    )
    min_ids = labelled.groupBy("component").agg(F.min(id_column).alias("component_id"))
    return lookup_join(labelled, min_ids, ["component"])


def min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node in each node's component, given zero-based edge endpoints ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(edges: DataFrame, iteration: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[node_indices] = np.concatenate(batch.columns[2:])
            priority_order = np.argsort(priorities)
            nodes = endpoints.dictionary.take(priority_order)
            centres = min_component_labels(
                *np.argsort(priority_order)[node_indices].reshape(2, -1), len(nodes)
            )
            yield pa.record_batch({"node": nodes, "other": nodes.take(centres)})

    priority_cols = (xxhash64(endpoint, lit(iteration)) for endpoint in edges.columns)
    return edges.select("*", *priority_cols).mapInArrow(contract_batches, edges.schema)

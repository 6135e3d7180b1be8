"""Root resolution for parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from riskflow.operators.skew import lookup_join
from riskflow.session import write_through


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root``, its ``depth``, and whether the root references a missing parent.

    Only nodes with children are resolved iteratively; a final join attaches the leaves. Nodes whose
    ancestry contains a cycle get nulls.
    """
    nodes = edges.select(
        col(node_col).alias("node"),
        col(parent_col).alias("ancestor"),
        col(node_col).alias("root"),
        lit(0).alias("depth"),
        when(isnull(parent_col), False).alias("is_orphaned"),
    )
    children = nodes.filter(~_is_resolved())
    parents = nodes.join(
        children.select(col("ancestor").alias("node")).distinct(), "node", "left_semi"
    )
    result = nodes.filter(_is_resolved()).union(
        _jump_to_ancestor(children, _resolve_ancestors(parents))
    )
    return result.select(
        col("node").alias(node_col),
        when(_is_resolved(), col("root")).alias("root"),
        when(_is_resolved(), col("depth")).alias("depth"),
        "is_orphaned",
    )


def _is_resolved() -> Column:
    return isnotnull("is_orphaned")


def _resolve_ancestors(nodes: DataFrame) -> DataFrame:
    """Apply pointer jumping to unresolved nodes until an iteration resolves no more of them.

    The distance covered doubles with each iteration, so depth d takes about log2(d) joins. Only
    nodes that were still unresolved are rewritten.
    """
    resolved, prev_n_unresolved = nodes.limit(0), None
    while True:
        progress = Observation()
        nodes = write_through(
            nodes.observe(progress, count_if(~_is_resolved()).alias("n_open"))
        )
        resolved = resolved.union(nodes.filter(_is_resolved()))
        unresolved = nodes.filter(~_is_resolved())
        all_nodes = resolved.union(unresolved)
        n_unresolved = progress.get["n_open"]
        if n_unresolved in (0, prev_n_unresolved):
            return all_nodes
        nodes = _jump_to_ancestor(unresolved, all_nodes)
        prev_n_unresolved = n_unresolved


def _jump_to_ancestor(unresolved: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. ``root`` is the node reached after ``depth`` edges; ``ancestor`` is the next."""
    ancestor_lookup = ancestors.select(
        col("node").alias("ancestor"),
        struct("ancestor", "root", "depth", "is_orphaned").alias("above"),
    )
    ancestor_state = col("above")
    return lookup_join(unresolved, ancestor_lookup, ["ancestor"]).select(
        "node",
        ancestor_state["ancestor"].alias("ancestor"),
        coalesce(ancestor_state["root"], "root").alias("root"),
        (col("depth") + zeroifnull(ancestor_state["depth"] + 1)).alias("depth"),
        when(ancestor_state.isNull(), True)
        .otherwise(ancestor_state["is_orphaned"])
        .alias("is_orphaned"),
    )

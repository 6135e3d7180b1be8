"""Task-local cosine similarity of embeddings, and exact link counts for near-duplicate groups too large to enumerate."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array_repeat,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    exists,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pi,
    posexplode,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from riskflow.llm.frames import Materializer
from riskflow.llm.text import lengths_to_offsets
from riskflow.operators.skew import lookup_join

_TILE_SIDE = 1024
_SAFETY_MARGIN = 1e-9
# The arc cosine magnifies rounding errors near 1, so angles need a wider margin than cosines.
_ANGLE_MARGIN = 1e-6


class UnitVectors(NamedTuple):
    """L2-normalized, zero-padded vectors in double precision, with their original dimensions."""

    rows: np.ndarray
    dimensions: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> UnitVectors:
        """Normalize a column of finite, non-zero vectors into a matrix with at least ``min_width`` columns."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        dimensions = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), dimensions.max(initial=min_width)))
        rows[np.arange(rows.shape[1]) < dimensions[:, None]] = (
            vectors.flatten().to_numpy()
        )
        # Scale by the largest element first so that squaring does not overflow or underflow.
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return cls(rows / np.linalg.norm(rows, axis=1, keepdims=True), dimensions)

    def part(self, selection: slice | np.ndarray) -> UnitVectors:
        """Return the selected subset of vectors."""
        return UnitVectors(self.rows[selection], self.dimensions[selection])

    def cosines(self, others: UnitVectors) -> np.ndarray:
        """Return pairwise cosine similarities with ``others``, using ``-inf`` where the dimensions differ."""
        return np.where(
            self.dimensions[:, None] == others.dimensions,
            self.rows @ others.rows.T,
            -np.inf,
        )


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-empty and non-zero, with only finite elements."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def count_links_within(
    nodes: DataFrame,
    threshold: float,
    materialize: Materializer,
    tile_side: int = _TILE_SIDE,
) -> DataFrame:
    """Return ``node``, ``weight`` rows that sum to the exact weight of each node's neighbours in its component.

    ``nodes`` must be materialized and have ``component``, ``vector`` and ``weight`` columns. Core nodes lie within
    half the threshold angle of their component's centroid. They are all linked by the triangle inequality, so they
    are counted without being compared. Non-core nodes are compared with the whole component in tiles of bounded
    size. Individual pairs are never emitted.
    """
    members = materialize(_with_core_flag(nodes, threshold))
    component_stats = members.groupBy("component").agg(
        ceil(F.count("*") / tile_side).alias("n_columns"),
        ceil(count_if(~col("core")) / tile_side).alias("n_rows"),
        F.sum(when(col("core"), col("weight"))).alias("core_weight"),
    )
    members = lookup_join(members, materialize(component_stats), ["component"])
    core_link_weights = members.filter("core").selectExpr(
        "node", "core_weight - weight AS weight"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        vectors = UnitVectors.of(tile["vector"])
        weights = tile["weight"].to_numpy()
        node_ids, is_query, is_core = (
            tile[name].to_numpy() for name in ("node", "asks", "core")
        )
        linked = (
            vectors.part(is_query).cosines(vectors.part(~is_query)) >= threshold
        ) & (node_ids[is_query, None] != node_ids[~is_query])
        link_weights = np.zeros_like(weights)
        link_weights[is_query], link_weights[~is_query] = (
            linked @ weights[~is_query],
            (weights[is_query] @ linked) * is_core[~is_query],
        )
        return pa.table({"node": node_ids, "weight": link_weights}).filter(
            link_weights > 0
        )

    columns = ["component", "node", "vector", "weight", "core"]
    tiles = _assign_tiles(
        members.filter("NOT core"), members.filter("n_rows > 0"), columns
    ).groupBy("component", "row", "column")
    return core_link_weights.union(
        tiles.applyInArrow(count_tile_links, "node long, weight long")
    )


def count_links_across(
    members: DataFrame,
    nodes: DataFrame,
    threshold: float,
    materialize: Materializer,
    tile_side: int = _TILE_SIDE,
) -> DataFrame:
    """Return ``node``, ``weight`` rows counting each link between a component and an outside node at both endpoints.

    ``members`` is a materialized subset of ``nodes`` labelled by ``component``, which each output row also carries.
    Each component is compared, in tiles of bounded size, with its candidates: the nodes whose angle to its centroid
    is at most its radius plus the threshold angle. By the triangle inequality no other node can link to it.
    Individual pairs are never emitted.
    """
    candidates = materialize(
        _find_component_candidates(
            members,
            nodes,
            materialize(_component_cosine_bounds(members, threshold)),
            tile_side,
        )
    )
    n_tiles = ceil(F.count("*") / tile_side)
    grid_sizes = candidates.groupBy("component").agg(n_tiles.alias("n_rows"))
    grid_sizes = materialize(
        grid_sizes.join(
            members.groupBy("component").agg(n_tiles.alias("n_columns")), "component"
        )
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        vectors = UnitVectors.of(tile["vector"])
        weights = tile["weight"].to_numpy()
        is_query = tile["asks"].to_numpy()
        linked = vectors.part(is_query).cosines(vectors.part(~is_query)) >= threshold
        link_weights = np.zeros_like(weights)
        link_weights[is_query], link_weights[~is_query] = (
            linked @ weights[~is_query],
            weights[is_query] @ linked,
        )
        return pa.table(
            {
                "node": tile["node"],
                "weight": link_weights,
                "component": tile["component"],
            }
        ).filter(link_weights > 0)

    sides = (
        lookup_join(side, grid_sizes, ["component"], "inner")
        for side in (candidates, members)
    )
    tiles = _assign_tiles(*sides, ["component", "node", "vector", "weight"]).groupBy(
        "component", "row", "column"
    )
    return tiles.applyInArrow(
        count_tile_links, "node long, weight long, component long"
    )


def _component_cosine_bounds(members: DataFrame, threshold: float) -> DataFrame:
    """Return each component's centroid (``vector``) and a lower bound (``least``) on its cosine with any linked node."""
    cosine = try_divide(_dot("unit", "centre"), sqrt(_dot("centre", "centre")))
    component_stats = _with_centroid(members).groupBy("component")
    component_stats = component_stats.agg(
        first("centre").alias("centre"), F.min(cosine).alias("cosine")
    )
    # If the members sum to zero, the centroid has no direction. The radius is then pi, so any direction works.
    radius = acos(least(greatest("cosine", lit(-1.0)), lit(1.0)))
    centroid = when(isnotnull("cosine"), col("centre")).otherwise(
        array_repeat(lit(1.0), size("centre"))
    )
    min_cosine = (
        cos(least(radius + math.acos(threshold) + _ANGLE_MARGIN, pi())) - _SAFETY_MARGIN
    )
    return component_stats.select(
        "component", centroid.alias("vector"), min_cosine.alias("least")
    )


def _find_component_candidates(
    members: DataFrame, nodes: DataFrame, bounds: DataFrame, tile_side: int
) -> DataFrame:
    """Return the ``nodes`` within the cosine bound of each ``component``.

    A member of one component is only a candidate for components with a higher ID, which avoids double counting.
    """

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        vectors = UnitVectors.of(tile["vector"])
        node_ids, component_ids, min_cosines, is_query = (
            tile[name].to_numpy() for name in ("node", "home", "least", "asks")
        )
        within_bound = (
            vectors.part(is_query).cosines(vectors.part(~is_query))
            >= min_cosines[~is_query]
        )
        node_idx, component_idx = np.nonzero(
            within_bound & (component_ids[is_query, None] < component_ids[~is_query])
        )
        return pa.table(
            {
                "node": node_ids[is_query][node_idx],
                "component": component_ids[~is_query][component_idx],
            }
        )

    labelled_nodes = nodes.select("node", "vector").join(
        members.select("node", "component"), "node", "left"
    )
    queries = labelled_nodes.withColumns(
        {"home": coalesce("component", lit(-(2**63))), "least": lit(1.0)}
    )
    targets = bounds.withColumns({"node": col("component"), "home": col("component")})
    sizes = {"n_rows": nodes.count(), "n_columns": bounds.count()}
    sizes = {
        name: lit(max(1, math.ceil(count / tile_side))) for name, count in sizes.items()
    }
    tiles = _assign_tiles(
        queries.withColumns(sizes),
        targets.withColumns(sizes),
        ["node", "vector", "home", "least"],
    )
    candidates = tiles.groupBy("row", "column").applyInArrow(
        find_tile_candidates, "node long, component long"
    )
    return candidates.join(nodes.select("node", "vector", "weight"), "node")


def _assign_tiles(
    queries: DataFrame, targets: DataFrame, columns: list[str]
) -> DataFrame:
    """Replicate both sides over an ``n_rows`` by ``n_columns`` grid so each query-target pair shares exactly one tile."""
    queries = queries.selectExpr(
        *columns,
        "true AS asks",
        "pmod(xxhash64(node), n_rows) AS row",
        "explode(sequence(0, n_columns - 1)) AS column",
    )
    targets = targets.selectExpr(
        *columns,
        "false AS asks",
        "explode(sequence(0, n_rows - 1)) AS row",
        "pmod(xxhash64(node), n_columns) AS column",
    )
    return queries.union(targets)


def _with_core_flag(nodes: DataFrame, threshold: float) -> DataFrame:
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _SAFETY_MARGIN
    is_core = _dot("unit", "centre") > half_angle_cosine * sqrt(
        _dot("centre", "centre")
    )
    return _with_centroid(nodes).select(*nodes.columns, is_core.alias("core"))


def _with_centroid(nodes: DataFrame) -> DataFrame:
    def normalize(vectors: pa.Array) -> pa.Array:
        rows, dimensions = UnitVectors.of(vectors)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(dimensions),
            rows[np.arange(rows.shape[1]) < dimensions[:, None]],
        )

    normalized = nodes.withColumn(
        "unit", arrow_udf(normalize, "array<double>")("vector")
    )
    sums = (
        normalized.select("component", posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("component").agg(
        array_sort(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    )
    return lookup_join(normalized, centroids, ["component"], keys=nodes)


def _dot(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )

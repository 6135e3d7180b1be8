"""An approximate k-nearest-neighbour graph of embeddings, refined by NN-descent (Dong et al., 2011).

Neighbour lists are initialised from the leaves of random-projection trees. Each pass then self-joins the graph:
the neighbours of a vector are compared pairwise in one task, and each keeps the candidates that improve its list.
A list that fills up with links doubles in size, leaving room for more links and for the below-threshold
neighbours that guide the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
    when,
)

from riskflow.functions.literals import constant_array
from riskflow.llm.frames import Materializer
from riskflow.llm.vectors import UnitVectors
from riskflow.operators.skew import lookup_join

_PROPOSALS = "node long, other long, cosine double"
# A sort key packs the tree index, one sign bit per hyperplane, and random tie-breaking bits.
_TREE_BITS, _PLANE_BITS, _DRAW_BITS = 10, 38, 15
_ROWS_PER_SLICE = 8192
_GROUPS_AT_A_TIME = 256


@dataclass(frozen=True)
class DescentSettings:
    """Parameters for NN-descent.

    Vectors are linked when their cosine similarity is at least ``threshold``. A neighbour list holds ``k`` entries
    and may grow to ``max_k``. Tree leaves hold at most ``leaf_size`` vectors, and enough trees are built for a pair
    exactly at the threshold to share a leaf with probability ``recall``.

    A descent stops when a pass finds no new link, or after ``max_passes``. If a brute-force check of ``audit_size``
    vectors against all others falls short of ``recall``, up to ``max_descents`` descents are run.
    """

    threshold: float = 0.9
    k: int = 8
    max_k: int = 32
    leaf_size: int = 256
    recall: float = 0.99
    audit_size: int = 1000
    max_passes: int = 12
    max_descents: int = 4

    def list_sizes(self) -> np.ndarray:
        """Return the list size for each link count: ``k`` doubled until it exceeds the count, capped at ``max_k``."""
        return np.array(
            [
                min(self.k << (n_links // self.k).bit_length(), self.max_k)
                for n_links in range(self.max_k + 1)
            ]
        )


class NeighbourGraph:
    """Neighbour lists for the materialised ``nodes`` (``node``, ``vector`` and a random ``draw``).

    ``sample`` is a subset of ``nodes``. ``edges`` has one row per ``node`` and neighbour ``other``. Links (edges
    that meet the threshold) are never evicted. A node is ``dense`` once it has at least ``max_k`` links; it then
    stops searching for neighbours, but remains a candidate for other nodes.
    """

    def __init__(
        self,
        nodes: DataFrame,
        sample: pa.Table,
        settings: DescentSettings,
        materialize: Materializer,
    ) -> None:
        self._nodes = nodes
        self._sample = sample
        self._settings = settings
        self._store = materialize
        self._count, n_dims = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._width = n_dims or 1
        self.edges: DataFrame | None = None

    def descend(self, seed: int) -> None:
        """Add candidates from new trees, then run local joins until no new link is found or ``max_passes`` is hit."""
        self._accept(self._from_trees(seed))
        for _ in range(self._settings.max_passes):
            self._accept(self._from_neighbours())
            if self.edges.filter("fresh AND linked").isEmpty():
                break

    def _accept(self, candidates: DataFrame) -> None:
        """Merge ``candidates`` into the lists and update each ``floor``, the similarity new candidates must exceed."""
        settings = self._settings
        all_edges = candidates.withColumn("fresh", lit(True))
        if self.edges is not None:
            all_edges = all_edges.union(
                self.edges.select("node", "other", "cosine", lit(False))
            )
        pairs = all_edges.groupBy("node", "other").agg(
            F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
        )
        node_window = Window.partitionBy("node")
        ranked = (
            pairs.withColumn("linked", col("cosine") >= settings.threshold)
            .withColumn(
                "rank", row_number().over(node_window.orderBy(desc("cosine"), "other"))
            )
            .withColumn("links", count_if("linked").over(node_window))
        )
        list_size = constant_array(settings.list_sizes().tolist(), "int")[
            least("links", lit(settings.max_k))
        ]
        top_edges = ranked.withColumn("size", list_size).filter(
            "linked OR rank <= size"
        )
        is_dense = col("links") >= settings.max_k
        cutoff = coalesce(
            F.max(expr("if(rank = size, cosine, NULL)")).over(node_window),
            lit(-math.inf),
        )
        updated_edges = top_edges.withColumns(
            {"dense": is_dense, "floor": when(is_dense, math.inf).otherwise(cutoff)}
        )
        self.edges = self._store(updated_edges.drop("links", "size"))

    def _from_trees(self, seed: int) -> DataFrame:
        """Generate candidate edges from the leaves of random-projection trees.

        Sorting by hyperplane sign bits makes each leaf contiguous; tasks process key ranges (slices) of that order.
        """
        settings = self._settings
        n_dims = self._width
        n_trees = _trees_needed(self._count, self._settings)

        def compute_sort_keys(rows: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
            vectors = UnitVectors.of(rows["vector"], n_dims).rows
            tiebreakers = rows["draw"].to_numpy() % (1 << _DRAW_BITS)
            for tree in range(n_trees):
                planes = np.random.default_rng([seed, tree]).normal(
                    size=(n_dims, _PLANE_BITS)
                )
                sign_bits = (vectors @ planes > 0) @ (1 << np.arange(_PLANE_BITS))
                yield (tree << _PLANE_BITS | sign_bits) << _DRAW_BITS | tiebreakers

        stride = max(1, len(self._sample) * _ROWS_PER_SLICE // max(self._count, 1))
        range_bounds = [
            np.sort(keys)[stride::stride] for keys in compute_sort_keys(self._sample)
        ]

        def assign_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree, keys in enumerate(compute_sort_keys(batch)):
                    slice_ids = (
                        np.searchsorted(range_bounds[tree], keys) * n_trees + tree
                    )
                    yield batch.drop_columns("draw").append_column(
                        "key", keys
                    ).append_column("slice", slice_ids)

        def compare_within_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for leaf in _split_into_leaves(batches, settings.leaf_size):
                yield _propose_neighbours(
                    leaf.append_column("floor", pa.repeat(-math.inf, len(leaf))),
                    [len(leaf)],
                    settings,
                )

        schema = self._nodes.selectExpr(
            "node", "vector", "0L AS key", "0L AS slice"
        ).schema.toNullable()
        keyed = self._nodes.select("node", "vector", "draw").mapInArrow(
            assign_slices, schema
        )
        return (
            keyed.repartition("slice")
            .sortWithinPartitions("slice", "key")
            .mapInArrow(compare_within_leaves, _PROPOSALS)
        )

    def _from_neighbours(self) -> DataFrame:
        """Generate candidate edges with a local join around each pivot whose neighbourhood changed.

        A neighbourhood consists of the pivot's neighbour list and its ``k`` nearest reverse neighbours.
        """
        settings = self._settings
        pivot_window = Window.partitionBy("pivot")
        forward = self.edges.filter(col("rank") <= settings.max_k).selectExpr(
            "node AS pivot", "other AS node", "fresh"
        )
        reverse = self.edges.filter("NOT dense").selectExpr(
            "other AS pivot", "node", "fresh", "cosine"
        )
        reverse = reverse.withColumn(
            "rank", row_number().over(pivot_window.orderBy(desc("cosine"), "node"))
        )
        neighbourhoods = forward.union(
            reverse.filter(col("rank") <= settings.k).select(*forward.columns)
        ).groupBy("pivot")
        neighbourhoods = neighbourhoods.agg(
            collect_set("node").alias("nodes"), F.max("fresh").alias("fresh")
        )
        members = self._store(
            neighbourhoods.filter("fresh").select(
                "pivot", explode("nodes").alias("node")
            )
        )

        def compare_within_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _GROUPS_AT_A_TIME):
                    groups = batch["members"].slice(start, _GROUPS_AT_A_TIME)
                    rows = pa.RecordBatch.from_struct_array(groups.flatten())
                    yield _propose_neighbours(
                        rows, groups.value_lengths().to_pylist(), settings
                    )

        cutoffs = self.edges.filter("rank = 1").select("node", "floor")
        member_vectors = lookup_join(
            members,
            self._nodes.select("node", "vector").join(cutoffs, "node"),
            ["node"],
            "inner",
        )
        groups = member_vectors.groupBy("pivot").agg(
            collect_list(struct("node", "vector", "floor")).alias("members")
        )
        return groups.select("members").mapInArrow(compare_within_groups, _PROPOSALS)


def _trees_needed(count: int, settings: DescentSettings) -> int:
    depth = math.log2(max(2 * count / settings.leaf_size, 1))
    miss_prob = 1 - (1 - math.acos(settings.threshold) / math.pi) ** depth
    tree_counts = range(1, 1 << _TREE_BITS)
    return next(
        (
            n_trees
            for n_trees in tree_counts
            if miss_prob**n_trees <= 1 - settings.recall
        ),
        tree_counts[-1],
    )


def _split_into_leaves(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into leaves of at most ``size`` rows.

    A leaf ends at the slice boundary if it is within ``size`` rows, otherwise at the shallowest tree split in range.
    """

    def find_leaf_end(rows: pa.RecordBatch) -> int:
        slice_ids, keys = (
            rows[name][: size + 1].to_numpy() for name in ("slice", "key")
        )
        n_in_slice = np.count_nonzero(slice_ids == slice_ids[0])
        return (
            n_in_slice
            if n_in_slice <= size
            else int(np.argmax(keys[:-1] ^ keys[1:])) + 1
        )

    batches, buffer = iter(batches), None
    while (batch := next(batches, None)) is not None or buffer:
        buffer = pa.concat_batches(
            [rows for rows in (buffer, batch) if rows is not None]
        )
        while len(buffer) > (0 if batch is None else size):
            leaf_end = find_leaf_end(buffer)
            yield buffer[:leaf_end]
            buffer = buffer[leaf_end:]


def _propose_neighbours(
    rows: pa.RecordBatch, group_sizes: Iterable[int], settings: DescentSettings
) -> pa.RecordBatch:
    """Return candidate edges from each row to its nearest neighbours within its group of consecutive rows.

    Candidates must exceed the row's ``floor`` and either fit in its neighbour list or preserve connectivity.
    """
    vectors = UnitVectors.of(rows["vector"])
    cutoffs = rows["floor"].to_numpy()
    list_sizes = settings.list_sizes()
    candidates, start = [], 0
    for size in group_sizes:
        group = vectors.part(slice(start, start + size))
        cosines = group.cosines(group)
        np.fill_diagonal(cosines, -np.inf)
        above_cutoff = cosines > cutoffs[start : start + size, None]
        is_linked = above_cutoff & (cosines >= settings.threshold)
        n_links = is_linked.sum(axis=1)
        capacities = np.minimum(list_sizes[np.minimum(n_links, settings.max_k)], size)
        selected = above_cutoff & (
            cosines >= np.sort(cosines, axis=1)[np.arange(size), -capacities, None]
        )
        if (n_links > capacities).any():
            selected |= _spanning_links(is_linked)
        src, dst = np.nonzero(selected)
        candidates.append((start + src, start + dst, cosines[selected]))
        start += size
    src, dst, cosine = map(np.concatenate, zip(*candidates))
    return pa.record_batch(
        {
            "node": rows["node"].take(src),
            "other": rows["node"].take(dst),
            "cosine": cosine,
        }
    )


def _spanning_links(adjacency: np.ndarray) -> np.ndarray:
    """Return a BFS spanning forest of ``adjacency``, so that truncating neighbour lists cannot disconnect clusters."""
    forest = np.zeros_like(adjacency)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(
                unvisited & adjacency[:, frontier].any(axis=1)
            )
            forest[
                next_frontier,
                frontier[adjacency[np.ix_(next_frontier, frontier)].argmax(axis=1)],
            ] = True
            frontier = next_frontier
    return forest

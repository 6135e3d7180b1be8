"""Build connected components of similar sets from MinHash band collisions, with exact Jaccard verification.

A bucket of n near-duplicates has O(n^2) pairs, but n edges are enough to connect it. Each member is therefore first
compared only with its bucket's representative. Only buckets that still span several components are searched further,
using a prefix filter (Xiao et al., 2008) to find every pair that could merge two of them. No connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from riskflow.llm.components import connected_components
from riskflow.llm.frames import Materializer, scratch_tables, coalesce_for_row_count
from riskflow.operators.skew import lookup_join, get_shuffle_partitions

# Prevents floating-point error from filtering out valid candidates; the verification itself is exact.
_THRESHOLD_TOLERANCE = 1e-6

# Approximate number of bands that a task checks for collisions at a time.
_BANDS_PER_BUCKET = 500_000
_BAND_ENTRY_DTYPE = np.dtype(
    [("band", np.int64), ("item", np.int64), ("repeated", bool)]
)


def find_band_collisions(items: DataFrame, id_column: str) -> DataFrame:
    """Return the items that share a band with another item, keeping only their colliding ``bands``.

    ``items`` must be materialised, with non-null long ids and distinct bands per item. Most bands never collide, so
    they are shuffled only once, packed into hash buckets that co-locate equal bands.
    """
    n_bands = items.agg(zeroifnull(F.sum(size("bands")))).first()[0]
    n_buckets = max(
        get_shuffle_partitions(items.sparkSession), n_bands // _BANDS_PER_BUCKET
    )

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_bucket_bands(*batch.columns, n_buckets) for batch in batches)

    def find_collisions(bucket: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(chunk.as_buffer() for chunk in bucket["filed"]), _BAND_ENTRY_DTYPE
        )
        order, is_duplicate, _ = _sort_and_flag_duplicates(entries["band"])
        matches = entries.take(order[is_duplicate | entries["repeated"][order]])
        return pa.table(
            {id_column: matches["item"].copy(), "band": matches["band"].copy()}
        )

    buckets = (
        items.select(id_column, "bands")
        .mapInArrow(bucket_batches, "shelf long, filed binary")
        .groupBy("shelf")
    )
    collisions = buckets.applyInArrow(find_collisions, f"{id_column} long, band long")
    return collisions.groupBy(id_column).agg(collect_list("band").alias("bands"))


def find_similar_components(
    sets: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a similar set.

    ``sets`` must be materialised, with columns ``node``, ``bands`` and distinct ``shingles``. Sets that share a band
    and meet the Jaccard ``threshold`` end up in the same component, and every edge used meets the threshold. Two
    empty sets are treated as equal.
    """
    n_shingles = sets.agg(zeroifnull(F.sum(size("shingles")))).first()[0]
    with scratch_tables(sets.sparkSession) as scratch:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return scratch(coalesce_for_row_count(df, n_shingles))

        # Prefer the set with the most shared bands as representative, since it is the likeliest original.
        # Break ties by the smallest set, which has the least extra content.
        priority = struct(
            size("bands").alias("shared"), (-size("shingles")).alias("brevity"), "node"
        )
        members = materialize_temp(
            sets.select(
                "node", priority.alias("standing"), explode("bands").alias("band")
            )
        )
        representatives = members.groupBy("band").agg(
            F.max("standing")["node"].alias("other")
        )
        initial_pairs = lookup_join(
            members.select("node", "band"), representatives, ["band"], "inner"
        ).filter("node <> other")
        edges = _verify_candidate_pairs(
            initial_pairs, sets, threshold, materialize_temp
        )
        components = connected_components(edges, materialize)

        labelled = materialize_temp(
            _join_components(members.select("node", "band"), components)
        )
        buckets = labelled.groupBy("band").agg(
            expr("count(*) > 2 AND min(component) <> max(component) AS split")
        )
        unresolved = (
            lookup_join(labelled, buckets.filter("split"), ["band"], "left_semi")
            .drop("band")
            .distinct()
        )
        unresolved = materialize_temp(
            sets.select("node", "shingles").join(unresolved, "node")
        )
        if unresolved.isEmpty():
            return components
        candidates = _find_cross_component_pairs(
            materialize_temp(_build_prefix_index(unresolved, threshold)),
            threshold,
            materialize_temp,
        )
        cross_edges = _verify_candidate_pairs(
            candidates, unresolved, threshold, materialize_temp
        )
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(edges.union(cross_edges), materialize)
        )


def _bucket_bands(ids: pa.Array, bands: pa.ListArray, n_buckets: int) -> pa.RecordBatch:
    """Pack a batch's bands into one binary chunk per hash bucket.

    A band duplicated within the batch is flagged and sent to its own bucket only once. Its other occurrences are
    bucketed by item id, so that very common bands do not cause skew.
    """
    keys = bands.flatten().to_numpy()
    order, is_duplicate, equals_previous = _sort_and_flag_duplicates(keys)
    entries = np.empty(len(keys), _BAND_ENTRY_DTYPE)
    entries["band"], entries["repeated"] = keys[order], is_duplicate
    entries["item"] = ids.to_numpy().repeat(bands.value_lengths().fill_null(0))[order]
    bucket_ids = (
        np.where(equals_previous, entries["item"], entries["band"]) % n_buckets
    ).astype(np.min_scalar_type(n_buckets))
    sizes = np.bincount(bucket_ids)
    chunks = np.split(
        entries.take(bucket_ids.argsort(kind="stable")), sizes[sizes > 0].cumsum()
    )[:-1]
    packed = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return pa.record_batch({"shelf": np.flatnonzero(sizes), "filed": packed})


def _sort_and_flag_duplicates(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the argsort of ``keys`` and two masks in sorted order: all duplicates, and keys equal to the previous."""
    order = keys.argsort()
    equals_previous = np.zeros(len(keys), bool)
    equals_previous[1:] = np.diff(keys[order]) == 0
    return order, equals_previous | np.roll(equals_previous, -1), equals_previous


def _join_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return the distinct ``pairs`` whose exact Jaccard similarity is at least ``threshold``."""
    pairs = materialize(pairs.select("node", "other").distinct())
    node_shingles = sets.select("node", "shingles")
    joined = lookup_join(
        pairs.join(node_shingles, "node"),
        node_shingles.toDF("other", "others"),
        ["other"],
        "inner",
        keys=pairs,
    )
    overlaps = joined.selectExpr(
        "node",
        "other",
        "size(array_intersect(shingles, others)) AS common",
        "size(shingles) + size(others) AS total",
    )
    jaccard = coalesce(try_divide("common", col("total") - col("common")), lit(1.0))
    return materialize(overlaps.filter(jaccard >= threshold).select("node", "other"))


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set's prefix: its rarest shingles, which include the rarest one it shares with any similar set.

    ``reach`` is the suffix length from this shingle on, in rarest-first order. It bounds the overlap with any set whose
    first match is this shingle. Shingles unique to one set sort first and are omitted, as they cannot match.
    """
    postings = sets.select(
        "node",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = lookup_join(postings, shared_shingles, ["shingle"], "inner").withColumn(
        "reach", row_number().over(frequency_window)
    )
    return ranked.filter(
        col("reach") >= threshold * col("size") - _THRESHOLD_TOLERANCE
    ).drop("count")


def _find_cross_component_pairs(
    prefixes: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return candidate pairs from different components that share a prefix shingle and pass the positional filter.

    For each shingle, the largest component appears on only one side of the join, so its members are never paired with
    each other. Sets that could not match even the smallest set with that shingle are pruned before the join.
    """

    def meets_min_overlap(max_overlap: Column, other_size_column: str) -> Column:
        return (
            max_overlap
            >= threshold / (1 + threshold) * (col("size") + col(other_size_column))
            - _THRESHOLD_TOLERANCE
        )

    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.min("size").alias("smallest"),
        count("*").alias("n_parties"),
    )
    shared_prefixes = lookup_join(
        prefixes,
        materialize(shingle_stats.filter("n_parties > 1")),
        ["shingle"],
        "inner",
    )
    candidates = materialize(
        shared_prefixes.filter(meets_min_overlap(col("reach"), "smallest"))
    )
    other_candidates = candidates.selectExpr(
        "shingle",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "reach AS other_reach",
    )
    joined = lookup_join(
        other_candidates,
        candidates.filter("component <> largest"),
        ["shingle"],
        "inner",
    )
    pairs = joined.filter("component <> other_component").filter(
        meets_min_overlap(least("reach", "other_reach"), "other_size")
    )
    return pairs.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )

"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within a small Hamming distance are within a smaller distance on at least one segment. Each
distinct fingerprint therefore enumerates a small Hamming ball around each of its segments, looks up the
fingerprints indexed under those values, and verifies the full distance. No matching pair is missed, and exact
duplicates are never expanded into pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, min_by, struct, xxhash64

from riskflow.functions.literals import constant_array
from riskflow.llm.components import connected_components, with_component_ids
from riskflow.llm.frames import (
    Materializer,
    nest_columns,
    keep,
    filter_by_keys,
    scratch_tables,
    unnest_columns,
)
from riskflow.llm.text import map_text, split_words
from riskflow.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in the XXH64 of over half its shingles, including duplicates.

    Words are lower-cased (ASCII only) and joined by spaces. A text with fewer than ``shingle_words`` words forms a
    single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = split_words(text)
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    return map_text(compute_fingerprint, text, "long")


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``. Texts without words
    share a fingerprint and therefore a cluster. Duplicate rows each produce an output row, ``component_id`` is null
    only if all ids in the cluster are null, and extra columns are ignored. ``text_hash`` distinguishes rows with
    the same id.
    """
    fingerprint = simhash("text", shingle_words)
    with scratch_tables(docs.sparkSession) as materialize:
        rows = materialize(
            docs.select(
                "doc_id", xxhash64("text").alias("text_hash"), fingerprint.alias("node")
            )
        )
        edges = find_hamming_pairs(
            materialize(rows.select("node").distinct()), max_distance, materialize
        )
        clusters = with_component_ids(
            rows, connected_components(edges, materialize), "doc_id", materialize
        )
        return keep(
            clusters.selectExpr(
                "doc_id",
                "node AS fingerprint",
                "component_id",
                "component",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``cluster_by_simhash`` cluster, the one with the smallest id.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    """
    clusters = cluster_by_simhash(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    min_id_rows = (
        clusters.filter("doc_id <=> component_id")
        .groupBy("component", "doc_id", "text_hash")
        .count()
    )
    representatives = min_id_rows.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash"),
        min_by("count", "text_hash").alias("count"),
    )
    representatives = keep(
        representatives.select(struct("doc_id", "text_hash").alias("identity"), "count")
    )

    rows = nest_columns(
        docs, identity=struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    matched = filter_by_keys(rows, representatives.select("identity"))
    return unnest_columns(
        matched
        if representatives.filter("count > 1").isEmpty()
        else matched.dropDuplicates(["identity"])
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Materializer,
    *,
    n_segments: int = 2,
    max_bucket: int = 10_000,
) -> DataFrame:
    """Find pairs (``node``, ``other``) of distinct 64-bit ``fingerprints`` within Hamming distance ``max_distance``.

    Scanning a bucket is quadratic in its size. Fingerprints in buckets larger than ``max_bucket`` therefore probe
    the Hamming ball around all 64 bits instead, which finds the same pairs at a fixed cost per fingerprint.
    """
    segments = [range(_BITS)[index::n_segments] for index in range(n_segments)]
    # Pigeonhole principle: if every segment differed by more than its radius, the total would exceed max_distance.
    radius, remainder = divmod(max_distance, n_segments)
    probes = [
        {"segment": _bit_mask(bits), "flip": flip_mask}
        for index, bits in enumerate(segments)
        for flip_mask in _hamming_ball_masks(bits, radius - (index > remainder))
    ]
    bucket_key = ["segment", "value"]
    node = col("node")

    def index_segments(nodes: DataFrame) -> DataFrame:
        masks = constant_array([_bit_mask(bits) for bits in segments], "long")
        return nodes.withColumn("segment", explode(masks)).withColumn(
            "value", node.bitwiseAND(col("segment"))
        )

    def join_on_segments(nodes: DataFrame) -> DataFrame:
        queries = nodes.select(
            "node", inline(constant_array(probes, "struct<segment: long, flip: long>"))
        )
        # Probe only from the larger segment value to the smaller to avoid symmetric pairs.
        queries = queries.filter("(node ^ flip) <= node").selectExpr(
            "*", "(node ^ flip) & segment AS value"
        )
        candidates = queries.join(
            index_segments(nodes).withColumnRenamed("node", "other"), bucket_key
        ).filter("flip <> 0 OR node > other")
        return candidates.filter(
            expr("bit_count(node ^ other)") <= max_distance
        ).select("node", "other")

    nodes = fingerprints.toDF("node")
    large_buckets = materialize(
        index_segments(nodes)
        .groupBy(*bucket_key)
        .count()
        .filter(col("count") > max_bucket)
    )
    if large_buckets.isEmpty():
        return join_on_segments(nodes)
    skewed_nodes = materialize(
        lookup_join(index_segments(nodes), large_buckets, bucket_key, "left_semi")
        .select("node")
        .distinct()
    )
    flip_masks = explode(
        constant_array(_hamming_ball_masks(range(_BITS), max_distance)[1:], "long")
    )
    skewed_candidates = skewed_nodes.withColumn("flip", flip_masks).selectExpr(
        "node", "node ^ flip AS other"
    )
    skewed_pairs = skewed_candidates.join(nodes.toDF("other"), "other", "left_semi")
    return join_on_segments(nodes.join(skewed_nodes, "node", "left_anti")).unionByName(
        skewed_pairs
    )


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    """Return the XOR masks that flip at most ``radius`` of ``bits``, starting with the zero mask."""
    return [
        _bit_mask(flipped)
        for n_flips in range(radius + 1)
        for flipped in itertools.combinations(bits, n_flips)
    ]


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)

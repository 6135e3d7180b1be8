"""MinHash document signatures (Broder, 1997) and near-duplicate clustering with locality-sensitive hashing (LSH)."""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, first, monotonically_increasing_id, struct

from riskflow.llm.banding import find_band_collisions, find_similar_components
from riskflow.llm.components import with_component_ids
from riskflow.llm.frames import keep, filter_by_keys, scratch_tables
from riskflow.llm.text import (
    WindowHash,
    map_text,
    odd_constants,
    text_digest,
    utf8,
    values_of,
    word_hashes,
)

_SHINGLE_BATCH_SIZE = 512


class MinHasher:
    """Computes signatures from ``n_permutations`` multiply-shift hashes, and LSH bands for a Jaccard ``threshold``.

    Bands are as selective as the signature allows, provided two sets exactly at the threshold still collide with
    probability at least ``recall``. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_permutations: int = 128,
        recall: float = 0.999,
    ) -> None:
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.n_permutations = n_permutations
        self.n_bands, self.band_rows = tune_bands(threshold, n_permutations, recall)
        self.shingles_of = WindowHash(shingle_words)
        self._factors = odd_constants("minhash factor", n_permutations)[:, None]
        self._addends = odd_constants("minhash addend", n_permutations)[:, None]
        self._band_weights = odd_constants(
            "minhash band", self.n_bands * self.band_rows
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum 32-bit shingle hash per permutation, or the maximum uint32 value for empty input."""
        min_hashes = np.full(self.n_permutations, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * shingles[start : start + _SHINGLE_BATCH_SIZE]
            permuted += self._addends
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes >> np.uint64(32)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key for each LSH band of the signature."""
        weighted = (
            self.signature(shingles)[: len(self._band_weights)] * self._band_weights
        )
        return weighted.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)

    def bands_of_each(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a row of band keys for each of one or more non-empty sets. Much faster than ``bands`` on small sets."""
        n_hashes = len(self._band_weights)
        shingles = np.concatenate(shingle_sets)
        offsets = list(itertools.accumulate(map(len, shingle_sets[:-1]), initial=0))
        min_hashes = np.full((len(shingle_sets), n_hashes), ~np.uint64(0))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            lo, hi = bisect_right(offsets, start) - 1, bisect_left(
                offsets, start + _SHINGLE_BATCH_SIZE
            )
            permuted = (
                self._factors[:n_hashes] * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            permuted += self._addends[:n_hashes]
            batch_mins = np.minimum.reduceat(
                permuted, [max(offset - start, 0) for offset in offsets[lo:hi]], axis=1
            )
            np.minimum(min_hashes[lo:hi], batch_mins.T, out=min_hashes[lo:hi])
        weighted = (min_hashes >> np.uint64(32)) * self._band_weights
        return (
            weighted.reshape(len(shingle_sets), self.n_bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signature of the full text as binary, with four bytes per permutation.

        Text shorter than one shingle forms a single shingle. Null, empty and whitespace-only texts share a fingerprint.
        """
        return map_text(lambda text: self._signature_of(text).tobytes(), text, "binary")

    def compare(self, *texts: Column | str) -> Column:
        """Return a struct for each of a row's ``texts``, with its ``fingerprint`` and ``likeness`` to the first text.

        ``likeness`` is the fraction of permutations on which two signatures agree, an estimate of Jaccard similarity.
        """
        result_type = pa.list_(
            pa.struct({"fingerprint": pa.binary(), "likeness": pa.float64()})
        )

        def compare_row(row: tuple[bytes, ...]) -> list[tuple[bytes, float]]:
            signatures = [self._signature_of(text) for text in row]
            return [
                (signature.tobytes(), np.mean(signature == signatures[0]))
                for signature in signatures
            ]

        def compare(*columns: pa.Array) -> pa.Array:
            return pa.array(
                [compare_row(row) for row in zip(*map(values_of, columns))], result_type
            )

        return arrow_udf(
            compare, "array<struct<fingerprint: binary, likeness: double>>"
        )(*map(utf8, texts))

    def _signature_of(self, text: bytes) -> np.ndarray:
        return self.signature(self.shingles_of(word_hashes(text))).astype(">u4")


def tune_bands(threshold: float, n_permutations: int, recall: float) -> tuple[int, int]:
    """Return (bands, rows per band), maximizing rows per band while still achieving ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows_per_band in range(n_permutations, 0, -1):
        for n_bands in range(1, n_permutations // rows_per_band + 1):
            if 1 - math.pow(1 - threshold**rows_per_band, n_bands) >= recall:
                return n_bands, rows_per_band
    raise ValueError(
        f"{n_permutations} permutations cannot reach a recall of {recall} at {threshold}"
    )


def cluster_by_minhash(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``doc_id``, the text ``digest`` and ``component_id`` (the cluster's minimum id) for each row of ``docs``.

    Texts are connected if they share an LSH band and the exact Jaccard similarity of their shingles meets the
    threshold. Identical texts are deduplicated before comparison. Texts with no words, including nulls, form one
    cluster. Duplicate rows each produce an output row, ``component_id`` is null only if all ids in the cluster are
    null, and other columns are ignored.
    """

    def compute_bands(text: bytes) -> np.ndarray:
        return hasher.bands(hasher.shingles_of(word_hashes(text)))

    def compute_shingles(text: bytes) -> np.ndarray:
        return np.unique(hasher.shingles_of(word_hashes(text))).view(np.int64)

    texts = docs.select("doc_id", "text", text_digest("text").alias("node"))
    with scratch_tables(docs.sparkSession) as materialize:
        banded = materialize(
            texts.select(
                "doc_id",
                "node",
                map_text(compute_bands, "text", "array<long>").alias("bands"),
            )
        )
        deduped = banded.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
        )
        nodes = materialize(deduped.withColumn("number", monotonically_increasing_id()))
        # Recompute shingles only for texts with a band collision, and only once per distinct text.
        join_key = struct("node", "doc_id").alias("identity")
        candidates = materialize(
            find_band_collisions(nodes, "number").join(
                nodes.select("number", join_key), "number"
            )
        )
        candidate_texts = filter_by_keys(
            texts.select(join_key, "text"), candidates.select("identity")
        ).dropDuplicates(["identity"])
        shingles_col = map_text(compute_shingles, "text", "array<long>").alias(
            "shingles"
        )
        shingle_sets = materialize(
            candidate_texts.join(candidates, "identity").select(
                "identity.node", "bands", shingles_col
            )
        )
        components = find_similar_components(
            shingle_sets, hasher.threshold, materialize
        )
        clusters = with_component_ids(
            banded.select("doc_id", "node"), components, "doc_id", materialize
        )
        return keep(clusters.selectExpr("doc_id", "node AS digest", "component_id"))

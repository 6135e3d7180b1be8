"""Remove paragraphs and passages that already appear in an earlier document.

Paragraphs are banded by MinHash, joined on colliding bands, verified by exact Jaccard similarity and clustered
into connected components; each component is kept only in its first document. Paragraph similarity misses a passage
copied into the middle of another paragraph, so winnowing fingerprints (anchors; Schleimer et al., 2003) are included
in the same join to detect those too. Only colliding candidates have their shingles stored and compared.

Paragraphs of any length are considered, and the minimum span length applies to runs of adjacent paragraphs. A single
edit can make a short paragraph dissimilar and break such a run, so the runs around a short duplicate paragraph are
also compared as a whole with the text around its first occurrence.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right
from collections import defaultdict
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from riskflow.llm.banding import find_band_collisions, find_similar_components
from riskflow.llm.frames import (
    Materializer,
    nest_columns,
    keep,
    scratch_tables,
    unnest_columns,
)
from riskflow.llm.minhash import MinHasher
from riskflow.llm.text import WindowHash, map_text, text_digest, values_of, word_hashes
from riskflow.operators.skew import lookup_join

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CANDIDATES_SCHEMA = """
    paragraphs array<struct<
        start: int, end: int, node: binary, bands: array<long>, shingles: array<long>,
        context: struct<text: binary, n_before: int>
    >>,
    windows array<long>, window_starts array<int>
"""
_MAX_POSITION = np.iinfo(np.int64).max
_WHITESPACE_FLAGS = bytes(bytes([byte]).isspace() for byte in range(256))
# Probing this many shingles is usually enough to show that a paragraph needs full MinHash banding.
_PROBE_SIZE = 8


def remove_duplicate_spans(
    docs: DataFrame, *, min_words: int = 50, hasher: MinHasher | None = None
) -> DataFrame:
    """Remove spans of ``text`` that appear in a document with a smaller ``doc_id``, and list them in ``removed``.

    A paragraph (a line) is a duplicate if a chain of similar paragraphs links it to an earlier document. A run of one
    or more adjacent paragraphs with at least ``min_words`` words is removed if all of them are duplicates, or if it
    surrounds a short duplicate and is similar as a whole to a run around that paragraph's first occurrence. Any run
    of that many words that an earlier document retains verbatim, ignoring whitespace and ASCII case, is also removed.
    ``removed`` holds the ``start`` and ``end`` of each span as code point offsets into the original text.

    Every row is returned, with an empty text if nothing remains. Shorter duplicates, duplicates within one document,
    and null or empty texts are unchanged. Rows with the same id count as one document and null ids sort last, so
    duplicate rows get the same result. Other columns pass through; an existing ``removed`` column is replaced.
    """
    extractor = _SpanExtractor(hasher or MinHasher(), min_words)
    key_columns = {
        "place": coalesce("doc_id", lit(_MAX_POSITION)),
        "doc": xxhash64("doc_id", "text"),
    }
    nested_docs = nest_columns(docs, text=col("text"), **key_columns)
    with scratch_tables(docs.sparkSession) as materialize:
        exact_duplicates, candidates = _find_duplicate_candidates(
            nested_docs, extractor, materialize
        )
        paragraphs = materialize(
            _find_duplicate_paragraphs(candidates, extractor, materialize)
        )
        windows = _find_duplicate_windows(
            candidates, paragraphs, min_words, materialize
        )
        spans_by_doc = keep(
            _group_spans_by_document(exact_duplicates.union(paragraphs).union(windows))
        )

    is_unchanged = col("cuts").isNull()
    edit = map_text(
        _remove_spans,
        when(~is_unchanged, col("text")),
        f"text binary, removed {_SPANS_TYPE}",
        "cuts",
    )
    edited = lookup_join(nested_docs, spans_by_doc, ["place", "doc"]).withColumn(
        "edit", edit
    )
    text = when(is_unchanged, col("text")).otherwise(col("edit.text").cast("string"))
    return unnest_columns(
        edited.select("row", text.alias("text"), "edit.removed"), "text", "removed"
    )


class _DocumentKeys(NamedTuple):
    words: np.ndarray
    borders: list[int]
    shingles: list[np.ndarray]
    bands: list[np.ndarray]
    anchors: np.ndarray


class _SpanExtractor:
    """Extracts a text's join keys and, in a second pass, the paragraphs and windows whose keys collided."""

    def __init__(self, hasher: MinHasher, min_words: int) -> None:
        self.hasher, self.min_words = hasher, min_words
        self._anchor_words = (min_words + 1) // 2
        self._grams_of = WindowHash(self._anchor_words)
        self._windows_of = WindowHash(min_words)

    def keys(self, text: bytes) -> dict[str, Any]:
        doc_keys = self._outline(text)
        return {
            "n_words": len(doc_keys.words),
            "bands": _distinct(np.concatenate([doc_keys.anchors, *doc_keys.bands])),
        }

    def suspects(self, text: bytes, collisions: pa.Array) -> dict[str, Any]:
        words, bounds, shingle_sets, band_keys, anchors = self._outline(text)
        collisions = np.sort(collisions.to_numpy())
        paragraphs = []
        lines = [line for line in text.splitlines() if line.strip()]
        collision_set = set(collisions.tolist())
        ends = bounds[1:]
        radius = 2 * self.min_words
        for start, end, all_shingles, all_bands in zip(
            bounds, ends, shingle_sets, band_keys
        ):
            if bands := sorted(collision_set.intersection(all_bands.tolist())):
                shingles = _distinct(all_shingles).view(np.int64)
                context = None
                if self.hasher.shingle_words <= end - start < self.min_words:
                    first = bisect_right(ends, start - radius)
                    last = bisect_right(ends, end + radius - 1)
                    context = (
                        b"\n".join(lines[first : last + 1]),
                        start - bounds[first],
                    )
                paragraphs.append(
                    (
                        start,
                        end,
                        xxhash.xxh3_128_digest(shingles),
                        bands,
                        shingles,
                        context,
                    )
                )
        starts = np.flatnonzero(
            collisions.take(collisions.searchsorted(anchors), mode="clip") == anchors
        ).astype(np.int32)
        windows = self._windows_of(words)[starts] if len(starts) else words[:0]
        return {
            "paragraphs": paragraphs,
            "windows": windows.view(np.int64),
            "window_starts": starts,
        }

    def similar_run(
        self, context: dict[str, Any], reference: dict[str, Any]
    ) -> tuple[int, int] | None:
        """Return the word span, relative to a paragraph's start, of the long runs around it similar to ``reference``.

        A run starts and ends with paragraphs that share a shingle with the reference, so adjacent new ones are kept.
        """
        size = self.hasher.shingle_words
        offset = context["n_before"]
        shingles, ref_shingles = (
            self.hasher.shingles_of(word_hashes(ctx["text"])).tolist()
            for ctx in (context, reference)
        )
        # Exit early: most contexts overlap too little for even the shortest run, allowing for repeated shingles.
        distinct = set(shingles)
        min_distinct = self.min_words - size + 1 - (len(shingles) - len(distinct))
        if (
            min_distinct > 0
            and len(distinct.intersection(ref_shingles)) / min_distinct
            < self.hasher.threshold
        ):
            return None

        bounds = _paragraph_boundaries(context["text"])
        ref_bounds = _paragraph_boundaries(reference["text"])
        alignment = _align_shared_words(
            shingles, ref_shingles, reference["n_before"] - offset, size
        )
        starts = []
        ends = []
        for start, end in itertools.pairwise(bounds):
            if matches := [
                ref_position
                for ref_position in alignment[start:end]
                if ref_position is not None
            ]:
                if start <= offset:
                    starts.append(
                        (start, ref_bounds[bisect_right(ref_bounds, matches[0]) - 1])
                    )
                if end > offset:
                    ends.append(
                        (end, ref_bounds[bisect_right(ref_bounds, matches[-1])])
                    )

        low = high = offset
        for (start, ref_start), (end, ref_end) in itertools.product(
            starts, reversed(ends)
        ):
            if (
                end - start >= self.min_words
                and ref_end - ref_start >= size
                and (start < low or end > high)
            ):
                run_set = set(shingles[start : end - size + 1])
                ref_set = set(ref_shingles[ref_start : ref_end - size + 1])
                n_common = len(run_set & ref_set)
                if (
                    n_common / (len(run_set) + len(ref_set) - n_common)
                    >= self.hasher.threshold
                ):
                    low, high = min(low, start), max(high, end)
        return (low - offset, high - offset) if low < high else None

    def _bands(self, shingle_sets: list[np.ndarray]) -> list[np.ndarray]:
        """Return the band keys of each shingle set. A set so small that it can only match exactly gets a single key."""

        def needs_exact_match(shingles: np.ndarray) -> bool:
            n_distinct = len(set(shingles.tolist()))
            return n_distinct / (n_distinct + 1) < self.hasher.threshold

        return [
            (
                np.array([sum(set(hashes.tolist())) % 2**63])
                if needs_exact_match(hashes[:_PROBE_SIZE]) and needs_exact_match(hashes)
                else bands
            )
            for hashes, bands in zip(
                shingle_sets,
                self.hasher.bands_of_each(shingle_sets) if shingle_sets else (),
            )
        ]

    def _outline(self, text: bytes) -> _DocumentKeys:
        """Compute each paragraph's bands and each window's anchor, the minimum hash of its half-length n-grams."""
        words = word_hashes(text)
        bounds = _paragraph_boundaries(text)
        size = self.hasher.shingle_words
        shingles = self.hasher.shingles_of(words)
        shingle_sets = [
            (
                shingles[start : end - size + 1]
                if end - start >= size
                else self.hasher.shingles_of(words[start:end])
            )
            for start, end in itertools.pairwise(bounds)
        ]
        anchors = words[:0]
        if len(words) >= self.min_words:
            anchors = _sliding_minimum(
                self._grams_of(words), self.min_words - self._anchor_words + 1
            )
        return _DocumentKeys(
            words,
            bounds,
            shingle_sets,
            self._bands(shingle_sets),
            anchors.view(np.int64),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by repeatedly doubling the width."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. ``np.unique``'s hash table is several times slower for short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _paragraph_boundaries(text: bytes) -> list[int]:
    """Return the starting word offset of each non-empty paragraph, followed by the end offset of the last."""
    return [
        0,
        *itertools.accumulate(
            filter(None, (len(line.split()) for line in text.splitlines()))
        ),
    ]


def _align_shared_words(
    shingles: list[int], ref_shingles: list[int], shift: int, size: int
) -> list[int | None]:
    """Map each word in a shared shingle to its reference position, preferring the offset closest to ``shift``."""
    ref_positions = defaultdict(list)
    alignment = [None] * (len(shingles) + size - 1)
    for position, shingle in enumerate(ref_shingles):
        ref_positions[shingle].append(position)
    for position, shingle in enumerate(shingles):
        if matches := ref_positions.get(shingle):
            index = bisect_right(matches, position + shift)
            nearest = min(
                matches[max(index - 1, 0) : index + 1],
                key=lambda pos: abs(pos - position - shift),
            )
            alignment[position : position + size] = range(nearest, nearest + size)
    return alignment


def _find_duplicate_candidates(
    docs: DataFrame, extractor: _SpanExtractor, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return full-text spans for exact duplicates, and the colliding paragraphs and windows of first occurrences."""
    with scratch_tables(docs.sparkSession) as materialize_temp:
        keys = map_text(extractor.keys, "text", "n_words int, bands array<long>")
        keyed = docs.select(
            "place", "doc", text_digest("text").alias("digest"), keys.alias("keys")
        )
        keyed = materialize_temp(keyed.select("place", "doc", "digest", "keys.*"))
        eligible_docs = keyed.filter(col("n_words") >= extractor.min_words)
        unique_docs = materialize_temp(
            keyed.groupBy("digest").agg(
                min_by("doc", "place").alias("doc"), F.first("bands").alias("bands")
            )
        )
        full_spans = eligible_docs.selectExpr(
            "place", "doc", "0 AS start", "n_words AS end"
        ).distinct()
        exact_duplicates = full_spans.join(
            unique_docs.select("doc"), "doc", "left_anti"
        ).select(*full_spans.columns)

        collisions = materialize_temp(find_band_collisions(unique_docs, "doc"))
        candidate_docs = lookup_join(
            docs.select("place", "doc", "text"),
            collisions,
            ["doc"],
            "inner",
            keys=keyed,
        )
        candidate_spans = map_text(
            extractor.suspects, "text", _CANDIDATES_SCHEMA, "bands"
        )
        candidates = candidate_docs.withColumn("parts", candidate_spans).select(
            "place", "doc", "parts.*"
        )
        return materialize(exact_duplicates), materialize(candidates)


def _find_duplicate_paragraphs(
    candidates: DataFrame, extractor: _SpanExtractor, materialize: Materializer
) -> DataFrame:
    paragraphs = candidates.select("place", "doc", inline("paragraphs"))
    with scratch_tables(candidates.sparkSession) as materialize_temp:
        nodes = paragraphs.select("node", "bands", "shingles").dropDuplicates(["node"])
        nodes = materialize_temp(nodes.withColumn("key", xxhash64("node")))
        # Most paragraphs collide only with their exact duplicates and can skip the similarity search.
        colliding_nodes = materialize_temp(
            nodes.join(find_band_collisions(nodes, "key"), "key", "left_semi").drop(
                "key"
            )
        )
        components = find_similar_components(
            colliding_nodes, extractor.hasher.threshold, materialize
        )
    labelled = lookup_join(paragraphs.drop("bands", "shingles"), components, ["node"])
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    duplicates = _exclude_first_occurrences(
        labelled,
        labelled.groupBy("component").agg(F.min("place").alias("first")),
        "component",
    )
    return _find_long_runs(duplicates, extractor.min_words).union(
        _find_near_duplicate_runs(labelled, extractor, materialize)
    )


def _find_long_runs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Return the runs of adjacent ``paragraphs`` with at least ``min_words`` words.

    Uses gaps-and-islands grouping: adjacent paragraphs are preceded by the same number of uncovered words.
    """
    doc_window = Window.partitionBy("place", "doc").orderBy("start")
    with_run_id = paragraphs.distinct().withColumn(
        "run", col("end") - F.sum(col("end") - col("start")).over(doc_window)
    )
    runs = with_run_id.groupBy("place", "doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.filter(col("end") - col("start") >= min_words).drop("run")


def _find_near_duplicate_runs(
    paragraphs: DataFrame, extractor: _SpanExtractor, materialize: Materializer
) -> DataFrame:
    """Find runs around short ``paragraphs`` that are similar to a run around their component's first occurrence."""

    def compare(*contexts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(extractor.similar_run, *map(values_of, contexts))),
            pa.list_(pa.int32()),
        )

    short_paragraphs = paragraphs.filter("context IS NOT NULL")
    first_context = min_by("context", struct("place", "start", "doc")).alias("original")
    first_occurrences = short_paragraphs.groupBy("component").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), first_context
    )
    duplicates = lookup_join(
        short_paragraphs,
        materialize(first_occurrences.filter("last > first")),
        ["component"],
        "inner",
    ).filter("place > first")
    run = arrow_udf(compare, "array<int>")("context", "original").alias("run")
    matches = materialize(duplicates.select("place", "doc", "start", run)).filter(
        "run IS NOT NULL"
    )
    return matches.selectExpr("place", "doc", "start + run[0]", "start + run[1]").toDF(
        "place", "doc", "start", "end"
    )


def _find_duplicate_windows(
    candidates: DataFrame,
    removed_spans: DataFrame,
    size: int,
    materialize: Materializer,
) -> DataFrame:
    """Find windows after their first intact occurrence. One overlapping ``removed_spans`` cannot be the kept copy."""
    windows = candidates.select("place", "doc", "windows", "window_starts")
    windows = lookup_join(
        windows,
        materialize(_group_spans_by_document(removed_spans.distinct())),
        ["place", "doc"],
    )
    windows = windows.select(
        "place", "doc", "cuts", inline(arrays_zip("windows", "window_starts"))
    )
    windows = windows.toDF("place", "doc", "cuts", "window", "start").withColumn(
        "end", col("start") + size
    )
    intact = windows.filter(
        "cuts IS NULL OR NOT exists(cuts, cut -> cut.start < end AND start < cut.end)"
    )
    return _exclude_first_occurrences(
        windows,
        materialize(intact.groupBy("window").agg(F.min("place").alias("first"))),
        "window",
    )


def _exclude_first_occurrences(
    spans: DataFrame, first_occurrences: DataFrame, join_key: str
) -> DataFrame:
    return (
        lookup_join(spans, first_occurrences, [join_key], "inner")
        .filter("place > first")
        .select("place", "doc", "start", "end")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("place", "doc").agg(
        collect_set(struct("start", "end")).alias("cuts")
    )


def _remove_spans(text: bytes, cuts: pa.Array | None) -> dict[str, Any]:
    """Remove the word spans in ``cuts``, keeping the whitespace from whichever side has more line breaks."""
    if cuts is None:
        return {"text": None, "removed": []}
    is_space = np.frombuffer(b"\1" + text.translate(_WHITESPACE_FLAGS) + b"\1", bool)
    # Segments alternate between whitespace and words, starting and ending with (possibly empty) whitespace.
    bounds = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] != is_space[:-1]), [len(text)]]
    )
    starts, ends = (
        np.bincount(offsets, minlength=len(bounds) // 2) for offsets in cuts.flatten()
    )
    is_removed = np.cumsum(starts - ends) > 0

    def slice_text(first: int, last: int) -> bytes:
        return text[bounds[first] : bounds[last]]

    chunks = []
    removed = []
    cursor = 0
    char_offset = 0
    for before, after in (
        (2 * np.flatnonzero(np.diff(is_removed, prepend=False))).reshape(-1, 2).tolist()
    ):
        start = char_offset + _count_chars(slice_text(cursor, before + 1))
        end = start + _count_chars(slice_text(before + 1, after))
        removed.append((start, end))
        chunks.append(slice_text(cursor, before))
        trailing_space = slice_text(after, after + 1)
        if before > 0 and after < len(bounds) - 2:
            chunks.append(
                max(
                    slice_text(before, before + 1),
                    trailing_space,
                    key=lambda space: space.count(b"\n"),
                )
            )
        cursor = after + 1
        char_offset = end + len(trailing_space)
    return {"text": b"".join([*chunks, slice_text(cursor, -1)]), "removed": removed}


def _count_chars(text: bytes) -> int:
    return len(text.decode(errors="replace"))

"""Test SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import itertools
import random

import pytest
import xxhash

from riskflow.limits import MAX_BROADCAST_KEYS
from riskflow.llm import jobs
from riskflow.llm.frames import keep
from riskflow.llm.simhash import drop_near_duplicates, find_hamming_pairs
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import (
    TextGenerator,
    find_connected_components,
    create_docs_df,
    make_edge_case_docs,
    shingles_of,
    min_ids_by_component,
    read_parquet_rows,
)
from tests.support import assert_same_rows, settings


def reference_simhash(text):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles_of(text, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(docs):
    return find_connected_components(
        [reference_simhash(text) for _, text in docs],
        lambda a, b: (a ^ b).bit_count() <= 2,
    )


def test_job_matches_brute_force_fingerprint_comparison(
    spark, small_dir, corpus, any_size
):
    generator = TextGenerator(1)
    original = generator.text(400)
    near_duplicates = [
        (1_000 + n, generator.edited(original, n % 4)) for n in range(100)
    ]
    docs = (
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
        + make_edge_case_docs()
        + near_duplicates
    )
    ids = [doc_id for doc_id, _ in docs]
    expected = zip(
        ids,
        (f"{reference_simhash(text):016x}" for _, text in docs),
        min_ids_by_component(ids, reference_components(docs)),
    )
    assert_same_rows(
        jobs.simhash_near_dedup(spark, corpus(documents=docs)).collect(), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "max_bucket"),
    [(0, 2, 999), (1, 2, 999), (2, 2, 999), (2, 2, 6), (3, 2, 999), (5, 3, 999)],
)
def test_finds_exactly_the_pairs_within_max_hamming_distance(
    spark, max_distance, n_segments, max_bucket
):
    rng = random.Random(max_distance)
    flip_masks = (
        sum(1 << bit for bit in rng.sample([0, 1, 2, 3, 30, 31, 32, 33, 62, 63], n % 6))
        for n in range(150)
    )
    fingerprints = {0x5A5A_1234_FFFF_0001 ^ mask for mask in flip_masks}
    signed_df = create_local_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    pairs = find_hamming_pairs(
        signed_df, max_distance, keep, n_segments=n_segments, max_bucket=max_bucket
    ).collect()
    expected = {
        frozenset((a, b))
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }
    assert {
        frozenset(value % (1 << 64) for value in pair) for pair in pairs
    } == expected


@pytest.mark.parametrize("broadcast_keys", [1_000, 0])
def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark, broadcast_keys):
    docs = (
        make_edge_case_docs()
        + [(n, "the same words again") for n in range(30)]
        + [(None, "only null ids")] * 2
    )
    docs_df = create_docs_df(spark, docs)
    labels = reference_components(docs)
    with settings(spark, {MAX_BROADCAST_KEYS.setting: broadcast_keys}):
        deduped_df = drop_near_duplicates(docs_df)
    actual = [(row.doc_id, labels[docs.index(row[:2])]) for row in deduped_df.collect()]
    assert_same_rows(
        actual,
        set(zip(min_ids_by_component([doc_id for doc_id, _ in docs], labels), labels)),
    )
    assert deduped_df.dtypes == docs_df.dtypes

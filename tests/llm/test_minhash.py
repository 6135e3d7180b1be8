"""Test MinHash Jaccard estimates, and LSH banding with verification against brute-force clustering."""

import random

import numpy as np
import pytest

from riskflow.llm.banding import find_band_collisions, find_similar_components
from riskflow.llm.frames import keep
from riskflow.llm.minhash import MinHasher, cluster_by_minhash, tune_bands
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import (
    TextGenerator,
    find_connected_components,
    create_docs_df,
    jaccard,
    make_edge_case_docs,
    shingles_of,
    min_ids_by_component,
)
from tests.support import assert_same_rows, get_physical_plan


def test_tune_bands_maximizes_selectivity_at_target_recall():
    assert tune_bands(0.8, 128, 0.999) == (18, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 4, 0.999)


def test_minhash_estimates_jaccard_similarity(spark):
    generator, hasher = TextGenerator(1), MinHasher()
    original = generator.text(2_000)
    pairs = [
        (original, generator.edited(original, n_edits))
        for n_edits in (0, 20, 100, 300, 2_000)
    ]
    pairs += [
        (None, " "),
        ("", "word"),
        ("Few  words", "few words"),
        ("few words", "words few"),
    ]
    df = create_local_df(spark, pairs, "first string, second string")
    rows = df.select(
        hasher.compare("first", "second"), hasher.fingerprint("second")
    ).collect()
    for pair, ((first, second), fingerprint) in zip(pairs, rows):
        exact = jaccard(*(set(shingles_of(text)) for text in pair))
        assert second.likeness == pytest.approx(
            exact, abs=3 * (exact * (1 - exact) / 128) ** 0.5
        )
        assert (first.likeness, second.fingerprint, len(fingerprint)) == (
            1,
            fingerprint,
            512,
        )


def test_clusters_match_brute_force(spark):
    generator = TextGenerator(2)
    original = generator.text(150)
    chain = [generator.text(150)]
    for _ in range(8):
        chain.append(generator.edited(chain[-1], 2))
    texts = [
        *chain,
        *(generator.edited(original, n % 6) for n in range(60)),
        *(generator.text(80) for _ in range(20)),
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    ids = [doc_id for doc_id, _ in docs]
    labels = find_connected_components(
        [set(shingles_of(text)) for _, text in docs], lambda a, b: jaccard(a, b) >= 0.8
    )
    clusters_df = cluster_by_minhash(create_docs_df(spark, docs), MinHasher()).select(
        "doc_id", "component_id"
    )
    assert_same_rows(clusters_df.collect(), zip(ids, min_ids_by_component(ids, labels)))


def test_large_bucket_with_dissimilar_hub_loses_no_links(spark, as_if_huge):
    rng = random.Random(3)
    shingle_sets = [
        set(range(8)) | set(rng.sample(range(8, 30), rng.randrange(6)))
        for _ in range(120)
    ]
    shingle_sets += [set(range(100, 110)), set(range(100, 108))]
    rows = [(node, [1], list(shingles)) for node, shingles in enumerate(shingle_sets)]
    df = create_local_df(
        spark, rows, "node long, bands array<long>, shingles array<long>"
    )
    actual = dict(find_similar_components(df, 0.8, keep).collect())
    expected = find_connected_components(
        shingle_sets, lambda a, b: jaccard(a, b) >= 0.8
    )
    assert (
        min_ids_by_component(
            range(len(shingle_sets)),
            [actual.get(n, n) for n in range(len(shingle_sets))],
        )
        == expected
    )
    assert 10 < len(set(expected)) < 100


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_finds_band_collisions_within_and_across_batches_without_explode(
    spark, n_partitions
):
    rows = [(n, [-(2**63), 1_000 + n, n // 2]) for n in range(-20, 21)] + [
        (50, []),
        (51, [2**63 - 1]),
    ]
    collisions_df = find_band_collisions(
        create_local_df(spark, rows, "id long, bands array<long>").repartition(
            n_partitions
        ),
        "id",
    )
    expected = {n: [-(2**63), n // 2] for n in range(-20, 20)} | {20: [-(2**63)]}
    assert {row.id: sorted(row.bands) for row in collisions_df.collect()} == expected
    assert "Generate" not in get_physical_plan(collisions_df)


def test_batched_band_hashes_match_per_set_band_hashes():
    hasher = MinHasher()
    rng = np.random.default_rng(4)
    shingle_sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 511, 30, 1_500, 6, 2)
    ]
    assert hasher.bands_of_each(shingle_sets).tolist() == [
        hasher.bands(shingles).tolist() for shingles in shingle_sets
    ]

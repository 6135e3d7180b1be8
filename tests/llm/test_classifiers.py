"""Tests for the toxicity and quality classifiers: exact k-NN search, held-out accuracy and label leakage."""

import math
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from riskflow.llm import jobs
from riskflow.llm.additive import AdditiveModel, BoostingSettings
from riskflow.llm.block_max import BlockMaxIndex, SparseVector
from riskflow.llm.examples import sample_labelled_examples
from riskflow.llm.quality import QualityModel
from riskflow.llm.toxicity import ToxicityModel
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import (
    TextGenerator,
    create_docs_df,
    make_edge_case_docs,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"
JOBS = {
    "toxic": (jobs.toxicity_scores, 5, 0, 0.5),
    "quality": (jobs.quality_scores, 4, 2, 0.7),
}


def to_sparse_vector(row):
    return SparseVector(np.flatnonzero(row), row[row > 0])


def test_index_finds_exact_neighbours_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 5, (600, 40)) * (rng.random((600, 40)) < 0.05) / 4
    matrix = matrix[np.lexsort(matrix.T)]
    index = BlockMaxIndex([to_sparse_vector(row) for row in matrix], 40, block_size=8)
    read_counts = []
    original_read = BlockMaxIndex._read
    monkeypatch.setattr(
        BlockMaxIndex,
        "_read",
        lambda *args: read_counts.append(len(args[2])) or original_read(*args),
    )
    for query in matrix[::6]:
        dot_products = matrix @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row]
        ]
        rows, scores = index.nearest(to_sparse_vector(query), 5)
        assert (rows.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )
    assert sum(read_counts) < 0.4 * 100 * 75


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(2).random((3_000, 4))
    labels = ((features[:, 1] > 0.4) != (features[:, 3] > 0.6)).astype(int)
    base, pairwise = (
        AdditiveModel.fit(features[:2_000], labels[:2_000], BoostingSettings(n_pairs=n))
        for n in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])
        for model in (base, pairwise)
    ]
    assert accuracies[0] < 0.7 and accuracies[1] > 0.93 and (1, 3) in pairwise.tables
    log_odds = pairwise.intercept + pairwise.contributions(features).sum(axis=1)
    assert pairwise.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize("label", JOBS)
def test_held_out_scores_are_accurate_and_calibrated(spark, data_root, label):
    job, n_folds, fold, threshold = JOBS[label]
    true_labels = dict(
        read_parquet_rows(data_root / "sf0.1", "labels", "doc_id", label)
    )
    rows = job(spark, str(data_root / "sf0.1")).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_parquet_rows(data_root / "sf0.1", "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)

    test_set = [
        (row, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    recalls = [
        fmean(row.predicted == y_true for row, y_true in test_set if y_true == class_id)
        for class_id in (0, 1)
    ]
    assert min(recalls) > 0.9 and max(recalls) > 0.99
    assert fmean((row.score - y_true) ** 2 for row, y_true in test_set) < 0.02


@pytest.mark.parametrize("label", JOBS)
def test_held_out_labels_do_not_leak_and_edge_case_rows_are_scored(
    spark, small_dir, corpus, label
):
    job, n_folds, fold, _ = JOBS[label]
    docs = (
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
        + make_edge_case_docs()
    )
    labels = read_parquet_rows(small_dir, "labels", "doc_id", "quality", "toxic")
    held_out = {
        doc_id for doc_id, *_ in labels if zlib.crc32(b"%d" % doc_id) % n_folds == fold
    }
    labels += [(None, 1, 1), (900, 0, 0), (908, None, 1)]
    flipped = [
        (n, 1 - quality, 1 - toxic) if n in held_out else (n, quality, toxic)
        for n, quality, toxic in labels
    ]
    baseline_scores, flipped_scores = (
        collect_sorted_rows(
            job(spark, corpus(documents=rows, labels=label_rows)).select(
                "doc_id", "held_out", "score"
            )
        )
        for rows, label_rows in ((docs, labels), (docs[::-1], flipped))
    )
    assert baseline_scores == flipped_scores and len(baseline_scores) == len(docs)
    assert all(
        held_out is not None and 0 <= score <= 1
        for _, held_out, score in baseline_scores
    )


def test_evidence_lists_nearest_examples_by_tf_idf_cosine(spark):
    # Toxic documents contain made-up insults.
    gen = TextGenerator(3)
    insults = ["grobble", "snark", "wumpus"]
    texts = [
        " ".join(gen.words(30 + n) + gen.choices(insults, k=3 * (n % 3 == 0)))
        for n in range(120)
    ]
    labels = create_local_df(
        spark, [(n, int(n % 3 == 0)) for n in range(90)], LABELS_SCHEMA
    )
    docs = create_docs_df(spark, enumerate(texts))
    model = ToxicityModel.fit(docs, labels, k=4)
    assert sorted(model.vocabulary.terms) == insults

    idf = [
        1 + math.log(121 / (1 + sum(word in text for text in texts)))
        for word in insults
    ]
    vectors = np.sqrt(
        [
            [*(Counter(text.split())[word] for word in insults), len(text.split())]
            for text in texts
        ]
    )
    vectors *= [*idf, 0.4]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for doc_id, (score, terms, evidence) in (
        docs.filter("doc_id >= 90").select("doc_id", model.judge("text")).collect()
    ):
        cosines = vectors[:90] @ vectors[doc_id]
        assert [match.cosine for match in evidence] == pytest.approx(
            sorted(cosines, reverse=True)[: len(evidence)]
        )
        assert [match.cosine for match in evidence] == pytest.approx(
            cosines[[match.example_id for match in evidence]]
        )
        assert (score > 0.5) == bool(terms) == (doc_id % 3 == 0)


def test_stems_match_unseen_forms_and_weakly_correlated_terms_are_ignored(spark):
    # Each toxic document has a unique form of a made-up insult. "the" appears in all of them and in 60% of the rest.
    gen, toxic = TextGenerator(4), range(0, 360, 3)
    texts = [
        gen.words(40)
        + [f"grobb{n:x}"] * (n in toxic)
        + ["the"] * (n in toxic or n % 5 < 3)
        for n in range(360)
    ]
    labels = create_local_df(
        spark, [(n, int(n in toxic)) for n in range(300)], LABELS_SCHEMA
    )
    docs = create_docs_df(spark, enumerate(map(" ".join, texts)))
    model = ToxicityModel.fit(docs, labels)
    assert model.vocabulary.terms == ["grobb*"]
    assert collect_sorted_rows(
        docs.filter(model.judge("text")["score"] >= 0.5).select("doc_id")
    ) == [(n,) for n in toxic]


def test_detects_rare_toxic_term_alongside_common_term(spark):
    # One made-up insult appears in 60 documents; the other in only 3, too few to stand out across all toxic documents.
    gen = TextGenerator(5)
    insults = ["snark"] * 60 + ["wumpus"] * 3 + [""] * 137
    unlabelled = ["wumpus"] * 3 + [""] * 197
    docs = create_docs_df(
        spark,
        [
            (n, f"{gen.text(20)} {insult}")
            for n, insult in enumerate(insults + unlabelled)
        ],
    )
    labels = create_local_df(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(docs, labels)
    assert model.vocabulary.terms[:2] == ["snark", "wumpus"]
    flagged = docs.filter("doc_id >= 200").filter(model.judge("text")["score"] >= 0.5)
    assert collect_sorted_rows(flagged.select("doc_id")) == [(200,), (201,), (202,)]


@pytest.mark.parametrize(
    ("model", "clean_label"), [(ToxicityModel, 0), (QualityModel, 1)]
)
@pytest.mark.parametrize("n_labels", [0, 20])
def test_all_documents_score_clean_when_labels_are_empty_or_all_clean(
    spark, model, clean_label, n_labels
):
    docs = create_docs_df(
        spark, [(n, TextGenerator(n).text(20 + n)) for n in range(20)]
    )
    labels = create_local_df(
        spark, [(n, clean_label) for n in range(n_labels)], LABELS_SCHEMA
    )
    scores = docs.select(model.fit(docs, labels).judge("text")["score"]).collect()
    assert all(abs(score - clean_label) < 0.1 for (score,) in scores)


def test_samples_only_valid_labels_with_matching_documents(spark):
    docs = create_docs_df(spark, [(n, str(n)) for n in range(6)] + [(None, "no id")])
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 2),
        (None, 1),
        (99, 1),
    ]
    labels_df = create_local_df(spark, labels, LABELS_SCHEMA)
    assert collect_sorted_rows(sample_labelled_examples(docs, labels_df, 2)) == [
        (0, "0", 1),
        (1, "1", 0),
    ]
    assert sample_labelled_examples(docs, labels_df, 1).count() == 1

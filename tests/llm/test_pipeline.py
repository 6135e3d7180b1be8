"""Test that pipeline stages remove only the injected defects and handle edge cases and empty tables."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskflow.llm import jobs
from riskflow.llm.frames import keep
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    read_parquet_rows,
    write_corpus,
)
from tests.support import run_concurrently

ALL_JOBS = [corpus_pipeline.run, *jobs.JOBS.values()]


def test_each_stage_removes_the_defects_it_targets(spark, medium_dir, tokenizer):
    labels = {
        doc_id: rest
        for doc_id, *rest in read_parquet_rows(
            medium_dir, "labels", "doc_id", "quality", "toxic"
        )
    }
    source_docs = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    clean_texts = list(
        dict.fromkeys(
            text
            for doc_id, text in source_docs
            if labels.get(doc_id) == [1, 0] and len(text) > 1_500
        )
    )
    # Synthetic defects: toxic text, low-quality text, a duplicate with different whitespace, and a copied passage.
    defective_docs = {
        100: clean_texts[5].replace(" ", " idiot ", 3)
        + " stupid moron loser" * (len(clean_texts[5]) // 1_000),
        101: clean_texts[6].upper().replace(" ", "!! "),
        102: clean_texts[0].replace(" ", "  ", 1),
        103: f"{clean_texts[7]} {' '.join(clean_texts[1].split()[40:100])}",
    }
    docs_df = create_docs_df(
        spark,
        [
            *enumerate(clean_texts[:5]),
            (4, clean_texts[4]),
            *defective_docs.items(),
            *make_edge_case_docs()[:3],
        ],
    )
    docs_df = docs_df.withColumns(
        {
            "n_chars": length("text").cast("long"),
            "removed": lit("mine"),
            "score": lit(0),
        }
    )

    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = keep(stage(spark, docs_df, medium_dir))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
        assert docs_df.dtypes == input_dtypes
    clean_ids = [0, 1, 2, 3, 4]
    assert ids_by_stage == [
        [*clean_ids, 4, 101, 102, 103, 900, 901, 902],
        [*clean_ids, 4, 102, 103],
        [*clean_ids, 103],
        [*clean_ids, 103],
    ]

    expected_texts = dict(enumerate(clean_texts[:5])) | {103: clean_texts[7]}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, medium_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenizer(text)) + 1 for doc_id, text in expected_texts.items()
    }


@pytest.fixture(scope="module")
def on_empty_tables(spark, small_dir, tmp_path_factory):
    tables = dict.fromkeys(("documents", "labels", "pages", "embeddings"), [])
    data_dir = write_corpus(tmp_path_factory.mktemp("no_corpus"), small_dir, **tables)
    return run_concurrently(spark, ALL_JOBS, data_dir)


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_tables_give_empty_results(on_empty_tables, job):
    result = on_empty_tables[job].result()
    assert result.num_rows == 0 < result.num_columns

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last preserve the columns of ``docs``. Both classifiers are trained on the labelled documents in ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from riskflow.llm.frames import nest_columns, keep, read_corpus_table, unnest_columns
from riskflow.llm.jobs import QUALITY, TOXICITY, pack_documents
from riskflow.llm.simhash import drop_near_duplicates
from riskflow.llm.substrings import remove_duplicate_spans


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is classified as toxic. Null text is treated as empty."""
    return docs.filter(TOXICITY.verdict(spark, sf_dir)["score"] < TOXICITY.cut_off)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty or classified as low quality."""
    return docs.filter(QUALITY.verdict(spark, sf_dir)["score"] >= QUALITY.cut_off)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and SimHash near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document and recompute ``n_chars``. Drop documents emptied by the removal."""
    cleaned = remove_duplicate_spans(
        nest_columns(
            docs, doc_id=col("doc_id"), text=col("text"), n_chars=col("n_chars")
        )
    )
    is_unchanged = size("removed") == 0
    updated = cleaned.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return unnest_columns(
        updated.filter(is_unchanged | (col("text") != "")), "text", "n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the chunks into training sequences. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs

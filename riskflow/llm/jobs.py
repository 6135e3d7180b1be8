"""Corpus processing jobs. Each applies one operator to a full table in a data directory and returns the result."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from riskflow.llm.bpe import BytePairCodec
from riskflow.llm.embeddings import cluster_by_embedding
from riskflow.llm.frames import read_corpus_table
from riskflow.llm.minhash import MinHasher, cluster_by_minhash
from riskflow.llm.packing import tokenize_and_chunk, pack_chunks
from riskflow.llm.quality import QualityModel
from riskflow.llm.sharding import assign_shards
from riskflow.llm.simhash import cluster_by_simhash
from riskflow.llm.substrings import remove_duplicate_spans
from riskflow.llm.text import utf8
from riskflow.llm.toxicity import ToxicityModel
from riskflow.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostnames containing any of these words are the spam seeds for distrust propagation.
SPAM_WORDS = ("bets", "casino", "lottery", "poker", "porn", "viagra")

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


class ClassifierConfig(NamedTuple):
    """A classifier's target column in ``labels``, model class, held-out fold and decision threshold."""

    label: str
    model: type[ToxicityModel | QualityModel]
    n_folds: int
    held_out_fold: int
    cut_off: float

    def held_out(self) -> Column:
        """Return whether each row's ``doc_id`` is in the held-out fold. Null ids are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out_fold
        )

    def verdict(self, spark: SparkSession, data_dir: str) -> Column:
        """Fit the model on the training folds in ``data_dir`` and return its prediction for the ``text`` column."""
        labels = read_corpus_table(spark, data_dir, "labels").select(
            "doc_id", col(self.label).alias("label")
        )
        docs = read_corpus_table(spark, data_dir, "documents")
        return self.model.fit(docs, labels.filter(~self.held_out())).judge("text")

    def scores(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score``, ``predicted`` and explanation columns for every document."""
        docs = read_corpus_table(spark, data_dir, "documents")
        scored = docs.select(
            "doc_id", self.verdict(spark, data_dir).alias("verdict")
        ).select("doc_id", "verdict.*")
        predicted = (col("score") >= self.cut_off).cast("int").alias("predicted")
        return scored.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted,
            *scored.columns[2:],
        )


TOXICITY = ClassifierConfig(
    "toxic", ToxicityModel, n_folds=5, held_out_fold=0, cut_off=0.5
)
QUALITY = ClassifierConfig(
    "quality", QualityModel, n_folds=4, held_out_fold=2, cut_off=0.7
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to link-graph analysis of its host."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return classify_urls(pages, URL_RULES, spam_words=SPAM_WORDS).drop("url", "html")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count with digests of the ids and the decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into as few training sequences as possible and return each chunk's placement."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack any DataFrame of documents, as in ``best_fit_packing``."""
    codec = BytePairCodec.from_tokenizer_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    chunks = tokenize_and_chunk(docs, codec, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the top contributing words and nearest examples as explanations."""
    return TOXICITY.scores(spark, data_dir)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect documents with Jaccard similarity >= 0.8 and label each with the minimum id in its component."""
    return cluster_by_minhash(
        read_corpus_table(spark, data_dir, "documents"), MinHasher()
    ).drop("digest")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect embeddings with cosine similarity >= 0.9 and mark the minimum id in each component as kept."""
    return cluster_by_embedding(read_corpus_table(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and spans of 50 or more words that already appear in an earlier document."""
    deduped = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn(
        "removed_chars",
        expr("aggregate(removed, 0L, (n, cut) -> n + cut.end - cut.start)"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect documents within Hamming distance 2 and return each one's SimHash and its component's minimum id."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and report the feature that lowers its score the most."""
    return QUALITY.scores(spark, data_dir)


def feistel_shards(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Pseudorandomly assign documents to 40 shards whose row counts differ by at most one, without shuffling text."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    sharded = assign_shards(records, records.columns, N_SHARDS, seed=seed)
    return sharded.selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "row_number",
    )


_ORDERED_JOBS = (
    url_verdicts,
    toxicity_scores,
    quality_scores,
    minhash_near_dedup,
    simhash_near_dedup,
    embedding_near_dedup,
    substring_dedup,
    bpe_round_trip,
    best_fit_packing,
    feistel_shards,
)
JOBS = {job.__name__: job for job in _ORDERED_JOBS}


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

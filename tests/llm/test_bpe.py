"""Tests that byte-pair encoding matches the reference tokenizers and round-trips text."""

import base64
import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from riskflow.llm import bpe, jobs
from riskflow.llm.bpe import SPLIT_PATTERN, BytePairCodec
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import (
    TextGenerator,
    create_docs_df,
    make_edge_case_docs,
    read_parquet_rows,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "it's they'RE we've 'll ''s <|endoftext|>",
    "  two  spaces \n\n\n tabs\t\t end  ",
    "aaaaaaa abababababa ======= 00000000000",
    "a" * 20_001 + " " * 700 + "".join(TextGenerator(1).choices("etaoinshr", k=3_000)),
    "日本語のテキスト ١٢٣ \u2003\u0085\x1f x\u0301",
]
# Letters and digits added in Unicode 16 and 17, plus a permanently unassigned code point.
RECENT_UNICODE_CHARACTERS = "\u1c89\U00010d40\u088f\U00011de0\U000323b0\uffff"
RECENT_UNICODE_TEXTS = [
    f"a{char}'s 1{char}'t {char}  {char}\n\n end" for char in RECENT_UNICODE_CHARACTERS
]


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_rank_file(tokenizer_dir / "byte_bpe_50k.tiktoken")


def tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module",
    params=[
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
        "byte_bpe_50k.json",
    ],
)
def rivals(request, tokenizer_dir, tokenizer):
    path = tokenizer_dir / request.param
    if path.suffix == ".json":
        return BytePairCodec.from_tokenizer_file(path), tokenizer
    return BytePairCodec.from_rank_file(path), tiktoken_encoder(path)


def assert_same_ids(encoders, texts):
    bpe_codec, reference_encode = encoders
    token_ids = pa.concat_arrays(
        list(bpe_codec.encode_batch(pa.array(texts, pa.binary())))
    )
    assert token_ids.to_pylist() == [reference_encode(text) for text in texts]
    assert bpe_codec.decode_batch(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_merges_match_reference_for_ties_long_pieces_and_whitespace(
    rivals, monkeypatch
):
    monkeypatch.setattr(bpe, "_PIECES_AT_A_TIME", 10)
    assert_same_ids(rivals, ["", *EDGE_CASE_TEXTS, ""])


def test_splitting_matches_reference_for_recent_unicode(rivals):
    assert_same_ids(rivals, RECENT_UNICODE_TEXTS)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.text() | strategies.text("ab 's\n1é", max_size=300), max_size=5
    )
)
def test_token_ids_match_reference_for_arbitrary_text(rivals, texts):
    assert_same_ids(rivals, texts)


def test_encode_and_decode_columns_round_trip(spark, codec):
    encoded_df = create_docs_df(spark, make_edge_case_docs()).withColumn(
        "ids", codec.encode("text")
    )
    decoded_rows = encoded_df.select(
        "doc_id", codec.decode("ids").cast("string")
    ).collect()
    assert_same_rows(
        decoded_rows, [(doc_id, text or "") for doc_id, text in make_edge_case_docs()]
    )


def test_null_ids_decode_to_empty_bytes(spark, codec):
    ids_df = create_local_df(spark, [(None,), ([],), ([None, 64],)], "ids array<long>")
    assert [bytes(row[0]) for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"",
        b"",
        b"a",
    ]


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BytePairCodec.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")


def test_round_trip_job_hashes_token_ids_and_bytes_per_document(
    spark, medium_dir, corpus, tokenizer_dir
):
    docs = (
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
        + make_edge_case_docs()
        + list(enumerate(RECENT_UNICODE_TEXTS))
    )
    encode = tiktoken_encoder(tokenizer_dir / "byte_bpe_50k.tiktoken")

    def compute_expected(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = jobs.bpe_round_trip(spark, corpus(documents=docs)).collect()
    assert_same_rows(
        actual, [(doc_id, *compute_expected(text or "")) for doc_id, text in docs]
    )

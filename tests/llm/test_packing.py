"""Test that packing preserves all tokens, respects sequence capacity and computes valid lower bounds."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from riskflow.llm import jobs
from riskflow.llm.bpe import BytePairCodec
from riskflow.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    bin_count_lower_bound,
    pack_chunks,
)
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import create_docs_df, make_edge_case_docs, read_parquet_rows
from tests.support import assert_same_rows, collect_sorted_rows


def reference_best_fit(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + size <= capacity]:
            bin_loads[bin_loads.index(max(feasible_loads))] += size
        else:
            bin_loads.append(size)
    return sorted(bin_loads)


def optimal_bin_count(sizes, capacity, bin_loads=()):
    if not sizes:
        return len(bin_loads)
    candidates = {
        tuple(sorted((*bin_loads[:i], load + sizes[0], *bin_loads[i + 1 :])))
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        optimal_bin_count(sizes[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def collect_sequences(placements, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(
        placements, key=lambda chunk: (chunk.offset, chunk.length or 0)
    ):
        assert chunk.offset == sum(
            previous.length or 0 for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + (chunk.length or 0) <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(strategies.data(), strategies.integers(1, 30))
def test_lower_bound_never_exceeds_optimum_and_best_fit_matches_reference(
    data, capacity
):
    sizes = sorted(
        data.draw(
            strategies.lists(strategies.integers(0, capacity), min_size=1, max_size=7)
        ),
        reverse=True,
    )
    lower_bound = bin_count_lower_bound(*np.unique(sizes, return_counts=True), capacity)
    assert sum(sizes) / capacity <= lower_bound <= optimal_bin_count(sizes, capacity)
    assert sorted(
        np.bincount(best_fit(np.array(sizes), capacity), sizes)
    ) == reference_best_fit(sizes, capacity)


def test_lower_bound_is_tighter_than_total_size_bound():
    assert bin_count_lower_bound(np.array([34]), np.array([10]), 100) == 5
    assert bin_count_lower_bound(np.array([70, 40]), np.array([4, 4]), 100) == 6


def test_exchanges_reduce_sequence_count_and_are_independent_of_partitioning(spark):
    sizes = [random.Random(n).randrange(1, 101) for n in range(600)]
    chunks_df = create_local_df(
        spark, [*enumerate(sizes), (None, None), (None, None)], "number int, length int"
    )
    baseline_rows = pack_chunks(
        chunks_df, 100, partition_size=100, max_exchanges=0
    ).collect()
    packed_df = pack_chunks(chunks_df, 100, partition_size=100)
    assert len(collect_sequences(packed_df.collect(), 100)) < len(
        collect_sequences(baseline_rows, 100)
    )
    assert collect_sorted_rows(
        packed_df.select(chunks_df.columns)
    ) == collect_sorted_rows(chunks_df)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_chunks(chunks_df.repartition(5), 100, partition_size=100)
    )


def test_assembled_sequences_contain_chunk_token_ids(spark, tokenizer_dir, tokenizer):
    docs = [(doc_id, text and text[:300]) for doc_id, text in make_edge_case_docs()]
    codec = BytePairCodec.from_tokenizer_file(tokenizer_dir / "byte_bpe_50k.json")
    chunks_df = tokenize_and_chunk(create_docs_df(spark, docs), codec, 16, end_id=2)
    placements_df = pack_chunks(chunks_df.drop("ids"), 16)
    sequences = dict(assemble_sequences(chunks_df, placements_df).collect())
    assert sum(map(len, sequences.values())) == 4 * sum(
        len(tokenizer(text)) + 1 for _, text in docs
    )
    for chunk in placements_df.collect():
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )


def test_job_splits_only_long_documents_and_packs_close_to_single_node_best_fit(
    spark, medium_dir, corpus, tokenizer
):
    boundary_docs = [
        (2_000 + count, " a" * count) for count in (1_022, 1_023, 1_024, 2_047)
    ]
    docs = (
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
        + make_edge_case_docs()
        + boundary_docs
    )
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer(text), 2]
        ends = range(len(ids), 0, -1024)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, chunk_index, start, end - start, checksum))

    placements = jobs.best_fit_packing(spark, corpus(documents=docs)).collect()
    assert_same_rows([chunk[:5] for chunk in placements], expected)
    assert (
        len(collect_sequences(placements, 1024))
        <= len(reference_best_fit([chunk[3] for chunk in expected], 1024)) + 1
    )

"""Test that the shuffle is a permutation, is independent of partitioning and produces balanced shards."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskflow.llm import jobs
from riskflow.llm.jobs_sql import RECORD_SIZES_SQL
from riskflow.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import (
    fetch_corpus_sql_rows,
    create_docs_df,
    make_edge_case_docs,
    read_parquet_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("count", [1, 2, 3, 17, 64, 65, 1_090, 10_001])
def test_permute_is_bijective_and_inverse_round_trips(spark, count):
    permuted_df = spark.range(count).withColumn("to", permute(col("id"), count, seed=3))
    rows = permuted_df.withColumn(
        "back", permute(col("to"), count, seed=3, inverse=True)
    ).collect()
    assert (
        sorted(row.to for row in rows)
        == [row.back for row in rows]
        == list(range(count))
    )


def test_permute_handles_huge_range_without_materializing_it(spark):
    count = 7 * 10**15
    permuted_df = spark.range(count - 5, count).withColumn(
        "to", permute(col("id"), count, seed=0)
    )
    rows = permuted_df.withColumn(
        "back", permute(col("to"), count, seed=0, inverse=True)
    ).collect()
    assert all(0 <= row.to < count and row.back == row.id for row in rows)


def test_permutations_are_uncorrelated_across_seeds_and_with_ids(spark):
    permutations = np.array(
        spark.range(5_000)
        .select("id", *(permute(col("id"), 5_000, s) for s in (1, 2)))
        .collect()
    ).T
    assert (
        np.abs(
            np.corrcoef([*permutations, np.roll(permutations[1], 1)]) - np.eye(4)
        ).max()
        < 0.06
    )


def test_job_balances_forty_shards_without_python_udfs(spark, medium_dir, corpus):
    docs = (
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
        + make_edge_case_docs()
        + [(5, "copy")] * 500
    )
    data_dir = corpus(documents=docs)
    result_df = jobs.feistel_shards(spark, data_dir)
    rows = result_df.collect()
    slots_by_shard = defaultdict(list)
    assert_same_rows(
        [row[:2] for row in rows],
        fetch_corpus_sql_rows(data_dir, "documents", RECORD_SIZES_SQL),
    )
    checksums = [
        (doc_id, zlib.crc32((text or "").encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert_same_rows(
        [(row.doc_id, row.text_crc32, row.law, row.grown_shard) for row in rows],
        checksums,
    )
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert {shard: sorted(slots) for shard, slots in slots_by_shard.items()} == {
        shard: list(range(len(docs[shard::40]))) for shard in range(40)
    }
    assert "Python" not in get_physical_plan(result_df)


def test_shards_preserve_input_columns_and_are_written_in_slot_order(spark, tmp_path):
    docs_df = (
        create_docs_df(spark, make_edge_case_docs())
        .drop("tags")
        .withColumn("SLOT", lit("replaced"))
    )
    sharded_df = assign_shards(docs_df, ["doc_id", "text"], 4)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(docs_df.coalesce(1), ["doc_id", "text"], 4)
    )
    assert collect_sorted_rows(
        sharded_df.drop("shard", "slot", "row_number")
    ) == collect_sorted_rows(docs_df.drop("slot"))

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(make_edge_case_docs()[shard::4])))

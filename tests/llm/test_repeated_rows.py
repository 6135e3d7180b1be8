"""Test skew handling: duplicates of one row making up half a table are spread across tasks with correct results."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from riskflow.limits import MAX_BROADCAST_KEYS
from riskflow.llm.frames import keep, filter_by_keys
from riskflow.llm.minhash import MinHasher, cluster_by_minhash
from riskflow.llm.simhash import drop_near_duplicates
from riskflow.llm.substrings import remove_duplicate_spans
from tests.llm.corpora import TextGenerator, create_docs_df
from tests.support import settings

N_REPEATS = 120
HOT_KEY_ID = 500


@pytest.fixture
def flooded(spark, as_if_huge):
    """Yield a skewed DataFrame: half distinct documents, half copies of the first with extra whitespace."""
    distinct_docs = [(n, TextGenerator(n).text(60)) for n in range(N_REPEATS)]
    with settings(spark, {MAX_BROADCAST_KEYS.setting: 0}):
        yield keep(
            create_docs_df(
                spark,
                distinct_docs + [(HOT_KEY_ID, distinct_docs[0][1] + " ")] * N_REPEATS,
            )
        )


def test_semi_join_spreads_hot_key_across_partitions(spark, flooded):
    matched_df = filter_by_keys(
        flooded, keep(spark.range(HOT_KEY_ID, HOT_KEY_ID + 9).toDF("doc_id"))
    )
    partition_sizes = Counter(matched_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() == N_REPEATS


def test_span_removal_is_consistent_across_hot_key_partitions(flooded):
    rows = (
        remove_duplicate_spans(flooded)
        .select("doc_id", "text", spark_partition_id().alias("task"))
        .collect()
    )
    assert len(rows) == 2 * N_REPEATS
    assert all((row.text == "") == (row.doc_id == HOT_KEY_ID) for row in rows)
    assert len({row.task for row in rows if row.doc_id == HOT_KEY_ID}) > 1


def test_finds_near_duplicates_with_broadcast_disabled(flooded):
    assert sorted(
        row.doc_id for row in drop_near_duplicates(flooded).collect()
    ) == list(range(N_REPEATS))
    assignment_counts = Counter(
        cluster_by_minhash(flooded, MinHasher())
        .select("doc_id", "component_id")
        .collect()
    )
    assert assignment_counts == {(n, n): 1 for n in range(N_REPEATS)} | {
        (HOT_KEY_ID, 0): N_REPEATS
    }

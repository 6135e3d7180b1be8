"""Tests that joins, ordered scans and hierarchy traversal give the same results with and without skew handling."""

import itertools
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from riskflow.operators import ordered
from riskflow.operators.hierarchy import find_roots
from riskflow.operators.intervals import as_of_join, greatest_over_time
from riskflow.operators.ordered import look_back, with_row_number
from riskflow.operators.skew import find_hot_buckets, lookup_join
from riskflow.operators.splits import TRAIN_TEST, split_at_random
from riskflow.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows

N_ROWS = 1_200


@pytest.fixture(scope="module")
def rows():
    """Skewed rows: about a third have the key ``hot``, and another third have a null key."""
    rng = random.Random(1)
    keys = (rng.choice(["hot", None, str(rng.randrange(50))]) for _ in range(N_ROWS))
    return [
        (key, position, rng.choice([None, None, rng.randrange(9)]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def skewed(spark, rows):
    return create_local_df(
        spark, rows, "key string, position int, amount int"
    ).repartition(8)


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_groups_over_per_task_limit_are_hot(spark, skewed, as_if_huge):
    assert sorted(find_hot_buckets(skewed, ["key"]).values()) == [3, 3]
    assert find_hot_buckets(skewed, ["position"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = create_local_df(
        spark,
        [("hot", "x"), ("hot", "y"), ("7", "z"), (None, "never")],
        "key string, fact string",
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_matches_join_key_of_wider_type(spark, skewed, as_if_huge):
    rows = skewed.select(zeroifnull("amount").alias("amount"))
    lookup_df = create_local_df(
        spark, [(0, "none"), (1 << 40, "beyond an int")], "amount bigint, fact string"
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["amount"]).collect(),
        rows.join(lookup_df, "amount", "left").collect(),
    )


def test_lookup_join_salts_hot_keys_across_partitions(spark, skewed, as_if_huge):
    joined = lookup_join(
        skewed,
        create_local_df(spark, [("hot", "x")], "key string, fact string"),
        ["key"],
    )
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert all(
        len({row.task for row in rows if row.key == key}) > 1 for key in ("hot", None)
    )


def test_lookup_join_salts_hot_key_from_single_input_partition(
    spark, skewed, as_if_huge
):
    joined = lookup_join(
        skewed.coalesce(1),
        create_local_df(spark, [("hot", "x")], "key string, fact string"),
        ["key"],
    )
    assert (
        len(
            {
                row.task
                for row in joined.withColumn("task", spark_partition_id()).collect()
                if row.fact
            }
        )
        > 1
    )


def test_only_hot_group_rows_are_range_partitioned(skewed, as_if_huge):
    with mock.patch.object(
        ordered, "materialize", wraps=ordered.materialize
    ) as materialize_spy:
        look_back(skewed, ["key"], ["position"], total={"sum": col("amount")})
    assert 0.6 * N_ROWS < materialize_spy.call_args.args[0].count() < 0.75 * N_ROWS


def test_duplicate_rows_do_not_skew_random_split(spark):
    rows = create_local_df(
        spark, [(n if n % 3 else None,) for n in range(3_000)], "member_id bigint"
    )
    split = collect_sorted_rows(split_at_random(rows, TRAIN_TEST, seed=42))
    assert split == collect_sorted_rows(
        split_at_random(rows.repartition(5), TRAIN_TEST, seed=42)
    )
    assert (
        len(split) == 3_000
        and abs(sum(name == "test" for *_, name in split) - 600) < 90
    )


def test_look_back_matches_sequential_scan_per_group(skewed, rows, any_size):
    expected = []
    last_values = {}
    running_totals = Counter()
    for key, position, amount in rows:
        expected.append(
            (key, position, amount, last_values.get(key), running_totals[key])
        )
        if amount is not None:
            last_values[key] = amount
            running_totals[key] += amount
    actual = look_back(
        skewed,
        ["key"],
        ["position"],
        last={"last": col("amount")},
        total={"sum": col("amount")},
    )
    assert_same_rows(actual.collect(), expected)


def test_look_back_splits_hot_groups_across_partitions(skewed, as_if_huge):
    assert (
        largest_task_share(
            look_back(skewed, ["key"], ["position"], total={"sum": col("amount")})
        )
        < 0.3
    )


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(
    skewed, as_if_huge
):
    numbered = with_row_number(
        skewed.select(lit("same").alias("key")), ["key"], "number"
    )
    assert sorted(row.number for row in numbered.collect()) == list(
        range(1, N_ROWS + 1)
    )
    assert largest_task_share(numbered) < 0.5


def test_max_over_active_intervals_matches_brute_force(spark, any_size):
    rng = random.Random(2)
    starts = [rng.randrange(60) for _ in range(80)]
    ends = [
        None if rng.random() < 0.03 else start + rng.randrange(12) for start in starts
    ]
    interval_rows = [
        ("ab"[i % 2], i, rng.randrange(99), *bounds)
        for i, bounds in enumerate(zip(starts, ends))
    ]
    lookups = list(itertools.product("abc", range(-1, 75)))

    intervals = create_local_df(
        spark,
        interval_rows,
        "key string, id int, value int, valid_from int, valid_to int",
    )
    timeline = greatest_over_time(intervals, ["key"], ["id"], col("value"))
    actual = as_of_join(
        create_local_df(spark, lookups, "key string, time int"),
        timeline,
        ["key"],
        "time",
    )

    def get_max_active_value(key, time):
        values = (
            v
            for k, _, v, start, end in interval_rows
            if k == key and start <= time and (end is None or time < end)
        )
        return max(values, default=None)

    assert_same_rows(
        actual.collect(),
        [(*lookup, get_max_active_value(*lookup)) for lookup in lookups],
    )


def test_find_roots_handles_long_chains_missing_parents_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    edges = [
        *chain,
        (100, 999),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 200),
        (300, 300),
    ]
    expected = [(node, 0, node, False) for node, _ in chain] + [
        (100, 100, 0, True),
        (101, 100, 1, True),
    ]
    expected += [(node, None, None, None) for node in (200, 201, 202, 203, 300)]
    assert_same_rows(
        find_roots(
            create_local_df(spark, edges, "id int, parent int"), "id", "parent"
        ).collect(),
        expected,
    )

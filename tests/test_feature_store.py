"""Tests for feature table primary key constraints, metadata, upserts and lookups."""

import math

import pytest

from riskflow.operators.keys import PrimaryKeyError, validate_and_deduplicate
from riskflow.operators.lookups import FeatureLookup
from riskflow.sources.tables import create_local_df
from riskflow.stores.workspace import Workspace
from tests.support import assert_same_rows

ACCOUNTS_SCHEMA = "member_id bigint, n_accounts int, balance double"


@pytest.fixture
def store(spark, workspace):
    df = create_local_df(spark, [(1, 2, 10.0), (2, None, 20.0)], ACCOUNTS_SCHEMA)
    workspace.features.create_table(
        "accounts", "member_id", df=df, description="Accounts", data_sources=["bank"]
    )
    return workspace.features


def test_metadata_persists_across_workspace_instances(spark, store, workspace):
    table = Workspace(spark, workspace.root).features.get_table("accounts")
    assert (table.primary_keys, table.description, table.data_sources) == (
        ["member_id"],
        "Accounts",
        ["bank"],
    )


@pytest.mark.parametrize("keys", [[3, 3], [3, None]])
def test_primary_key_violation_leaves_table_unchanged(spark, store, keys):
    with pytest.raises(PrimaryKeyError):
        store.overwrite(
            "accounts",
            create_local_df(spark, [(key, 0, 0.0) for key in keys], ACCOUNTS_SCHEMA),
        )
    assert store.get_table("accounts").version == 0


def test_overwrite_can_drop_only_non_key_columns(store):
    with pytest.raises(PrimaryKeyError, match="member_id"):
        store.overwrite("accounts", store.read_table("accounts").drop("member_id"))
    store.overwrite("accounts", store.read_table("accounts").drop("balance"))
    assert store.read_table("accounts").columns == ["member_id", "n_accounts"]


@pytest.mark.parametrize(
    ("name", "error"), [("accounts", FileExistsError), ("../accounts", ValueError)]
)
def test_create_table_rejects_existing_and_unsafe_names(store, name, error):
    with pytest.raises(error):
        store.create_table(name, "member_id", schema=ACCOUNTS_SCHEMA)


def test_merge_upserts_only_source_columns_and_is_idempotent(spark, store):
    updates_df = create_local_df(
        spark, [(1, None), (3, 30.0)], "member_id bigint, balance double"
    )
    for _ in range(2):
        store.merge("accounts", updates_df)
        assert_same_rows(
            store.read_table("accounts").collect(),
            [(1, 2, None), (2, None, 20.0), (3, None, 30.0)],
        )


def test_training_set_preserves_all_spine_rows(spark, store, any_size):
    spine_df = create_local_df(
        spark, [(1, 1), (0, 1), (1, 9), (None, None)], "label int, borrower bigint"
    )
    df = store.training_set(
        spine_df,
        [FeatureLookup("accounts", "borrower")],
        "label",
        exclude_columns="borrower",
    )
    assert df.columns == ["n_accounts", "balance", "label"]
    assert_same_rows(
        df.collect(), [(2, 10.0, 1), (2, 10.0, 0), (None, None, 1), (None, None, None)]
    )


@pytest.mark.parametrize(
    ("lookup", "complaint"),
    [
        (FeatureLookup("accounts", "member_id", "income"), "no features income"),
        (FeatureLookup("accounts", "member_id"), "clash with other columns: balance"),
        (
            FeatureLookup("accounts", ["member_id", "Balance"], "n_accounts"),
            "does not match the primary key",
        ),
    ],
)
def test_lookup_rejects_unknown_features_column_collisions_and_key_mismatches(
    spark, store, lookup, complaint
):
    with pytest.raises(ValueError, match=complaint):
        store.look_up(
            create_local_df(spark, [], "member_id bigint, Balance double"), [lookup]
        )


def test_composite_key_validation_deduplicates_and_rejects_conflicts_and_null_keys(
    spark, any_size
):
    duplicates = [(1, "a", math.nan, None)] * 3
    conflicts = [(1, "b", 1.0, None), (1, "b", None, 1.0), (1, "b", None, 1.0)]
    unique = (2, "a", 0.0, 0.0)
    null_key = (2, None, 0.0, 0.0)
    df = create_local_df(
        spark,
        [*duplicates, *conflicts, unique, null_key],
        "id int, part string, x double, y double",
    )
    valid_df, rejected_df = validate_and_deduplicate(df, ["id", "part"])
    assert_same_rows(valid_df.collect(), [duplicates[0], unique])
    assert_same_rows(
        rejected_df.collect(),
        [(*row, "conflict") for row in conflicts] + [(*null_key, "null_key")],
    )

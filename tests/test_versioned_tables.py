"""Tests for versioned tables: history, time travel, failed commits, and idempotent writes."""

from functools import partial

import pytest

from riskflow.operators.ordered import newest_per_key
from riskflow.sources.tables import create_local_df
from riskflow.sources.versioned import WriteStep, VersionNotFoundError
from tests.support import SimulatedJobFailure, collect_sorted_rows, stopping_at_commit


@pytest.fixture
def table(workspace):
    return workspace.table("grades")


@pytest.fixture
def grades(spark):
    return lambda *rows: create_local_df(spark, rows, "member_id bigint, grade string")


def test_create_raises_if_table_exists(table, grades):
    table.create(grades((1, "A")))
    with pytest.raises(FileExistsError):
        table.create(grades((2, "B")))
    assert collect_sorted_rows(table.read()) == [(1, "A")]


def test_overwrite_from_same_table_preserves_history(table, grades):
    table.create(grades((1, "A"), (None, None)))
    table.overwrite(table.read().drop("member_id"))
    assert collect_sorted_rows(table.read()) == [("A",), (None,)]
    assert collect_sorted_rows(table.read(version=0)) == [(1, "A"), (None, None)]
    assert collect_sorted_rows(
        table.history().select("version", "mode", "row_count")
    ) == [(0, "create", 2), (1, "overwrite", 2)]


def test_keep_columns_fills_dropped_columns_with_nulls(table, grades):
    table.create(grades((1, "A")))
    table.overwrite(table.read().drop("member_id"), keep_columns=True)
    assert collect_sorted_rows(table.read()) == [(None, "A")]


@pytest.mark.parametrize("version", [-1, 1, 10])
def test_read_raises_for_unknown_version(table, grades, version):
    with pytest.raises(VersionNotFoundError):
        table.read()
    table.create(grades())
    with pytest.raises(VersionNotFoundError):
        table.read(version)


def test_failed_commit_does_not_create_or_skip_version(table, grades):
    table.create(grades((1, "A")))
    with stopping_at_commit(1), pytest.raises(SimulatedJobFailure):
        table.overwrite(grades((2, "B")))
    assert collect_sorted_rows(table.read()) == [(1, "A")]
    assert table.overwrite(grades((3, "C"))).version == 1
    assert table.history().count() == 2


def test_append_is_idempotent_per_writer_and_step(table, grades):
    for writer, step_number, member_id in [
        ("feed", 0, 1),
        ("feed", 0, 2),
        ("feed", 1, 3),
        ("other", 0, 4),
        ("feed", 0, 5),
    ]:
        table.append(grades((member_id, "A")), step=WriteStep(writer, step_number))
    assert collect_sorted_rows(table.read().select("member_id")) == [(1,), (3,), (4,)]


def test_append_rejects_schema_mismatch(table, grades):
    table.create(grades((1, "A")))
    with pytest.raises(ValueError, match="cannot append"):
        table.append(grades((2, "B")).drop("grade"))


def test_each_append_creates_exactly_one_version(workspace, grades):
    table = workspace.table("grades")
    assert [
        table.append(grades((member_id, "A"))).version for member_id in range(35)
    ] == list(range(35))


def test_compaction_preserves_rows_and_earlier_versions(workspace, grades):
    table = workspace.table(
        "best_grades", partial(newest_per_key, keys=["member_id"], recency=["grade"])
    )
    for step_number, grade in enumerate("CAFBEDA"):
        table.append(
            grades((step_number % 2, grade)), step=WriteStep("feed", step_number)
        )
    assert len(table.compact().parts) == 1
    assert collect_sorted_rows(table.read()) == [(0, "F"), (1, "D")]
    assert collect_sorted_rows(table.read(version=1)) == [(0, "C"), (1, "A")]
    assert table.has_applied(WriteStep("feed", 6))

"""Test helpers for comparing results, running SQL over a data directory and injecting job failures."""

import io
import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from riskflow.limits import MAX_BRANCH_ROWS, MAX_BROADCAST_NODES, MIN_HOT_GROUP_ROWS
from riskflow.schemas import TABLE_SCHEMAS
from riskflow.session import get_shared_dir
from riskflow.sources import versioned

# Force small inputs through the code paths that large, skewed inputs take on a cluster.
LARGE_SCALE_SETTINGS = {
    MIN_HOT_GROUP_ROWS.setting: 0,
    MAX_BRANCH_ROWS.setting: 200,
    MAX_BROADCAST_NODES.setting: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number, *, committed=False):
    """Fail the job just before its ``number``-th commit to any table, or just after if ``committed`` is true."""
    original_write = versioned.write_document
    commit_counter = itertools.count(1)

    def write_or_fail(*args):
        commit_number = next(commit_counter)
        if commit_number < number or (commit_number == number and committed):
            original_write(*args)
        if commit_number >= number:
            raise SimulatedJobFailure

    with mock.patch.object(versioned, "write_document", write_or_fail):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark, jobs, data_dir):
    """Run jobs in a thread pool and map each one to a completed future holding its result as an Arrow table.

    Small jobs spend most of their time waiting, so they benefit from running concurrently.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def fetch_sql_rows(data_dir, sql):
    """Return the result of ``run_sql`` as a list of tuples."""
    return list(zip(*run_sql(data_dir, sql).to_pydict().values()))


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(df):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return in_order(tuple(row) for row in df.collect())


def in_order(rows):
    def sort_key(row):
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        rounded_floats = [
            math.inf if math.isnan(v) else float(f"{v:.7g}")
            for v in row
            if isinstance(v, float)
        ]
        return [value is None for value in row], non_floats, rounded_floats

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert multiset equality, treating NaNs as equal and allowing a small tolerance for floating-point sums."""
    actual = in_order(map(tuple, actual))
    expected = in_order(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result, data_dir, sql):
    """Assert that a DataFrame or Arrow table has the same column names, types and rows as the query result."""
    actual = _normalise_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalise_table(run_sql(data_dir, sql))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _normalise_table(table):
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names)

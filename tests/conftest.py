"""Shared fixtures for the local Spark session and input data directories."""

import os
import time
from pathlib import Path

import pytest

from riskflow.plans.loans import read_cleaned_loans, build_loan_trainer
from riskflow.session import build_session
from riskflow.stores.workspace import Workspace
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use UTC because collect() converts timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseTableGenerator(1).all()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, odd_tables, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_tables}
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def any_dir(request):
    """Run a test against both the standard and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def trainer(spark, small_dir):
    return build_loan_trainer(read_cleaned_loans(spark, small_dir))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["plain", "as_if_huge"])
def any_size(request, spark):
    """Run a test against both the default and the large-scale code paths."""
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "as_if_huge" else {}):
        yield

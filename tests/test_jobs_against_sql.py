"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from riskflow.plans import JOBS
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    run_concurrently,
    settings,
)


def get_reference_sql(job):
    """Return the constant named after the job from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [job for job in JOBS.values() if get_reference_sql(job)]
INPUTS = {
    "supplied": ("medium_dir", {}),
    "odd": (
        "odd_dir",
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        },
    ),
    "odd_taken_as_huge": ("odd_dir", LARGE_SCALE_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=INPUTS)
def finished(request, spark):
    fixture_name, session_settings = INPUTS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    with settings(spark, session_settings):
        return data_dir, run_concurrently(spark, JOBS_WITH_SQL, data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(finished, job):
    data_dir, futures = finished
    assert_matches_sql(futures[job].result(), data_dir, get_reference_sql(job))

"""Tests that every job with a reference SQL query returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardfolio.check_sql import list_checked_jobs
from cardfolio.jobs import JOBS
from cardfolio.session import temporary_settings
from tests.support import assert_matches_sql

SETTINGS = {
    "medium": {},
    # Disable automatic broadcast joins to get large-cluster plans, and use a time zone with daylight saving.
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


def compare(session, job, source, settings):
    with temporary_settings(session, settings):
        assert_matches_sql(JOBS[job](session, source), job, source)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since stage scheduling dominates runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare,
            spark.newSession(),
            case["job"],
            request.getfixturevalue(case["tables"]),
            SETTINGS[case["tables"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("job", list_checked_jobs())
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()

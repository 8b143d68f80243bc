"""Verify that every job with a reference SQL statement returns the same rows as that statement.

Each job runs on the sample tables, and on the edge-case tables in a session configured to
distribute work like a cluster.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wardstar.jobs import discover_jobs
from wardstar.sqltext import load_statement, list_statement_names

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def setups(spark, spread_out, sample_data, odd_tables):
    return {
        "sample": (spark, str(sample_data / "sf0.001")),
        "odd": (spread_out, odd_tables),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""

    def run_job(job, tables):
        return JOBS[job](*setups[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "job", [name for name in JOBS if name in list_statement_names()]
)
def test_job_matches_reference_sql(results, setups, job, tables):
    _, data_dir = setups[tables]
    result = results[job, tables].result()
    assert_matches_sql(
        result, load_statement(job), data_dir, sums=job == "case_mix_scorecard"
    )

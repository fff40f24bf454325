"""Tests that compare each job with its reference SQL on the standard, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockroom.jobs import discover_jobs
from stockroom.sql import get_job_sql
from tests.support import assert_tables_equal, query

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def shops(spark, sliced_spark, shop, awkward_shop, empty_shop):
    return {
        "usual": (spark, shop),
        "awkward": (sliced_spark, awkward_shop),
        "empty": (spark, empty_shop),
    }


@pytest.fixture(scope="module")
def results(request, shops):
    """Run the selected test cases concurrently, since a single job leaves most cores idle on such small datasets."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, tables: str):
        return JOBS[name](*shops[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, shops, name, tables):
    expected = query(shops[tables][1], get_job_sql(JOBS[name]))
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0

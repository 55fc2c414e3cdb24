"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanfold import statements
from loanfold.jobs import discover_jobs
from tests.comparing import assert_same_rows

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if name in statements.texts()
}


@pytest.fixture(scope="module")
def folders(messy, medium):
    return {"messy": messy, "sample": medium}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, data):
        return JOBS_WITH_SQL[name](spark, folders[data].folder).toArrow()

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["messy", "sample"])
def test_job_matches_reference_sql(results, folders, name, data):
    expected = folders[data].of(name)
    assert expected.num_rows > 0
    assert_same_rows(results[name, data].result(), expected)

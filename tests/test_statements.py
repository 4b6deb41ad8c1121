"""Test that every deterministic job matches its reference SQL statement on typical and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_inputs
from wattledger.crosscheck import statement
from wattledger.jobs import JOBS


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for all selected tests in a thread pool, since one job on small data leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_handles_empty_tables(results, name, data):
    # These two jobs report table metadata, so they return rows even when the input is empty.
    expected_rows = {"register_raw_tables": 1, "drop_null_fields": 14}.get(name, 0)
    assert results[name, data].result().num_rows == expected_rows

"""Compare each job that has an exact result with its SQL definition or brute-force reference implementation."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from sparkscore.cli import jobs
from tests import brute_force
from tests.helpers import (
    DEFINITIONS,
    assert_same_rows,
    defined,
    check_columns_and_collect,
)

JOBS = jobs()


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Look up a job's result on a dataset. Selected jobs run concurrently, as small jobs leave most cores idle."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in module_tests)

    @cache
    def run_selected_jobs(data_dir: str) -> dict[str, Future[pa.Table]]:
        def run_job(name: str) -> pa.Table:
            return check_columns_and_collect(name, JOBS[name](spark, data_dir))

        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(run_job, name) for name in selected_jobs}

    return lambda name, data_dir: run_selected_jobs(data_dir)[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_job_matches_sql_definition(result_of, dataset, name):
    assert_same_rows(result_of(name, dataset), defined(name, dataset))


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(brute_force, name)])
def test_job_matches_brute_force_reference(result_of, dataset, name):
    assert_same_rows(result_of(name, dataset), getattr(brute_force, name)(dataset))

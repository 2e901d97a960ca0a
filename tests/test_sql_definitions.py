"""Test that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cratelake.jobs import find_jobs, read_sql_definition
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, get_physical_plan

SQL_DEFINED_JOBS = {
    name: job for name, job in find_jobs().items() if read_sql_definition(job)
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_comparison(name: str, kind: str) -> None:
        session = spark.newSession()
        if kind == "awkward":
            for key, value in LARGE_DATA_SETTINGS.items():
                session.conf.set(key, value)
        result_df = SQL_DEFINED_JOBS[name](session, data_dirs[kind])
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(
            result_df, read_sql_definition(SQL_DEFINED_JOBS[name]), data_dirs[kind]
        )

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=min(os.cpu_count(), 8))
    yield {
        (case["name"], case["kind"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, name, kind):
    comparisons[name, kind].result()

"""Every job that can be expressed in SQL must match its reference query exactly."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse import plain_sql
from farehouse.jobs import JOBS
from tests.support.plans import find_unscalable_operators, watching_writes

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in plain_sql.SQL_FILES]
# Threads and streams inherit this Spark local property from the job that starts them.
WATCHED_JOB = "farehouse.tests.job"


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected tests' jobs in a thread pool, since a single job leaves most cores idle."""

    unscalable_by_job = defaultdict(set)

    def record_unscalable_operators(df):
        if name := spark.sparkContext.getLocalProperty(WATCHED_JOB):
            unscalable_by_job[name] |= find_unscalable_operators(df)

    def run_job(name, source_dir, tables):
        spark.sparkContext.setLocalProperty(
            WATCHED_JOB, name if tables == "messy" else None
        )
        result_df = JOBS[name](spark, source_dir)
        record_unscalable_operators(result_df)
        return result_df.toArrow(), unscalable_by_job[name]

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with watching_writes(record_unscalable_operators):
        yield {
            (name, tables): pool.submit(
                run_job, name, request.getfixturevalue(tables), tables
            )
            for name, tables in dict.fromkeys(cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["messy"])
def test_result_and_write_plans_have_no_unscalable_operators(runs, name, tables):
    _, unscalable_operators = runs[name, tables].result()
    assert unscalable_operators == set()

"""Check that every job with a DuckDB reference query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from glyphtide.plans.catalog import JOBS
from tests.compare import assert_matches_sql


def _get_sql_statement(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if _get_sql_statement(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the job for each selected test case and yield futures keyed by (name, tables).

    Query planning dominates the runtime of small jobs, so they run concurrently. Each uses a new
    SparkSession, which also verifies that it does not require this package's session settings.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in [(case["name"], case["tables"]) for case in cases]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(
        result, request.getfixturevalue(tables), _get_sql_statement(name)
    )


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_handles_empty_input(results, name, tables):
    rows = results[name, tables].result().to_pylist()
    if name == "monitor_live_loop":
        assert {report["persisted"] for report in rows} == {0}
    else:
        assert rows == []

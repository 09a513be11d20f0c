"""Compare each rental job with its equivalent SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from quaymark.rental.project import load_equivalent_sql
from quaymark.rental.registry import discover_jobs
from tests.support import (
    assert_matches_sql,
    large_table_paths,
    get_physical_plan,
    sample_data_dir,
    setting,
    watching_writes,
)

JOBS = [job for job in discover_jobs().values() if load_equivalent_sql(job)]
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(plan):
    assert [node for node in FORBIDDEN_PLAN_NODES if node in plan] == []


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_dir, empty_dir):
    """Return a completed future for each selected job's comparison with its SQL.

    Small jobs spend most of their time waiting, so they run concurrently. The edge-case
    ("awkward") tables use the large-table code paths and a time zone with daylight saving.
    """
    data_dirs = {
        "sample": sample_data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[request.param]
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in test_items)

    def compare_with_sql(job):
        result_df = job(spark, data_dir)
        assert_scalable(get_physical_plan(result_df))
        assert_matches_sql(result_df, load_equivalent_sql(job), data_dir)

    with ExitStack() as stack:
        stack.enter_context(watching_writes(assert_scalable))
        if request.param == "awkward":
            stack.enter_context(large_table_paths(spark))
            stack.enter_context(
                setting(spark, "spark.sql.session.timeZone", "US/Eastern")
            )
        with ThreadPoolExecutor(6) as pool:
            return {job: pool.submit(compare_with_sql, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()

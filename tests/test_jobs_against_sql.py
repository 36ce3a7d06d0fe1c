"""Compare every job that has an exact result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rollscore.jobs import JOBS
from tests.compare import assert_same_table, run_sql


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling ``*_sql`` module, if any."""
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, data_dir):
        df = JOBS[name](spark, data_dir)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = dict.fromkeys((case["name"], case["warehouse"]) for case in selected)
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", ["odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(request, results, name, warehouse):
    actual, _ = results[name, warehouse].result()
    assert_same_table(
        actual,
        run_sql(get_reference_sql(JOBS[name]), request.getfixturevalue(warehouse)),
    )


@pytest.mark.parametrize("warehouse", ["odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_plan_has_no_cartesian_joins_or_row_wise_python_udfs(
    results, name, warehouse
):
    _, plan = results[name, warehouse].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("warehouse", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(results, name, warehouse):
    fixed_row_counts = {
        "audit_voter_file": 1,
        "backtest_imputation": 2,
        "backtest_score_ranking": 3,
        "election_rates_and_weights": 12,
        "election_sensitivity": 12,
        "election_pair_transitions": 66,
    }
    actual, _ = results[name, warehouse].result()
    assert actual.num_rows == fixed_row_counts.get(name, 0)

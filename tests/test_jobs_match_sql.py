"""Compare every job that has a reference SQL query with that query, on both typical and edge-case tables."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, treated_as_huge, write_tables
from tillwatch.cli import jobs
from tillwatch.plans import training


def get_job_sql() -> dict[str, str]:
    """Map job names to their reference SQL, if any: the matching constant in the job's companion `_sql` module."""
    sql_by_job = {}
    for name, job in JOBS.items():
        if job.__module__ != training.__name__:
            sql_by_job[name] = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_job.items() if sql}


JOBS = jobs()
SQL = get_job_sql()
# Together, these jobs cover every sliced, salted and non-broadcast code path.
SKEW_AWARE_JOBS = (
    "training_features",
    "scoring_features",
    "rolling_activity",
    "long_window_features",
    "distance_from_usual_place",
    "daily_baseline_backfill",
    "history_rolling",
    "savings_report",
    "terminal_fraud_history",
    "compromised_terminals",
    "fraud_cases",
    "points_of_compromise",
    "paired_model_test",
    "lookup_reference_stats",
)
DAILY_BATCH_JOBS = (
    "impute_batch_features",
    "feature_null_report",
    "write_predictions",
    "daily_review_yield",
    "savings_report",
    "paired_model_test",
)


def run_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the jobs for a class's selected tests concurrently, since a single job leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="class")
def typical_results(request, spark, medium_dir):
    return run_selected_jobs(request, spark, medium_dir)


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_dir):
    return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def split_results(request, spark, awkward_dir):
    with treated_as_huge(spark):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def quiet_dir(tmp_path_factory):
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("quiet"))
    return write_tables(
        data_dir, new_transactions=[], gateway_messages=[], model_scores=[]
    )


@pytest.fixture(scope="class")
def quiet_results(request, spark, quiet_dir):
    return run_selected_jobs(request, spark, quiet_dir)


class TestTypicalTables:
    @pytest.mark.parametrize("name", SQL)
    def test_job_matches_reference_sql(self, typical_results, medium_dir, name):
        assert_same_rows(typical_results[name].result(), run_sql(SQL[name], medium_dir))


class TestAwkwardTables:
    @pytest.mark.parametrize("name", SQL)
    def test_job_matches_reference_sql(self, awkward_results, awkward_dir, name):
        assert_same_rows(
            awkward_results[name].result(), run_sql(SQL[name], awkward_dir)
        )


class TestHotKeysSplit:
    @pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
    def test_job_matches_reference_sql(self, split_results, awkward_dir, name):
        assert_same_rows(split_results[name].result(), run_sql(SQL[name], awkward_dir))


class TestDayWithoutTraffic:
    @pytest.mark.parametrize("name", DAILY_BATCH_JOBS)
    def test_job_matches_reference_sql(self, quiet_results, quiet_dir, name):
        assert_same_rows(quiet_results[name].result(), run_sql(SQL[name], quiet_dir))

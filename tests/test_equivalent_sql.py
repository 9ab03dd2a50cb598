"""Compare jobs with their equivalent SQL on sample, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from cauriflow.equivalent_sql import get_equivalent_sql, list_jobs_with_sql
from cauriflow.jobs import get_all_jobs
from tests.comparison import assert_same_rows, run_sql
from tests.rows import treat_tables_as_large

ORDERED_JOBS = (
    "monthly_operator_ranking",
    "monthly_trends",
    "operator_failure_rates",
    "operator_market_share",
    "raw_to_market_share",
    "top_sender_zones",
)


@dataclass
class JobResults:
    data_dir: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[request.param]
    jobs = get_all_jobs()
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
        and item.callspec.params["outcomes"] == request.param
    ]

    def run_job(job: str) -> pa.Table:
        return jobs[job](spark.newSession(), data_dir).toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        if request.param == "awkward":
            treat_tables_as_large(monkeypatch)
        yield JobResults(
            data_dir, {job: pool.submit(run_job, job) for job in selected_jobs}
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_job_matches_equivalent_sql(outcomes, job):
    expected = run_sql(get_equivalent_sql(job), outcomes.data_dir)
    actual = outcomes.results[job].result()
    assert_same_rows(actual, expected)
    if job in ORDERED_JOBS:
        assert actual.to_pylist() == expected.to_pylist()


def test_every_sql_statement_has_a_registered_job():
    assert set(list_jobs_with_sql()) <= set(get_all_jobs())

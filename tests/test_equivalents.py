"""Check that each job matches its SQL equivalent on typical, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from faunaflow.plans.analytics import queries as analytics
from faunaflow.plans.audits import queries as audits
from faunaflow.plans.equivalents import load_equivalent_sql
from faunaflow.plans.ingestion import queries as ingestion
from faunaflow.plans.streams import queries as streams
from faunaflow.plans.warehouse import queries as warehouse
from faunaflow.session import apply_defaults
from tests.support import assert_matches_sql

SQL_BY_JOB = load_equivalent_sql()
JOBS = (
    vars(analytics) | vars(audits) | vars(ingestion) | vars(streams) | vars(warehouse)
)


@pytest.fixture(scope="session")
def comparisons(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected comparisons in background threads on a separate Spark session."""
    session = spark.newSession()
    apply_defaults(session)

    def compare_with_sql(job: str, dataset: str) -> None:
        assert_matches_sql(
            JOBS[job](session, datasets[dataset]), SQL_BY_JOB[job], datasets[dataset]
        )

    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["job"], case["dataset"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
@pytest.mark.parametrize("job", sorted(SQL_BY_JOB))
def test_job_matches_equivalent_sql(comparisons, job, dataset):
    comparisons[job, dataset].result()

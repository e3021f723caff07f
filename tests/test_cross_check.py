"""Check that each job with a SQL equivalent matches DuckDB's result on the same input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewake.governance import (
    contracts,
    manifests,
    releases,
    runs,
)
from ratewake.plans import (
    deliveries,
)
from tests.support import assert_same_rows, run_cross_check_query


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(lambda job: job(spark, small_dir).toArrow(), job)
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


READERS = [
    deliveries.bar_csv_read,
    deliveries.rate_payload_flatten,
    contracts.contract_registry_validate,
    manifests.evidence_verify,
    releases.rollback_drill_evidence,
    runs.run_materializations,
    runs.run_payload_parse,
]


@pytest.mark.parametrize("reader", READERS, ids=lambda reader: reader.__name__)
def test_reader_matches_reference_sql_on_edge_case_data(spark, odd_dir, reader):
    assert_same_rows(
        reader(spark, odd_dir), run_cross_check_query(odd_dir, reader.__name__)
    )

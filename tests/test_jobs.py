"""Compare every exact-result job with its DuckDB reference query on generated and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shortlist.jobs import JOBS, expected_sql
from tests import sample
from tests.compare import assert_matches_sql

EXACT_JOBS = [job for job in JOBS if expected_sql(job)]
RESUMABLE_JOBS = [
    job
    for job in EXACT_JOBS
    if ".streaming." in JOBS[job].__module__ and not job.endswith("_restart")
]
TWO_TOPIC_JOBS = [
    "client_sessions",
    "request_traffic_windows",
    "probe_follow_up",
    "probe_live_store",
]
LEADING_TOPICS = {
    "requests_ahead": "listing_requests",
    "probes_ahead": "probe_requests",
}
CASES = [
    *(("generated", job) for job in EXACT_JOBS),
    *(("odd", job) for job in EXACT_JOBS),
    *(("odd_in_batches", job) for job in RESUMABLE_JOBS),
    *((tables, job) for tables in LEADING_TOPICS for job in TWO_TOPIC_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since each is dominated by single-threaded query planning."""
    scratch_dir = tmp_path_factory.mktemp("batches")

    def compare(tables: str, job: str) -> int:
        if tables in ("generated", "odd"):
            tables_dir = odd_dir if tables == "odd" else str(data_dir / "sf0.001")
            return assert_matches_sql(
                JOBS[job](spark, tables_dir), expected_sql(job), tables_dir
            )
        table_data = sample.generate_edge_case_tables(seed=2)
        leading_topic = LEADING_TOPICS.get(tables)
        batches = (
            sample.split_into_lagging_batches(table_data, leading_topic)
            if leading_topic
            else sample.split_into_batches(table_data, 3)
        )
        for batch in ({**table_data, **batches[0]}, *batches[1:]):
            tables_dir = sample.write_tables(
                scratch_dir / tables / job / "tables", **batch
            )
            result_df = JOBS[job](
                spark, tables_dir, folder=str(scratch_dir / tables / job / "work")
            )
        return assert_matches_sql(result_df, expected_sql(job), tables_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["job"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_sql(comparisons, tables, job):
    n_rows = comparisons[tables, job].result()
    assert (
        n_rows > 0 or tables == "generated"
    ), "the awkward tables should give every job something to find"

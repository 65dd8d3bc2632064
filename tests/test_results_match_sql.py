"""Check that each job with a reference SQL query matches it on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, write_inputs


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def comparisons(request, spark, small_dir, tmp_path_factory):
    """Yield a comparison future per selected job. Jobs run concurrently, as one small job leaves most cores idle."""
    session, data_dir = spark.newSession(), small_dir
    if request.param != "given":
        data_dir = write_inputs(
            tmp_path_factory.mktemp("inputs"),
            **(generate_edge_case_tables(1) if request.param == "odd" else {})
        )
    if request.param == "odd":
        # Disable auto-broadcast to test the joins used for large tables, and start in a different session time zone.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")

    def compare_with_sql(job):
        assert_matches_sql(job(session, data_dir), data_dir, STATEMENTS[job])

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare_with_sql, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_result_matches_sql(comparisons, job):
    comparisons[job].result()

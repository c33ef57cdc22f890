"""Check that every job with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from backhaul.catalog import discover_jobs, get_reference_sql
from tests.support import (
    SKEW_CONF,
    ConcurrentJobRunner,
    assert_same_rows,
    collect_records,
    run_sql,
    get_sample_data_dir,
    get_selected_jobs,
    settings,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def on_sample(request, spark):
    data_dir = get_sample_data_dir("sf0.001")
    return ConcurrentJobRunner(
        lambda job: collect_records(JOBS_WITH_SQL[job](spark, data_dir)),
        get_selected_jobs(request, "on_sample"),
    )


@pytest.fixture(scope="module")
def on_odd_shop(request, spark, odd_shop):
    # The earliest edge-case orders fall in this time zone's spring-forward DST gap.
    with settings(
        spark, SKEW_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    ):
        return ConcurrentJobRunner(
            lambda job: collect_records(JOBS_WITH_SQL[job](spark, odd_shop)),
            get_selected_jobs(request, "on_odd_shop"),
        )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(on_sample, job):
    assert_same_rows(
        on_sample[job],
        run_sql(get_reference_sql(JOBS_WITH_SQL[job]), get_sample_data_dir("sf0.001")),
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_skew_handling(
    on_odd_shop, odd_shop, job
):
    assert_same_rows(
        on_odd_shop[job], run_sql(get_reference_sql(JOBS_WITH_SQL[job]), odd_shop)
    )

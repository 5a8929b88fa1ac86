"""Verify that each job expressible in SQL matches its reference query on the sample data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import gridpanel
from gridpanel import jobs
from tests.support import assert_matches_sql, assert_rows, query_expected

_SQL_FILES = {path.stem for path in Path(gridpanel.__file__).parent.rglob("*.sql")}
STATEMENTS = {name: name for name in jobs.__all__ if name in _SQL_FILES}
STATEMENTS["stream_daily_outages"] = "outages_daily"


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since one job leaves most cores idle on small data."""

    def run_job(name):
        result_df = getattr(jobs, name)(spark, data_dir)
        return result_df.columns, result_df.collect()

    tests = (
        test
        for test in request.session.items
        if test.function is test_job_matches_its_sql
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_its_sql(results, data_dir, name):
    expected = query_expected(data_dir, STATEMENTS[name])
    columns, rows = results[name].result()
    assert columns == expected.columns
    assert_rows(rows, expected.fetchall())


def test_ttest_statistics_match_sql(spark, data_dir):
    result_df = jobs.extreme_weather_ttest(spark, data_dir).drop("p_value")
    assert_matches_sql(result_df, data_dir, "welch_statistics")

"""Check that each job with a reference SQL statement returns the same result as that statement."""

import sys

import pytest

from tagtide.catalog import jobs
from tests.support import assert_same_rows, run_sql

JOBS = jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


def assert_job_matches_sql(spark, data_dir: str, job_name: str) -> None:
    result_df = JOBS[job_name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[job_name])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, sample, name):
    assert_job_matches_sql(spark, sample, name)


@pytest.mark.parametrize("name", ["match_subscriptions", "term_frequencies"])
def test_job_matches_sql_with_broadcast_disabled(spark, sample, no_broadcast, name):
    assert_job_matches_sql(spark, sample, name)


@pytest.mark.parametrize(
    "name",
    [
        "search_posts",
        "advance_cursors",
        "store_typed_posts",
        "write_csv",
        "row_index",
        "term_frequencies",
        "hashtag_groups",
    ],
)
def test_job_accepts_empty_tables(spark, empty, name):
    assert_job_matches_sql(spark, empty, name)

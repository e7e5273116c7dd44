"""Tests comparing each job with its reference SQL on standard, adversarial and empty tables."""

import pytest

from ratebook import sql
from ratebook.jobs import find_jobs
from tests.builders import INPUT_TABLES, DataFolder
from tests.support import assert_matches_statement

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if sql.has_statement(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        data.add(table, [])
    return data.path


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_standard_tables(spark, stock_dir, name):
    assert_matches_statement(JOBS[name](spark, stock_dir), name, stock_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_adversarial_tables(spark, hostile_dir, name):
    result_df = JOBS[name](spark, hostile_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_statement(result_df, name, hostile_dir)
    else:
        assert result_df.collect()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_statement(result_df, name, empty_dir)
    else:
        assert not any(
            row.asDict().get("row_count", True) for row in result_df.collect()
        )

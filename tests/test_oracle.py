"""Every query with an exact answer, compared row for row with its DuckDB statement."""

import pytest

from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from oracle_cases import BATCH_CASES, JOB_CASES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(BATCH_CASES))
def test_query_matches_duckdb(spark, folder, name):
    fn, sql = BATCH_CASES[name]
    df = fn(spark, folder)
    problem = diff(rows_of_spark(df), rows_of_duckdb(duckdb_over(folder), sql, df.columns))
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_duckdb(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    fn, sql = JOB_CASES[name]
    df = fn(spark, folder)
    problem = diff(rows_of_spark(df), rows_of_duckdb(duckdb_over(folder), sql, df.columns))
    assert problem is None, problem

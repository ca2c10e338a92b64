"""Every report job equals its independent SQL statement (run in DuckDB)."""

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators import sql_statements

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    path = folder(request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sql_statements.names())
def test_job_matches_sql_statements(spark, tables, name):
    path, con = tables
    df = getattr(jobs, name)(spark, path)
    cols, expected = duck_rows(con, sql_statements.statement(name, jobs.REPORT_DATE))
    assert df.columns == cols
    assert diff(spark_rows(df), expected) == ""

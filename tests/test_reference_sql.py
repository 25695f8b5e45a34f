"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_over, spark_rows, sql_rows
from reglink.plans import jobs
from reglink.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


def test_every_sql_names_a_job():
    assert SQL
    for name in SQL:
        assert callable(getattr(jobs, name, None)), name


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = sql_rows(con, SQL[name])
    assert got == want, diff(got, want)

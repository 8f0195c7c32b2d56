"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_rows, duckdb_on, spark_rows
from conftest import tables
from groupaudit.plans import jobs
from groupaudit.sql import reference_sql
from groupaudit.streaming import alerts, jobs as stream_jobs

SQL = reference_sql()
SCALES = ["sf0.01", "odd"]


def job_for(name: str):
    for module in (jobs, stream_jobs, alerts):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def scale_folder(scale: str) -> str:
    if scale == "odd":
        return os.path.join(os.path.dirname(tables("sf0.01")), "odd")
    return tables(scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = scale_folder(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    expected = duck_rows(duckdb_on(folder), SQL[name])
    actual = spark_rows(job_for(name)(spark, folder))
    assert_same(actual, expected)

"""Every job with a reference SQL file returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from tessera.plans import jobs
from tessera.plans.sql import load_all

from .helpers import assert_same_rows, duck, spark_rows

SQL = load_all()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    columns, expected = duck(tables_dir, SQL[name])
    actual = spark_rows(getattr(jobs, name)(spark, tables_dir), columns)
    assert_same_rows(actual, expected, name)

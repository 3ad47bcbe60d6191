"""Every job that has a plain-SQL statement returns exactly the statement's rows."""

import os

import pytest

from offgrid.plans import jobs, plain_sql, plain_sql_names
from tests.compare import assert_same
from tests.conftest import data_root

SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", plain_sql_names())
def test_job_matches_sql(spark, name, table_set):
    tables_dir = os.path.join(data_root(), table_set)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, plain_sql(name), tables_dir)

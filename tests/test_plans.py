"""Batch plans stay JVM-side and never run a window over all rows in one partition."""

import os

import pytest

from offgrid.plans import jobs
from tests.conftest import data_root

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_single_partition(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(spark, df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # a global count of partial counts may use one partition; a window over all rows may not
    assert not ("SinglePartition" in text and "Window (" in text)

"""Exact integer helpers agree with decimal arithmetic on generated values."""

from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offgrid.functions import idiv, round_ratio, trunc_long

PAIRS = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(PAIRS)
def test_division_and_rounding_match_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", idiv(F.col("a"), F.col("b")).alias("q"),
                    round_ratio(F.col("a"), F.col("b")).alias("r")).collect()
    for row in got:
        a, b = row.a, row.b
        q = None if b == 0 else int((Decimal(a) / Decimal(b)).to_integral_value(ROUND_DOWN))
        r = None if b <= 0 else int((Decimal(a) / Decimal(b)).to_integral_value(ROUND_HALF_UP))
        assert (row.q, row.r) == (q, r), (a, b)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e12, 1e12, allow_nan=False), min_size=1, max_size=200))
def test_truncation_toward_zero(spark, xs):
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", trunc_long(F.col("x")).alias("t"))
    for row in got.collect():
        assert row.t == int(row.x)

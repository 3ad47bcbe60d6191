"""Exact integer arithmetic in JVM expressions.

The loggers compute in integer milli-units and truncate toward zero; reports
round half away from zero. Both are written here with integral division so no
floating-point error creeps into a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(numerator: Column, denominator: Column) -> Column:
    """64-bit division truncating toward zero; NULL when the divisor is 0 or NULL."""
    den = denominator.cast("long")
    return F.when(den != 0, F.call_function("div", numerator.cast("long"), den))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, exactly, for integers.

    ``sign(s) * ((2*|s| + n) div (2*n))`` for n > 0; NULL when n is 0 or NULL.
    """
    s = numerator.cast("long")
    n = denominator.cast("long")
    return F.when(n > 0, F.signum(s).cast("long")
                  * F.call_function("div", 2 * F.abs(s) + n, 2 * n))


def trunc_long(x: Column) -> Column:
    """Truncate a double toward zero into a 64-bit integer (NULL stays NULL)."""
    return F.when(x.isNotNull(), F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))).cast("long")

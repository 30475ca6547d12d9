"""Distribution tails as column expressions.

The special functions come from the Apache Commons Math library that ships
with Spark, called through ``java_method``.  They are applied to aggregated
rows only (a few rows per test), never to raw data.  Each call is guarded so
that a null or invalid input gives null instead of an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function(
        "java_method", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    return F.when(z.isNotNull() & ~F.isnan(z), _call(_ERF, "erfc", x))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    x = df / (df + t * t)
    return F.when(ok, _call(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5)))


def chi_square_p(x: Column, df: Column) -> Column:
    """P(X >= x) for a chi-square X with ``df`` degrees of freedom."""
    ok = x.isNotNull() & (df > 0)
    return F.when(ok, _call(_GAMMA, "regularizedGammaQ", df / F.lit(2.0), x / F.lit(2.0)))


def t_quantile(prob: float, df: Column, steps: int = 80, upper: float = 1.0e4) -> Column:
    """The ``prob`` quantile (prob > 0.5) of Student's t, by bisection on the tail."""
    if not 0.5 < prob < 1.0:
        raise ValueError("prob must lie in (0.5, 1)")
    target = 2.0 * (1.0 - prob)
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(upper).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
        tail = t_two_sided_p(mid, df)
        # A larger tail than the target means mid is still below the quantile.
        return F.when(
            tail > F.lit(target), F.struct(mid.alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)
    return F.when(df.isNotNull() & (df > 0), (found["lo"] + found["hi"]) / F.lit(2.0))

"""Exact ratios rounded half away from zero.

KPIs divide integer counts or exact decimal sums.  Rounding a floating or
scale-limited quotient can land on the wrong side of a half-cent, so the
quotient is formed in integer arithmetic instead: for n >= 0 and d > 0,
round(n / d, k) = ((2 * n * 10^k + d) div (2 * d)) / 10^k, and a negative
numerator rounds its magnitude.  A zero, negative or null denominator gives
null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE_INT = DecimalType(38, 0)


def _as_int(col: Column, scale: int) -> Column:
    """An exact value with at most ``scale`` fraction digits, as a wide integer."""
    if scale:
        col = col * F.lit(10**scale)
    return col.cast(WIDE_INT)


def round_ratio(
    num: Column,
    den: Column,
    digits: int = 2,
    *,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``factor * num / den`` rounded to ``digits`` decimals, as decimal(38, digits).

    ``num`` and ``den`` must be integers or exact decimals with at most
    ``num_scale`` / ``den_scale`` fraction digits.
    """
    n = (_as_int(num, num_scale) * F.lit(factor * 10**den_scale)).cast(WIDE_INT)
    d = (_as_int(den, den_scale) * F.lit(10**num_scale)).cast(WIDE_INT)
    twice_scaled = (F.lit(2 * 10**digits) * F.abs(n) + d).cast(WIDE_INT)
    quotient = F.call_function("div", twice_scaled, (d * F.lit(2)).cast(WIDE_INT))
    signed = F.when(d > 0, F.when(n < 0, -quotient).otherwise(quotient))
    return (signed.cast(WIDE_INT) * F.lit(Decimal(1).scaleb(-digits))).cast(
        DecimalType(38, digits)
    )


def ratio_double(num: Column, den: Column, digits: int = 2, **kw) -> Column:
    """As :func:`round_ratio`, as a double for reporting."""
    return round_ratio(num, den, digits, **kw).cast("double")


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """Percent of two counts, rounded half away from zero; null when ``whole`` is 0."""
    return ratio_double(part, whole, digits, factor=100)


def money(amount: Column, digits: int = 2) -> Column:
    """Round an exact decimal amount half away from zero into decimal(20, 2)."""
    return F.round(amount, digits).cast(DecimalType(20, digits))

"""Durations between zone-less timestamps, kept exact in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (long); null if either side is null."""
    return F.timestamp_diff("MICROSECOND", start, end)


def valid_micros(start: Column, end: Column, *, allow_zero: bool = True) -> Column:
    """Microseconds from start to end, null when unknown or negative.

    With ``allow_zero=False`` a zero duration is treated as missing too.
    """
    us = micros_between(start, end)
    keep = us >= 0 if allow_zero else us > 0
    return F.when(keep, us)


def minutes(us: Column) -> Column:
    """Fractional minutes from microseconds, unrounded."""
    return us / F.lit(float(MICROS_PER_MINUTE))

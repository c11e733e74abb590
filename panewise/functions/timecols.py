"""Time arithmetic on timestamp columns that does not depend on the session time zone.

Every bucket here is aligned to the Unix epoch in UTC and computed on 64-bit
microsecond counts, so results are exact for any instant Spark can hold,
including instants before 1970, which fall in the bucket below them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000


def floor_div(col: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity, exact for any 64-bit value.

    The remainder is taken off first, so SQL's truncating ``div`` divides exactly.
    """
    return F.call_function("div", col - F.pmod(col, F.lit(divisor)), F.lit(divisor))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS_PER_SECOND)))


def add_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` shifted by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def epoch_minute(ts: Column) -> Column:
    """Epoch seconds of ``ts`` divided by 60, rounded down."""
    return floor_div(F.unix_micros(ts), 60 * MICROS_PER_SECOND)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down; negative when ``later`` is earlier."""
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), MICROS_PER_MILLI)

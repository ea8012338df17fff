"""Time arithmetic on zone-free (``TIMESTAMP_NTZ``) columns.

Everything here goes through microsecond differences from the 1970 epoch, so
results never depend on the session time zone and bins floor correctly before
1970.  All expressions are built-in, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 (negative before)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _c(ts))


def add_micros(ts, micros) -> Column:
    """``ts`` shifted by ``micros`` microseconds (a column or an int)."""
    micros = F.lit(micros) if isinstance(micros, int) else micros
    return F.timestamp_add("MICROSECOND", micros, _c(ts))


def add_minutes(ts, minutes) -> Column:
    return add_micros(ts, minutes * MICROS_PER_MINUTE if isinstance(minutes, int)
                      else minutes.cast("bigint") * F.lit(MICROS_PER_MINUTE))


def add_hours(ts, hours) -> Column:
    return add_micros(ts, hours * MICROS_PER_HOUR if isinstance(hours, int)
                      else hours.cast("bigint") * F.lit(MICROS_PER_HOUR))


def floor_div(value, divisor: int) -> Column:
    """Exact integer floor of ``value / divisor`` for a bigint column: the
    value is first moved down to a multiple of the divisor, and the quotient
    is taken in decimal arithmetic, so no floating point is involved."""
    value = _c(value)
    multiple = (value - F.pmod(value, F.lit(divisor))).cast("decimal(20,0)")
    return (multiple / F.lit(divisor).cast("decimal(20,0)")).cast("bigint")


def floor_to(ts, width_micros: int) -> Column:
    """Greatest multiple of ``width_micros`` since the epoch not after ``ts``."""
    if width_micros <= 0:
        raise ValueError("bin width must be positive")
    return add_micros(ts, -F.pmod(epoch_micros(ts), F.lit(width_micros)))


def epoch_bin(ts, minutes: int = 15) -> Column:
    """Fixed-width bin start aligned to the epoch (floor, also before 1970)."""
    if minutes <= 0:
        raise ValueError("bin size must be positive")
    return floor_to(ts, minutes * MICROS_PER_MINUTE)


def floor_minute(ts) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def clock_bin(ts, minutes: int = 15) -> Column:
    """Bin start that restarts at every clock hour: the time truncated to the
    minute, minus (minute of the hour modulo ``minutes``) minutes.  When
    ``minutes`` does not divide 60 the last bin of an hour is short; 60 or more
    gives hourly bins."""
    if minutes <= 0:
        raise ValueError("bin size must be positive")
    offset = (F.minute(_c(ts)) % F.lit(minutes)).cast("bigint") * F.lit(MICROS_PER_MINUTE)
    return add_micros(floor_minute(ts), -offset)


def whole_units_between(unit: str, start, end) -> Column:
    """Whole ``unit``s from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff(unit, _c(start), _c(end))


def minutes_between_floored(start, end) -> Column:
    """Minutes from ``start`` to ``end`` with both first floored to the minute:
    the count of minute boundaries crossed."""
    return F.timestamp_diff("MINUTE", floor_minute(start), floor_minute(end))


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a fraction."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(float(MICROS_PER_HOUR))


def midnight(ts) -> Column:
    """Midnight of the timestamp's day, as ``TIMESTAMP_NTZ``."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def day_of(ts) -> Column:
    return F.to_date(_c(ts))

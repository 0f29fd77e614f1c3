"""Snowflake message ids carry their creation time.

``(id >> 22) + 1420070400000`` is milliseconds since 1970-01-01 UTC. Every
helper here works on integer milliseconds, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snowflake epoch: 2015-01-01T00:00:00Z in Unix milliseconds.
SNOWFLAKE_EPOCH_MS = 1420070400000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def exact_div(value: Column, divisor: int) -> Column:
    """Floor division of a long by a positive constant, without rounding."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def snowflake_ms(msg_id: Column) -> Column:
    """Unix milliseconds encoded in a message id."""
    return F.shiftright(msg_id, 22) + F.lit(SNOWFLAKE_EPOCH_MS)


def instant(ms: Column) -> Column:
    """Timestamp (an instant) from Unix milliseconds."""
    return F.timestamp_millis(ms)


def utc_minute_label(ms: Column) -> Column:
    """``HH:MM`` of an instant in UTC."""
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    return F.format_string(
        "%02d:%02d", exact_div(of_day, MS_PER_HOUR), F.pmod(exact_div(of_day, MS_PER_MINUTE), F.lit(60))
    )


def utc_minute_of_day(ms: Column) -> Column:
    return exact_div(F.pmod(ms, F.lit(MS_PER_DAY)), MS_PER_MINUTE)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an instant given in milliseconds."""
    return F.date_from_unix_date(exact_div(ms, MS_PER_DAY).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp column, whatever the session zone."""
    return utc_date(exact_div(F.unix_micros(ts), 1000))


def floor_to(ms: Column, unit_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(unit_ms))

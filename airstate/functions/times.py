"""Conversions between epoch times and naive UTC timestamps.

All conversions use epoch arithmetic, so results do not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400

# Interval between consecutive polls of the feed.
POLL_INTERVAL_SECONDS = 600

# Maximum gap between reports that still counts as continuous contact with an aircraft.
MAX_GAP_SECONDS = 1_800

# The first and last epoch second of the years 1 to 9999.
DATE_RANGE_SECONDS = (-62_135_596_800, 253_402_300_799)

# Timestamps are 64-bit microseconds. A one-day margin at each end leaves room for window bounds.
MAX_TIMESTAMP_SECONDS = 2**63 // 1_000_000 - DAY


def timestamp_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret a naive datetime as local time."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def in_date_range(seconds: Column) -> Column:
    return seconds.between(*DATE_RANGE_SECONDS)


def fits_timestamp(seconds: Column) -> Column:
    return seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null on overflow (beyond about 292,000 years)."""
    return F.when(fits_timestamp(seconds), F.timestamp_add("SECOND", seconds, _epoch()))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def nanos_to_timestamp(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, flooring to microseconds in integer arithmetic."""
    micros = F.call_function("div", nanos, F.lit(1_000)) - (nanos % 1_000 < 0).cast(
        "long"
    )
    return micros_to_timestamp(micros)


def seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return F.when(
        in_date_range(seconds),
        F.date_from_unix_date(F.floor(seconds / DAY).cast("int")),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def to_epoch_hour(timestamp: Column) -> Column:
    """Return whole hours since the epoch, so that consecutive hours differ by one."""
    return F.floor(epoch_seconds(timestamp) / HOUR)


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    return seconds_to_timestamp(epoch_hour * HOUR)


def descending_time_key(timestamp: Column) -> Column:
    """Return a key that puts the latest ``timestamp`` first in an ascending sort."""
    return _epoch() - timestamp

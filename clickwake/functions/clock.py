"""Time-of-day parsing and timestamp conversions.

Logs contain wall-clock times without a time zone. *Epoch seconds* here are wall-clock seconds since
1970-01-01 00:00:00, so no result depends on the session's time zone or on daylight saving.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, substring, timestamp_add, unix_date, when

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_valid_time(time: Column) -> Column:
    """Check whether the string is exactly ``HH:mm:ss`` between 00:00:00 and 23:59:59."""
    return time.rlike(rf"\A{TIME_PATTERN}\z")


def hour_of_day(time: Column) -> Column:
    """Return the hour, or null if the time is invalid."""
    return when(is_valid_time(time), _parse_two_digits(time, 1))


def minute_of_day(time: Column) -> Column:
    """Return the minutes since midnight, or null if the time is invalid."""
    return hour_of_day(time) * 60 + _parse_two_digits(time, 4)


def to_epoch_seconds(day: Column, time: Column) -> Column:
    """Convert a date and a time to epoch seconds, or null if the time is invalid."""
    return (
        unix_date(day).cast("bigint") * DAY
        + minute_of_day(time) * MINUTE
        + _parse_two_digits(time, 7)
    )


def floor_to_interval(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval_seconds``."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def epoch_seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_add("SECOND", epoch_seconds, _epoch())


def timestamp_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds."""
    return (timestamp - _epoch()).cast("bigint")


def timestamp_ntz_literal(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the given wall-clock time, ignoring any time zone."""
    return lit(time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _parse_two_digits(time: Column, position: int) -> Column:
    return substring(time, position, 2).try_cast("int")

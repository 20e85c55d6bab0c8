"""UTC time buckets that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(timestamp: Column | str, width: int) -> Column:
    """Return the timestamp's bucket index since the epoch, with ``width`` in microseconds."""
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Format the timestamp's UTC date as YYYY-MM-DD."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int")).cast(
        "string"
    )

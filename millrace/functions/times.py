"""Timestamp arithmetic, aligned to the Unix epoch and therefore always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    least,
    lit,
    nullif,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from millrace.arguments import require_one_of

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

TIME_UNITS = {"seconds": 1, "milliseconds": 1_000}
_END_OF_YEAR_9999 = 253_402_300_800


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer floor division. ``divisor`` must be positive."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_seconds`` that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def time_bucket_from_index(index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket at ``index``."""
    return timestamp_seconds(index * bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the bucket that contains ``timestamp``."""
    return time_bucket_from_index(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``. Adding an interval instead would count days in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def parse_dotnet_date(text: Column, unit: str = "seconds") -> Column:
    """Parse a .NET ``/Date(n)/`` string as a timestamp, where n is the time since the epoch in ``unit``.

    Uses the last digit sequence that directly follows an opening parenthesis and ignores any time zone suffix. Returns
    null if there is no such number or the timestamp is after the year 9999.
    """
    require_one_of(TIME_UNITS, unit=unit)
    epoch_time = regexp_extract(text, r"(?s)\A.*\(([0-9]+)", 1).try_cast("bigint")
    upper_bound = lit(_END_OF_YEAR_9999 * TIME_UNITS[unit])
    valid_epoch_time = nullif(least(epoch_time, upper_bound), upper_bound)
    return timestamp_micros(valid_epoch_time * (MICROS_PER_SECOND // TIME_UNITS[unit]))

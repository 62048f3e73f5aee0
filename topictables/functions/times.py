"""Time arithmetic and ISO-8601 parsing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, seconds * MICROS_PER_SECOND))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the epoch to `timestamp`."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to `timestamp`."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal that Spark can push down into a Parquet scan."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def parse_wall_time(text: Column) -> Column:
    """Parse the date and time as UTC, ignoring any offset. Invalid timestamps return null."""
    return concat(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), lit("Z")).try_cast(
        "timestamp"
    )


def parse_utc_offset_seconds(text: Column) -> Column:
    """Return the UTC offset of a well-formed timestamp in seconds, or null if it has none."""
    sign = substring(text, -6, 1)
    seconds = (
        substring(text, -5, 2).try_cast("int") * SECONDS_PER_HOUR
        + substring(text, -2, 2).try_cast("int") * SECONDS_PER_MINUTE
    )
    return (
        when(text.endswith("Z"), 0)
        .when(sign == "+", seconds)
        .when(sign == "-", -seconds)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.fraction][zone]` as a timestamp, returning null for any other input.

    A space may replace the `T`, fractions are truncated to microseconds, and the zone defaults to UTC.
    """
    return add_seconds(
        parse_wall_time(text), -zeroifnull(parse_utc_offset_seconds(text))
    )

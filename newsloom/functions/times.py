"""Timestamp parsing, formatting and bucketing, always in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"
_ISO_TIME = (
    r"^\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?" + _ZONE + r"?)?\z"
)
_RFC_2822_TIME = (
    r"^(?:\w{3}, )?(\d{1,2} \w{3} \d{4} \d{2}:\d{2}:\d{2} (?:GMT|UTC?|[+-]\d{4}))\z"
)
_EPOCH_TIME = r"^\d{10}(?:\d{3})?\z"
_DATE_LENGTH = len("2024-01-31")
_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the datetime as a UTC timestamp literal."""
    return lit(as_utc(timestamp))


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime into a timestamp, returning null for any other text.

    The offset defaults to UTC and the time to midnight. Spark's cast alone would also accept
    padded text, bare years and zone names, so the format is validated first.
    """
    suffix = (
        when(length(text) <= _DATE_LENGTH, "T00:00:00Z")
        .when(text.rlike(_ZONE + r"\z"), "")
        .otherwise("Z")
    )
    return when(text.rlike(_ISO_TIME), concat(text, suffix).try_cast("timestamp"))


def parse_foreign_time(text: Column) -> Column:
    """Parse an RFC 2822 date or Unix epoch value, as sent by feeds; otherwise return null.

    Ten digits are seconds and thirteen are milliseconds. Ambiguous formats, such as 01/02/2024,
    are not parsed.
    """
    rfc_2822 = regexp_replace(
        regexp_extract(text, _RFC_2822_TIME, 1), "GMT|UTC?", "+0000"
    )
    millis = when(text.rlike(_EPOCH_TIME), rpad(text, 13, "0").try_cast("long"))
    return coalesce(
        try_to_timestamp(rfc_2822, lit("d MMM yyyy HH:mm:ss xx")),
        timestamp_millis(millis),
    )


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string in UTC with no offset, omitting zero microseconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    micros = unix_micros(timestamp)
    utc_ntz = timestamp_add("MICROSECOND", micros, epoch)
    return when(
        micros % 1_000_000 == 0, date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column, seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period of ``seconds``."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(period_number(timestamp, _DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    return period_start(timestamp, _HOUR_SECONDS)

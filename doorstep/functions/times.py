"""Time arithmetic on UTC microseconds, so that results don't depend on the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def floor_to(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds down to the start of the enclosing interval."""
    return micros - pmod(micros, lit(interval_micros))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_micros(floor_to(unix_micros(timestamp), HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (floor_to(unix_micros(timestamp), DAY) / DAY).cast("int")
    )

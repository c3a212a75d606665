"""Date arithmetic. Timestamps are interpreted in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + month(date) - 1


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )

"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_month(timestamp: Column) -> Column:
    """Return the first date of the UTC month containing ``timestamp``."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6

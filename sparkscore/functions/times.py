"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    year,
)

SECOND, HOUR, DAY = 1, 3_600, 86_400


def truncate(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as a ``yyyyMM`` integer, such as 202410."""
    return year(utc_day(timestamp)) * 100 + month(utc_day(timestamp))

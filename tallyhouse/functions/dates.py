"""Date and time helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

MARKET_TIME_ZONE = "America/New_York"

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def get_week_start_date(day: date) -> date:
    """Return the Monday that starts the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal that supports predicate pushdown."""
    iso_string = (
        None
        if timestamp is None
        else as_utc(timestamp).replace(tzinfo=None).isoformat()
    )
    return lit(iso_string).cast("timestamp_ntz")


def utc_day(ts: str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return col(ts).cast("date")


def local_day(ts: str = "ts", time_zone: str = MARKET_TIME_ZONE) -> Column:
    """Return the local date of a timestamp in ``time_zone``."""
    # convert_timezone gives the same result, but looks up both zones for every row.
    local_seconds = unix_seconds(from_utc_timestamp(to_instant(ts), time_zone))
    return date_from_unix_date(floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def epoch_micros(ts: str = "ts") -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"({ts} - TIMESTAMP_NTZ '{_EPOCH}') DIV INTERVAL 1 MICROSECOND")


def time_bucket_start(micros: Column, width: timedelta) -> Column:
    """Return the start, in microseconds, of the time bucket containing ``micros``."""
    return micros - pmod(micros, lit(timedelta_to_micros(width)))


def to_instant(ts: str = "ts") -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the type that watermarks require."""
    return timestamp_micros(epoch_micros(ts))


def from_instant(instant: str) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + unix_micros(instant) * expr(
        "INTERVAL 1 MICROSECOND"
    )

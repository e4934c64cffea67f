"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from wikiops.functions.expressions import ColumnOrName

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def in_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Return `moment` as a timestamp literal. Naive datetimes are assumed to be UTC."""
    return lit(in_utc(moment))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed `duration` to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of `timestamp`."""
    epoch_days = unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to a later `end`, rounded down."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    return call_function("div", elapsed_micros, lit(to_micros(timedelta(seconds=1))))

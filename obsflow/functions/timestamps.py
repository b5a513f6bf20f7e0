"""Date and time arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``unix_timestamp`` and ``lit(datetime)`` all apply a time zone conversion, which
shifts readings that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import ColumnOrName, to_column

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to the second."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(timestamp).cast("date")


def epoch_days(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to whole days since the Unix epoch."""
    return F.unix_date(date_of(timestamp))


def epoch_hours(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return epoch_days(timestamp).cast("long") * 24 + F.hour(timestamp)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = to_column(timestamp) - timestamp_literal(_EPOCH)
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def from_epoch_hours(hours: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hours` value to the timestamp at the start of that hour."""
    return timestamp_literal(_EPOCH) + F.make_dt_interval(
        hours=to_column(hours).cast("int")
    )

"""Date and time expressions. Timestamps are timezone-naive, and no expression depends on the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class DayRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def covers(self, date_col: str) -> Column:
        """Check whether a date column is within the range. Null dates return false."""
        in_range = F.col(date_col).isNotNull()
        if self.first:
            in_range &= F.expr(f"{date_col} >= DATE '{self.first}'")
        if self.last:
            in_range &= F.expr(f"{date_col} <= DATE '{self.last}'")
        return in_range


ALL_DAYS = DayRange()


def parse_iso_timestamp(text: Column | str, *, time_required: bool = False) -> Column:
    """Parse an ISO 8601 string as wall-clock time, dropping any UTC offset. Invalid input (e.g. 30 February) is null.

    The format is validated first because a plain cast also accepts partial values such as ``2020`` or ``12:30``.
    """
    time_pattern = _TIME_PATTERN if time_required else f"(?:{_TIME_PATTERN})?"
    return F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}{time_pattern}){_TIMEZONE_PATTERN}\z", 1
    ).try_cast("timestamp_ntz")


def weekday(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= 5


def day_text(date_col: str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return F.col(date_col).cast("date").cast("string")


def second_text(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring(F.col(timestamp_col).cast("string"), 1, 19)


def date_sequence(start_col: str, end_col: str) -> Column:
    """Return all dates from start to end, inclusive. A reversed range returns null, not a descending sequence."""
    return F.when(F.col(start_col) <= F.col(end_col), F.sequence(start_col, end_col))


def to_epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.expr(
        f"unix_date(cast({timestamp_col} AS date)) * 24L + hour({timestamp_col})"
    )


def from_epoch_hour(epoch_hour: str) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return F.expr(f"{_EPOCH} + INTERVAL 1 HOUR * ({epoch_hour})")


def to_utc_instant(timestamp_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, as watermarks require, with second precision."""
    return F.expr(f"timestamp_seconds(cast({timestamp_col} - {_EPOCH} AS bigint))")


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a ``TIMESTAMP``."""
    return F.expr(
        f"date_from_unix_date(cast(floor(unix_seconds({timestamp_col}) / 86400) AS int))"
    )

"""UTC date and timestamp helpers, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_unix_micros(unix_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime.

    Timestamps are collected as integers because Spark would otherwise return them in the driver's time zone.
    """
    return datetime(1970, 1, 1, tzinfo=UTC) + unix_micros * MICROSECOND


def load_timestamp(as_of: datetime | None = None) -> Column:
    """Return a timestamp literal shared by all rows in a load: ``as_of``, or the current time."""
    return lit(as_utc(as_of or datetime.now(UTC)))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Count the full periods from the Unix epoch to ``timestamp``. ``duration`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / (duration // SECOND))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_seconds(period_number(timestamp, duration) * (duration // SECOND))


def truncate_to_second(timestamp: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``; null for other formats or invalid dates."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as UTC; null for other formats or invalid timestamps."""
    return parse_utc_text(concat(text, lit(" UTC")))


def parse_utc_text(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss UTC``; null for other formats or invalid timestamps."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN} UTC\z"),
        text.try_cast("timestamp"),
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss UTC``, truncating fractional seconds."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(timestamp_ntz.cast("string"), lit(" UTC"))

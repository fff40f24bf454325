"""Column expressions for parsing and formatting ISO-8601 timestamps. The session time zone must be UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from stockroom.functions.numbers import floor_div

# Timestamp formats used in documents: UTC, with second or millisecond precision.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MILLISECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def to_timestamp(value: Column, value_type: DataType) -> Column:
    """Convert a date, timestamp or ISO-8601 date or datetime string to a timestamp; null otherwise.

    Strings must start with a year. Spark would otherwise fill in the current date for a time-only
    string, so the same feed would load differently from one day to the next.
    """
    if isinstance(value_type, (TimestampType, TimestampNTZType, DateType)):
        return value.cast("timestamp")
    text = value.cast("string")
    return F.when(text.rlike(r"^ *(?!0000)\d{4}(-| *$)"), F.try_to_timestamp(text))


def format_iso(timestamp: Column) -> Column:
    """Format a timestamp as ``ISO_SECONDS``, dropping fractional seconds."""
    return F.date_format(timestamp, ISO_SECONDS)


def parse_iso(text: Column) -> Column:
    """Parse a string in the format produced by ``format_iso``; null for any other format."""
    return F.when(text.rlike(_DATETIME_PATTERN + r"Z\z"), F.try_to_timestamp(text))


def parse_utc_date_time(text: Column) -> Column:
    """Parse a full datetime with an explicit UTC offset and optional fractional seconds; null otherwise."""
    return F.when(
        text.rlike(_DATETIME_PATTERN + r"(\.\d+)?(Z|\+00:00)\z"),
        F.try_to_timestamp(text),
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later timestamp ``end``."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1_000_000)

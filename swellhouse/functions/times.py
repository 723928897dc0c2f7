"""Time expressions on TIMESTAMP_NTZ values.

Timestamps are stored as UTC without a time zone. Built-ins such as `date_trunc`, `date_format` and
`unix_micros` would convert them using the session time zone, so they are avoided here to keep
results independent of that setting.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    left,
    length,
    lit,
    substring,
    substring_index,
    when,
)

from swellhouse.functions.columns import Expression, as_column

EPOCH = datetime(1970, 1, 1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE = rf"{_DATE}T\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def hours(count: int) -> Column:
    """Return an interval literal of `count` hours."""
    return expr(f"INTERVAL {count} HOURS")


def epoch_seconds(timestamp: Expression) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (as_column(timestamp) - timestamp_literal(EPOCH)).cast("long")


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return elapsed seconds as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hour_start(timestamp: Expression) -> Column:
    """Truncate a timestamp to the hour."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp) * hours(1)


def to_local_time(timestamp: Expression, timezone: Expression) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone."""
    return convert_timezone(lit("UTC"), as_column(timezone), as_column(timestamp))


def local_day_start(day: Expression, timezone: Expression) -> Column:
    """Return local midnight as a UTC timestamp.

    A nonexistent midnight (DST gap) resolves to the transition time. An ambiguous midnight (DST overlap)
    resolves to the later of its two timestamps.
    """
    timezone = as_column(timezone)
    utc = lit("UTC")
    margin = hours(4)
    midnight = as_column(day).cast("timestamp_ntz")
    candidate_utc = convert_timezone(timezone, utc, midnight + margin) - margin
    return when(
        to_local_time(candidate_utc, timezone) == midnight, candidate_utc
    ).otherwise(convert_timezone(timezone, utc, midnight))


def parse_iso_date(text: Expression) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_iso_time(text: Expression, *, apply_offset: bool = True) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, returning null if it is invalid.

    Seconds, fractional seconds and the offset are optional. With `apply_offset=False`, any
    offset is ignored and the wall-clock time is treated as UTC.
    """
    text = as_column(text)
    with_offset = left(text, length(text) - 6).try_cast("timestamp_ntz")
    if apply_offset:
        with_offset -= substring(text, -6, 6).try_cast("interval hour to minute")
    return (
        when(
            text.rlike(rf"\A{_MINUTE}(?:{_SECONDS}Z?)?\z"),
            text.try_cast("timestamp_ntz"),
        )
        .when(text.rlike(rf"\A{_MINUTE}(?:{_SECONDS})?{_OFFSET}\z"), with_offset)
        .when(
            text.rlike(rf"\A{_MINUTE}Z\z"),
            substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
        )
    )

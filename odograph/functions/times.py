"""Event time and date expressions, always in UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    current_timezone,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from odograph.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Date, 'T' or a space, time, optional fractional seconds, and an optional 'Z' or offset.
_ISO_8601_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)
_DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_EPOCH_SECONDS_PATTERN = r"^\d{10}\z"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    text = as_column(text)
    has_timezone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    # Parsing a time zone triples the cost of the cast, so skip the suffix if the session is UTC.
    session_is_utc = current_timezone().isin("UTC", "Etc/UTC")
    normalized = when(session_is_utc | has_timezone, text).otherwise(
        concat(text, lit("Z"))
    )
    return when(text.rlike(_ISO_8601_PATTERN), normalized.try_cast("timestamp"))


def respelled_time(text: ColumnOrName) -> Column:
    """Normalize 'DD/MM/YYYY hh:mm' or epoch seconds to ISO-8601, leaving other strings unchanged."""
    text = as_column(text)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    from_epoch_seconds = timestamp_add("SECOND", text.try_cast("long"), epoch).cast(
        "string"
    )
    from_day_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4:00")
    return when(text.rlike(_EPOCH_SECONDS_PATTERN), from_epoch_seconds).otherwise(
        from_day_first
    )


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - _EPOCH)))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / 1e6


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / 6e7


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket of length ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def time_bucket_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp`` (negative before the epoch)."""
    return call_function(
        "div", unix_micros(floor_time(timestamp, interval)), lit(to_micros(interval))
    )


def time_bucket_start(bucket_index: ColumnOrName, interval: timedelta) -> Column:
    return timestamp_micros(as_column(bucket_index).cast("long") * to_micros(interval))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / 3600), lit(24)).cast("int")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def week_dates_from(date: ColumnOrName) -> Column:
    """Return ``date`` and the next six dates, i.e. those whose trailing 7-day window includes it."""
    return array(*(date_add(date, days) for days in range(7)))

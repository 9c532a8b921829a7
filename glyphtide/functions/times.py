"""UTC timestamp arithmetic.

All calculations use epoch microseconds, so results don't depend on the time zone of the
Spark session or the Python process.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from glyphtide.functions.numeric import ColumnOrName, as_column, floor_to
from glyphtide.schemas import INGEST_DATE

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Producer timestamps beyond this many epoch seconds (the year 2096) are treated as invalid.
LATEST_PLAUSIBLE_SECONDS = 4e9

# Whole days from just before the year 1 to 1970.
_EVENT_TIME_SHIFT = 719_163 * DAY

_WATERMARK_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a timezone-aware datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (moment - EPOCH) // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(moment)))


def to_event_time(timestamp: ColumnOrName) -> Column:
    """Shift a timestamp forward by whole days, since Spark drops event times up to 1970 as late."""
    return timestamp_micros(unix_micros(timestamp) + _EVENT_TIME_SHIFT)


def from_event_time(timestamp: ColumnOrName) -> Column:
    """Undo the shift applied by ``to_event_time``."""
    return timestamp_micros(unix_micros(timestamp) - _EVENT_TIME_SHIFT)


def floor_time(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    return timestamp_micros(floor_to(unix_micros(timestamp), interval_micros))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (floor_to(unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def ingest_hour() -> Column:
    """Return a row's UTC ingest hour as ``hour_start``."""
    return floor_time("ingest_timestamp", HOUR).alias("hour_start")


def ingest_date() -> Column:
    """Return a row's UTC ingest date as ``ingest_date``."""
    return utc_date("ingest_timestamp").alias(INGEST_DATE)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: int = SECOND) -> Column:
    """Return the fractional duration from ``start`` to ``end``, measured in ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / unit


def seconds_to_micros(seconds: ColumnOrName) -> Column:
    """Convert fractional epoch seconds to microseconds, rounded to the nearest integer.

    The fractional part is scaled separately because a double can't hold the full product exactly.
    """
    whole_seconds = floor(seconds)
    return whole_seconds * SECOND + floor(
        (as_column(seconds) - whole_seconds) * SECOND + 0.5
    )


def has_plausible_produce_time() -> Column:
    """Check that ``produce_timestamp`` is within the plausible range of epoch seconds."""
    return col("produce_timestamp").between(0, LATEST_PLAUSIBLE_SECONDS)


def produce_time() -> Column:
    """Return the producer timestamp, or null if it is missing or out of range."""
    seconds = when(has_plausible_produce_time(), col("produce_timestamp"))
    return timestamp_micros(seconds_to_micros(seconds))


def produce_second() -> Column:
    """Like ``produce_time``, but truncated to the second so no row rounds into a later window."""
    seconds = when(has_plausible_produce_time(), col("produce_timestamp"))
    return timestamp_seconds(floor(seconds))


def parse_watermark(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a UTC timestamp. Any other input yields null."""
    well_formed = when(as_column(text).rlike(_WATERMARK_PATTERN), as_column(text))
    return concat(well_formed, lit("Z")).try_cast("timestamp_ltz")


def format_watermark(moment: datetime) -> str:
    """Format a datetime as a UTC string that round-trips through ``parse_watermark``."""
    return moment.astimezone(UTC).replace(tzinfo=None).isoformat(" ")

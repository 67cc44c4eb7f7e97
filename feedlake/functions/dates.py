"""Publication date parsing and local time conversion, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    convert_timezone,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
)

from feedlake.functions.binding import ColumnOrName, reusable
from feedlake.functions.text import SPACE
from feedlake.settings import LOCAL_TIMEZONE

MICROS_PER_HOUR = 3_600_000_000

# Supported formats: ISO 8601, and RFC 822 with or without seconds. All require a UTC offset.
_YEAR = r"(?!0000)\d{4}"
_ISO_8601 = rf"(?<isoDate>{_YEAR}-\d\d?-\d\d?)[Tt](?<isoTime>\d\d?:\d\d?:\d\d?)"
_RFC_822 = (
    rf"(?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun),{SPACE}+(?<day>\d\d?){SPACE}+(?<month>[A-Za-z]{{3}})"
    rf"{SPACE}+(?<year>{_YEAR}){SPACE}+(?<time>\d\d?:\d\d?(?::\d\d?)?){SPACE}+"
)
_OFFSET = r"[+-](?:[01]\d|2[0-3]):?[0-5]\d"


@reusable
def parse_published(
    published: ColumnOrName, extra_patterns: Sequence[str] = ()
) -> Column:
    """Parse a feed's date string into a timestamp, or null if its format is unsupported.

    Supports '2024-01-15T10:00:00-0500', 'Mon, 15 Jan 2024 10:00:00 -0500' and the latter
    without seconds. The offset may also be 'Z' or '-05:00'; the weekday is not validated.
    `extra_patterns` are Spark datetime patterns for additional formats. Spark cannot parse
    weekdays, so the weekday is stripped before these patterns are applied.
    """
    wall_clock_str = regexp_replace(
        published,
        rf"(?s)\A(?:(?:{_ISO_8601}|{_RFC_822})(?:Z|{_OFFSET})|.*)\z",
        "${isoDate}${day}${month}${year} ${isoTime}${time}Z",
    )
    wall_clock_ts = try_to_timestamp(
        wall_clock_str, lit("[yyyy-M-d][dMMMyyyy] H:m[:s]X")
    )
    # Apply the offset manually because Spark's parser only supports offsets up to 18 hours.
    offset = replace(regexp_extract(published, rf"{_OFFSET}\z", 0), lit(":"))
    offset_hhmm = coalesce(offset.try_cast("long"), lit(0))
    offset_minutes = offset_hhmm - (offset_hhmm / 100).cast("long") * 40
    timestamp = timestamp_seconds(unix_seconds(wall_clock_ts) - offset_minutes * 60)
    without_weekday = regexp_replace(published, r"\A[A-Za-z]+,\s*", "")
    return coalesce(
        timestamp, *(try_to_timestamp(without_weekday, lit(p)) for p in extra_patterns)
    )


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of clock changes such as DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def is_recent(timestamp: ColumnOrName, as_of: ColumnOrName, hours: int) -> Column:
    """Return whether the timestamp is within `hours` before `as_of`, inclusive; false for null."""
    age_micros = unix_micros(as_of) - unix_micros(timestamp)
    return coalesce(age_micros.between(0, hours * MICROS_PER_HOUR), lit(False))


def period_no(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the index of the timestamp's tumbling window of `hours`, counted from the epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(hours * MICROS_PER_HOUR)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def to_local_time(timestamp: ColumnOrName, timezone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a timestamp to wall-clock time in `timezone`, as a TIMESTAMP_NTZ."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(timezone), utc)


def local_date(timestamp: ColumnOrName, timezone: str = LOCAL_TIMEZONE) -> Column:
    """Return the timestamp's calendar date in `timezone`."""
    return to_local_time(timestamp, timezone).cast("date")


def date_format_signature(published: ColumnOrName) -> Column:
    """Mask a date string, replacing each run of letters with 'a' and each digit with '9'."""
    return regexp_replace(regexp_replace(published, "[A-Za-z]+", "a"), "[0-9]", "9")

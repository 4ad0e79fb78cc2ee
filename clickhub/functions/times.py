"""Timestamp parsing and formatting, independent of the session time zone.

Timestamps are ``TIMESTAMP_NTZ`` values interpreted as UTC. Jobs operate on epoch seconds, which are
cheap to sort and subtract, and format them as strings only for output.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    get,
    lit,
    lpad,
    pmod,
    replace,
    substring_index,
    unix_micros,
    when,
)

from clickhub.functions.text import ascii_lower

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Month abbreviations used in web server logs.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SERVER_TIME_PATTERN = (
    rf"\A\d\d/[A-Za-z]{{3}}/(?!0000)\d{{4}}:{_TIME_PATTERN}(?: [+-]\d\d[0-5]\d)?\z"
)
_MAX_ZONE_OFFSET = 18 * HOUR


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a literal from a UTC datetime. ``F.lit`` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds."""
    return (timestamp - _EPOCH) // timedelta(seconds=1)


def _epoch() -> Column:
    return timestamp_literal(_EPOCH)


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def _iso_to_epoch_seconds(iso: Column) -> Column:
    return (iso.try_cast("timestamp_ntz") - _epoch()).cast("bigint")


def period(value: Column, length: int) -> Column:
    """Return the index of the period containing ``value``, using exact floor division."""
    return call_function("div", value - pmod(value, lit(length)), lit(length))


def epoch_micros(timestamp: Column) -> Column:
    return call_function("div", timestamp - _epoch(), _microsecond())


def epoch_millis(timestamp: Column) -> Column:
    return period(epoch_micros(timestamp), 1000)


def as_utc(timestamp: Column) -> Column:
    """Convert a time zone-aware ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + unix_micros(timestamp) * _microsecond()


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` (UTC) to epoch seconds; null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), _iso_to_epoch_seconds(text)
    )


def parse_server_time(text: Column) -> Column:
    """Strictly parse ``dd/MMM/yyyy:HH:mm:ss`` to epoch seconds; null if invalid.

    Assumes UTC unless followed by a space and a ``+HHMM`` offset of at most 18 hours. Month names
    are English and case-insensitive.
    """
    months = lit([name.lower() for name in MONTHS])
    month = lpad(
        array_position(months, ascii_lower(text.substr(4, 3))).cast("string"), 2, "0"
    )
    iso_date = concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    local_seconds = _iso_to_epoch_seconds(concat_ws(" ", iso_date, text.substr(13, 8)))

    offset_hhmm = lpad(text.substr(22, 5), 5, "0").try_cast("int")
    offset = (
        call_function("div", offset_hhmm, lit(100)) * HOUR + offset_hhmm % 100 * MINUTE
    )
    is_valid = text.rlike(_SERVER_TIME_PATTERN) & (F.abs(offset) <= _MAX_ZONE_OFFSET)
    return when(is_valid, local_seconds - offset)


def parse_log_time(text: Column) -> Column:
    """Parse with :func:`parse_server_time`, accepting only timestamps without a UTC offset."""
    return when(~text.contains(" "), parse_server_time(text))


def parse_gmt_time(text: Column) -> Column:
    """Parse with :func:`parse_server_time`, accepting only timestamps with a UTC offset."""
    return when(text.contains(" "), parse_server_time(text))


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period(seconds, DAY).try_cast("int"))


def day_key(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``, the warehouse's partition value."""
    return replace(date.cast("string"), lit("-"))


def iso_text(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return (_epoch() + seconds.cast("interval second")).cast("string")


def format_minute(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm``."""
    return iso_text(seconds).substr(1, 16)


def format_hour(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH``."""
    return iso_text(seconds).substr(1, 13)


def log_text(seconds: Column) -> Column:
    """Format epoch seconds as ``dd/MMM/yyyy:HH:mm:ss``."""
    month = get(lit(list(MONTHS)), F.month(to_utc_date(seconds)) - 1)
    iso = iso_text(seconds)
    day = iso.substr(-11, 2)
    year = substring_index(iso, "-", 1)
    time_of_day = iso.substr(-8, 8)
    return concat(day, lit("/"), month, lit("/"), year, lit(":"), time_of_day)


def gmt_text(seconds: Column) -> Column:
    """Format epoch seconds as ``dd/MMM/yyyy:HH:mm:ss +0000``."""
    return concat(log_text(seconds), lit(" +0000"))
